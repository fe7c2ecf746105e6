"""Exact substring deduplication with one compressed FM-index per shard.

Querying every shard with every document would be quadratic, so text is sharded by content. Each
window of words has an anchor (a minimizer: the minimum hash of its shorter word n-grams), so equal
windows have equal anchors. Consecutive windows with the same anchor form a passage, which is routed
to its anchor's shard unless the anchor occurs only once. Each shard indexes its passages and queries
the index with them; a match that spans a full window and points to an earlier position is a duplicate.
Hashes are used only for routing: matching compares the words themselves.

Hot anchors are salted across several shards to avoid skew. Each shard forwards only the first
occurrence of each window, and those are repartitioned by window hash, so shard size stays bounded.
Duplicate rows would all land in the same shard regardless of salting, so they are deduplicated first.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chartlake.llm.batches import build_list_array, concat_ranges, iter_batch_slices
from chartlake.llm.documents import ROW_KEY, stored, text_or_empty, with_struct_fields
from chartlake.llm.fm_index import NO_POSITION, SEPARATOR, FMIndex
from chartlake.llm.shelf import Shelf
from chartlake.operators.columns import unique_column_name
from chartlake.sources.scratch import materialize

PASSAGES_PER_SHARD = 32768

_MAX_WINDOWS_PER_PASSAGE = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROW_KEY_COLUMNS = ["doc", "version"]
_POSITION_SCHEMA = "doc long, version long, start int"
_ANCHORS_SCHEMA = f"{_POSITION_SCHEMA}, n_windows int, sightings int, anchor long"
_PASSAGES_SCHEMA = (
    f"{_POSITION_SCHEMA}, sightings int, anchor long, salts long, words binary"
)
_MATCHES_SCHEMA = f"{_POSITION_SCHEMA}, end int, salts long, words binary"
_CUT_RESULT_SCHEMA = "text binary, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, shard_passages: int = PASSAGES_PER_SHARD
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. "Earlier" means in a document with a
    smaller `doc_id` (nulls last), or at a smaller offset in the same document. Duplicates are detected
    on the original input. Adds `n_words` (before removal), `n_removed`, and `removed` (the removed word
    ranges, end exclusive). The remaining text keeps its line breaks.

    Null text stays null and has zero words. Rows with the same id and text are treated as one document
    and get the same result. Texts are never truncated, and empty input returns no rows.
    """
    shelf = Shelf.of(docs)
    intervals_col = unique_column_name("_repeats", docs)
    intervals = _compute_intervals(shelf, window, shard_passages)
    doc_intervals = intervals.groupBy(ROW_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("intervals")
    )
    result = F.arrow_udf(_remove_intervals_batch, _CUT_RESULT_SCHEMA)(
        F.col("text").cast("binary"), F.col(intervals_col)["intervals"]
    )
    cleaned = with_struct_fields(
        shelf.with_facts(doc_intervals, intervals_col),
        result,
        "text",
        "n_words",
        "n_removed",
        "removed",
    )
    return cleaned.withColumn("text", F.col("text").cast("string")).drop(
        intervals_col, shelf.seat
    )


def find_duplicate_intervals(
    docs: DataFrame, window: int = 20, shard_passages: int = PASSAGES_PER_SHARD
) -> DataFrame:
    """Return the word ranges (`row_key`, `start`, `end`) that `remove_duplicate_substrings` removes. They may overlap."""
    return _compute_intervals(
        Shelf.of(docs.select("doc_id", "text")), window, shard_passages
    )


def _compute_intervals(shelf: Shelf, window: int, shard_passages: int) -> DataFrame:
    if window < 1 or shard_passages < 8:
        raise ValueError("a window needs a word, and a shard at least eight passages")
    key_text_cols = (
        f"{shelf.seat}.{ROW_KEY}.*",
        text_or_empty().cast("binary").alias("text"),
    )
    anchors = materialize(
        shelf.rows.select(*key_text_cols).mapInArrow(
            partial(_find_anchors, window=window), _ANCHORS_SCHEMA
        )
    )
    repeated_anchors = stored(
        anchors.groupBy("anchor")
        .agg(F.sum("sightings").alias("copies"))
        .where("copies > 1")
    )
    n_passages, max_copies = (
        value or 0
        for value in repeated_anchors.agg(F.sum("copies"), F.max("copies")).first()
    )

    passages_per_salt = shard_passages // 4
    candidates = anchors.join(repeated_anchors, "anchor").withColumn(
        "salts", F.ceil(F.col("copies") / passages_per_salt)
    )
    plan_agg = F.collect_set(
        F.struct("start", "n_windows", "sightings", "anchor", "salts")
    ).alias("plan")
    plans = stored(
        candidates.groupBy(F.struct(*_ROW_KEY_COLUMNS).alias(ROW_KEY)).agg(plan_agg)
    )
    plan_col = unique_column_name("_plan", shelf.rows)
    planned = (
        shelf.with_facts(plans, plan_col, one_seat=True)
        .dropna(subset=plan_col)
        .select(*key_text_cols, f"{plan_col}.plan")
    )
    passages = planned.mapInArrow(
        lambda batches: _extract_passages(_deduplicate_rows(batches), window),
        _PASSAGES_SCHEMA,
    )

    round_results = [_search(passages, ceil(n_passages / shard_passages), window)]
    while (max_copies := ceil(max_copies / passages_per_salt)) > 1:
        unresolved_windows = round_results[-1].where(F.col("words").isNotNull())
        rekeyed = unresolved_windows.withColumns(
            {
                "anchor": F.xxhash64("words"),
                "sightings": F.lit(1),
                "salts": F.ceil(F.col("salts") / passages_per_salt),
            }
        )
        round_results.append(
            _search(rekeyed, ceil(unresolved_windows.count() / shard_passages), window)
        )
    duplicates = reduce(DataFrame.union, round_results).where(F.col("words").isNull())
    return duplicates.select(F.struct("doc", "version").alias(ROW_KEY), "start", "end")


def _deduplicate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate the rows of a bucket by row key."""
    seen = set()
    for batch in batches:
        index_by_key = {
            key: i
            for i, key in enumerate(
                zip(*(batch[name].to_pylist() for name in _ROW_KEY_COLUMNS))
            )
        }
        yield batch.take(
            pa.array(
                [i for key, i in index_by_key.items() if key not in seen], pa.int64()
            )
        )
        seen.update(index_by_key)


def _search(passages: DataFrame, n_shards: int, window: int) -> DataFrame:
    salt = F.pmod(F.xxhash64("doc", "version", "start"), "salts")
    sharded = passages.withColumn(
        "shard", F.pmod(F.xxhash64("anchor", salt), F.lit(max(n_shards, 1)))
    )
    return stored(
        sharded.groupBy("shard").applyInArrow(
            lambda shard: _search_shard(shard, window), _MATCHES_SCHEMA
        )
    )


def _find_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per passage. `sightings` counts the anchor's distinct positions in it, which can exceed 1 in repetitive text."""
    ngram_size = ceil(0.3 * window)
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    ):
        words = [text.split() for text in chunk["text"].to_pylist()]
        n_words = np.array([len(doc_words) for doc_words in words])
        n_windows = (n_words - window + 1).clip(min=0)
        if not n_windows.any():
            continue
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, n_words.sum()
        )
        ngram_hashes = reduce(
            lambda acc, x: acc * _HASH_MULTIPLIER + x,
            _iter_shifted_views(word_hashes, ngram_size),
        )
        sort_keys = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        minimizers = reduce(
            np.minimum, _iter_shifted_views(sort_keys, window - ngram_size + 1)
        )
        anchor_pos = minimizers[
            concat_ranges(np.cumsum(n_words) - n_words, n_windows)
        ].astype(np.uint32)
        anchor = ngram_hashes[anchor_pos].view(np.int64)
        start = concat_ranges(np.zeros_like(n_windows), n_windows)

        is_start = (start == 0) | (anchor != np.roll(anchor, 1))
        window_idx = np.arange(len(is_start))
        is_start = (
            window_idx - np.maximum.accumulate(window_idx * is_start)
        ) % _MAX_WINDOWS_PER_PASSAGE == 0
        passage_starts = np.flatnonzero(is_start)
        row_idx = np.repeat(np.arange(len(chunk)), n_windows)[passage_starts]
        yield pa.record_batch(
            {
                "doc": chunk["doc"].take(row_idx),
                "version": chunk["version"].take(row_idx),
                "start": start[passage_starts].astype(np.int32),
                "n_windows": np.diff(passage_starts, append=len(is_start)).astype(
                    np.int32
                ),
                "sightings": np.add.reduceat(
                    is_start | (anchor_pos != np.roll(anchor_pos, 1)),
                    passage_starts,
                    dtype=np.int32,
                ),
                "anchor": anchor[passage_starts],
            }
        )


def _iter_shifted_views(values: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield `width` shifted views, where view i holds element i of every sliding window of that width."""
    return (values[shift : len(values) - width + 1 + shift] for shift in range(width))


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    ):
        words = [text.split() for text in chunk["text"].to_pylist()]
        row_idx, plan = pc.list_parent_indices(chunk["plan"]), chunk["plan"].flatten()
        spans = zip(
            row_idx.to_pylist(),
            plan.field("start").to_pylist(),
            plan.field("n_windows").to_pylist(),
        )
        passages = [
            b" ".join(words[i][start : start + n_windows + window - 1])
            for i, start, n_windows in spans
        ]
        yield pa.record_batch(
            {name: chunk[name].take(row_idx) for name in ("doc", "version")}
            | {
                name: plan.field(name)
                for name in ("start", "sightings", "anchor", "salts")
            }
            | {"words": pa.array(passages, pa.binary())}
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return a shard's duplicate intervals (`words` null) and the windows that may be duplicated in another shard (`words` set)."""
    shard = shard.sort_by(
        [("doc", "ascending"), ("version", "ascending"), ("start", "ascending")]
    )
    passage_idx, offset, is_duplicate = _find_duplicate_windows(shard, window)

    is_run_start = is_duplicate & ((offset == 0) | ~np.roll(is_duplicate, 1))
    is_run_end = is_duplicate & np.roll((offset == 0) | ~is_duplicate, -1)
    is_unresolved = ~is_duplicate & (shard["salts"].to_numpy()[passage_idx] > 1)
    texts = shard["words"].take(passage_idx[is_unresolved]).to_pylist()
    windows = [
        b" ".join(text.split()[i : i + window])
        for text, i in zip(texts, offset[is_unresolved].tolist())
    ]

    start = (shard["start"].to_numpy()[passage_idx] + offset).astype(np.int32)
    output_idx = np.concatenate(
        [np.flatnonzero(is_run_start), np.flatnonzero(is_unresolved)]
    )
    return pa.table(
        {
            name: shard[name].take(passage_idx[output_idx])
            for name in ("doc", "version", "salts")
        }
        | {
            "start": start[output_idx],
            "end": np.concatenate([start[is_run_end], start[is_unresolved]]) + window,
        }
        | {"words": pa.array([None] * is_run_start.sum() + windows, pa.binary())}
    )


def _find_duplicate_windows(
    shard: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's passage index, its offset, and whether it occurs earlier. Passages must be in corpus order."""
    encoded_texts = shard["words"].combine_chunks().dictionary_encode()
    text_ids = encoded_texts.indices.to_numpy()
    word_lists = pc.split_pattern(encoded_texts.dictionary, b" ")
    vocabulary = word_lists.flatten().dictionary_encode()
    sizes = pc.list_value_length(word_lists).to_numpy() + 1
    starts = np.cumsum(sizes) - sizes
    symbols = np.insert(
        vocabulary.indices.to_numpy() + 1, word_lists.offsets.to_numpy()[1:], SEPARATOR
    )

    # Unless the anchor repeats within the passage, skip indexing its last passage and querying its first: neither yields a duplicate.
    anchors = shard["anchor"].to_numpy()
    has_repeated_anchor = shard["sightings"].to_numpy() > 1
    indexed = np.unique(
        text_ids[has_repeated_anchor | ~_first_occurrence_mask(anchors[::-1])[::-1]]
    )
    queried = np.unique(
        text_ids[has_repeated_anchor | ~_first_occurrence_mask(anchors)]
    )
    indexed, queried = (
        concat_ranges(starts[ids], sizes[ids]) for ids in (indexed, queried)
    )
    match_pos = np.full(len(symbols), NO_POSITION)
    if len(indexed):
        index = FMIndex(symbols[indexed], len(vocabulary.dictionary) + 1, window)
        match_lengths, first_match = index.matching_statistics(symbols[queried])
        match_pos[queried[match_lengths == window]] = indexed[
            first_match[match_lengths == window]
        ]

    # Distinct texts are stored in order of first occurrence, so for a later copy a match at the same position also counts as earlier.
    n_windows = sizes[text_ids] - window
    passage_idx = np.repeat(np.arange(len(shard)), n_windows)
    offset = concat_ranges(np.zeros_like(n_windows), n_windows)
    position = starts[text_ids][passage_idx] + offset
    return (
        passage_idx,
        offset,
        match_pos[position] < position + ~_first_occurrence_mask(text_ids)[passage_idx],
    )


def _first_occurrence_mask(values: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(values), bool)
    is_first[np.unique(values, return_index=True)[1]] = True
    return is_first


def _remove_intervals_batch(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    offsets = intervals.offsets.to_numpy()
    bounds = np.stack(
        [intervals.values.field(name).to_numpy() for name in ("start", "end")], axis=1
    )
    results = (
        _remove_intervals(text.as_py(), bounds[low:high])
        for text, low, high in zip(texts, offsets, offsets[1:])
    )
    cleaned, n_words, removed = zip(*results)
    spans = pa.StructArray.from_arrays(
        list(np.concatenate(removed).astype(np.int32).T), ["start", "end"]
    )
    n_removed = [int(np.diff(ranges).sum()) for ranges in removed]
    columns = [
        pa.array(cleaned, pa.binary()),
        n_words,
        n_removed,
        build_list_array(spans, [len(ranges) for ranges in removed]),
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "n_words", "n_removed", "removed"]
    )


def _remove_intervals(
    text: bytes | None, intervals: np.ndarray
) -> tuple[bytes | None, int, np.ndarray]:
    """Remove the word intervals and their trailing whitespace. Return the text, original word count and merged intervals."""
    byte_values = np.frombuffer(b" " + (text or b""), np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    if not len(intervals):
        return text, len(word_starts), intervals
    start_counts, end_counts = (
        np.bincount(bound, minlength=len(word_starts) + 1) for bound in intervals.T
    )
    merged = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    )
    byte_offsets = [0, *np.append(word_starts, len(text))[merged].tolist(), len(text)]
    cleaned = b"".join(
        text[low:high] for low, high in zip(byte_offsets[::2], byte_offsets[1::2])
    )
    return cleaned, len(word_starts), merged.reshape(-1, 2)
