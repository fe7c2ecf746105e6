"""Sampling-based frequent phrase mining (Toivonen, VLDB 1996) and collocation ranking.

*Candidates* are the phrases that reach a lowered support threshold in a sample. Their *negative border*
is the set of non-candidate phrases whose two longest subphrases are both candidates. A full pass counts
both sets. If no border phrase is frequent, no phrase beyond the border can be. Otherwise, further
passes expand the border past the frequent phrases until it contains none.

The border is never materialized: each task derives it from the candidates for the phrases it reads.
Candidates are broadcast as a size-bounded Bloom filter, whose false positives only add candidates. The
passes count by phrase hash, which can never undercount, and a final pass recounts the frequent phrases
by text. The sample, filter size and hashes therefore affect only the cost, never the result.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sized
from math import ceil, floor, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.batches import build_list_array, rebatch_by_size
from chartlake.llm.documents import stored, text_or_empty
from chartlake.llm.words import TokenizedWords, hashed, mix64, split_words
from chartlake.operators.joins import lookup_join

logger = logging.getLogger(__name__)

UNKNOWN_LANGUAGE = "und"
WORD_DELIMITERS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

MAX_FILTER_BYTES = 32 << 20

_FILTER_BYTES_PER_KEY = 2
_FILTER_SHIFTS = (1, 7, 13)
_FILTER_WORD_SHIFT = 19
_HASHING_BYTES, _SPELLING_BYTES = 1 << 20, 4 << 20
_KEYS_AT_ONCE, _PHRASES_AT_ONCE = 6 << 20, 1 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20
_BUCKETS_PER_TASK = 4
_ROWS_PER_RANKING = 1 << 20
_LINE_END = b"\n"


def find_top_collocations(
    counts: DataFrame, top: int = 2000, subsumed_percent: int = 100
) -> DataFrame:
    """Return the `top` multi-word phrases per language from the output of `count_frequent_phrases`.

    A phrase occurs `a` times among its language's `n` words. Splitting it into two parts that occur `l`
    and `r` times scores floor(1000 a n / (l r)) in exact arithmetic. The lowest-scoring split is used,
    taking the first on ties. A phrase is excluded if a longer phrase containing it accounts for at least
    `subsumed_percent` of its occurrences. `rank` orders by `score`, then `a`, both descending, then by
    the phrase's bytes.
    """
    candidates = counts.where("words >= 2").withColumnRenamed("count", "a")

    def take_words(n_words: Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), 1, n_words), " ")

    def drop_words(n_words: Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), n_words + 1, "words"), " ")

    # Checking one-word extensions is enough: any subsuming phrase contains one that is at least as frequent.
    subphrases = F.explode(
        F.array(take_words(F.col("words") - 1), drop_words(F.lit(1)))
    ).alias("phrase")
    extensions = (
        candidates.where("words > 2")
        .select("lang", subphrases, "a")
        .groupBy("lang", "phrase")
    )
    unsubsumed = candidates.join(
        extensions.agg(F.max("a").alias("longer")), ["lang", "phrase"], "left"
    ).where(
        F.col("longer").isNull()
        | (100 * F.col("longer") < subsumed_percent * F.col("a"))
    )

    splits = unsubsumed.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    )
    for name, part in (("l", take_words(F.col("k"))), ("r", drop_words(F.col("k")))):
        part_counts = counts.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias(name)
        )
        splits = lookup_join(
            splits.withColumn("part", part), part_counts, ["lang", "part"]
        )
    splits = lookup_join(
        splits,
        counts.where("words = 0").select("lang", F.col("count").alias("n")),
        "lang",
    )
    score = F.expr(
        "(1000 * CAST(a AS DECIMAL(19)) * n) DIV (CAST(l AS DECIMAL(19)) * r)"
    ).alias("score")
    min_splits = splits.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score, "k", "l", "r")).alias("cut")
    )
    ranked = min_splits.select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )

    # Rank within bounded, salted partitions first, so a language's final task only receives their top rows.
    salt = F.pmod(F.xxhash64("phrase"), F.lit(1 + counts.count() // _ROWS_PER_RANKING))
    for partition_cols in (["lang", salt], ["lang"]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(
                F.desc("score"), F.desc("a"), "phrase"
            )
        )
        ranked = ranked.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def count_frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    sample_share: float = 0.1,
    expansion: int = 2,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return, per `lang`, each `phrase` of up to `max_words` `words` with an exact `count` of at least `min_count`.

    Texts are lowercased (A-Z only), split into segments on `PHRASE_DELIMITERS`, then tokenized on
    `WORD_DELIMITERS`. Phrases never cross segments, and overlapping occurrences are all counted. The empty
    phrase holds the language's total word count. When a border phrase turns out to be frequent, the next
    pass expands the border by `expansion` words.

    Null text is treated as empty and a null language as `und`. Texts are never truncated, duplicate
    rows are counted separately, other columns are ignored, and empty input returns no rows.
    """
    if min(min_count, max_words, expansion) < 1:
        raise ValueError("min_count, max_words and expansion must be at least 1")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        lang.alias("lang"), text_or_empty().cast("binary").alias("text")
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    # Set the threshold two standard deviations below the expected sample count of a phrase at `min_count`.
    expected_count = sample_share * min_count
    sample_threshold = max(2, floor(expected_count - 2 * sqrt(expected_count)))
    sample = texts.sample(float(sample_share), seed=0)
    candidate_keys = _find_frequent_keys(
        sample, _CountingPass(max_words), sample_threshold, n_bytes * sample_share
    )

    counting_pass = _CountingPass(
        max_words, proposed=_build_bloom_filter(candidate_keys, max_filter_bytes)
    )
    frequent = new_keys = _find_frequent_keys(texts, counting_pass, min_count, n_bytes)
    while n_failures := new_keys.where("key & 1 = 1").count():
        logger.info(
            "%d phrases on the border at depth %d are frequent; expanding",
            n_failures,
            counting_pass.border,
        )
        frequent_filter = _build_bloom_filter(frequent, max_filter_bytes)
        counting_pass = counting_pass._replace(
            frequent=frequent_filter,
            settled=counting_pass.border,
            border=counting_pass.border + expansion,
        )
        new_keys = _find_frequent_keys(texts, counting_pass, min_count, n_bytes)
        frequent = frequent.union(new_keys)

    return _count_exact_phrases(
        texts,
        _build_bloom_filter(frequent, max_filter_bytes),
        max_words,
        min_count,
        n_bytes,
    )


class _CountingPass(NamedTuple):
    """Configuration that selects the phrases to count in one pass.

    A phrase has *depth* 0 if it and all of its subphrases are in the `proposed` candidate filter, and
    otherwise one more than its deepest subphrase; depth 1 is the negative border. Earlier passes have
    counted depths up to `settled` and recorded their results in the `frequent` filter. This pass counts
    the remaining depths up to `border`, pruning phrases with a subphrase known to be infrequent. If
    `proposed` is None, every phrase is a candidate.
    """

    max_words: int
    proposed: Broadcast | None = None
    frequent: Broadcast | None = None
    settled: int = -1
    border: int = 1

    def keys(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the hash of each occurrence to count. The low bit flags phrases that expand the border if frequent."""
        words, word_keys = _split_and_hash_words(batch)
        starts = np.arange(len(word_keys))
        keys = word_keys
        depths = np.zeros(len(word_keys), np.int16)
        for length in range(1, self.max_words + 1):
            if self.proposed is not None:
                depths += (depths > 0) | ~_might_contain(self.proposed, keys)
            is_new = depths > self.settled
            can_extend = depths < self.border
            yield ((keys >> 1 << 1) | (~can_extend & (length < self.max_words)))[is_new]
            if self.frequent is not None:
                can_extend &= is_new | _might_contain(self.frequent, keys)
            prefix_idx = _find_extendable_phrases(words, starts, can_extend)
            starts = starts[prefix_idx]
            depths = np.maximum(depths[prefix_idx], depths[prefix_idx + 1])
            keys = mix64(keys[prefix_idx]) + word_keys[starts + length]


def _split_and_hash_words(batch: pa.RecordBatch) -> tuple[TokenizedWords, np.ndarray]:
    """Return the tokenized words and a hash of (word, language) for each occurrence."""
    words = split_words(batch["text"], WORD_DELIMITERS, PHRASE_DELIMITERS)
    lang_hashes = hashed(batch["lang"].cast("binary"), seed=0)
    return words, hashed(words.distinct)[words.ids] ^ lang_hashes[words.rows]


def _find_extendable_phrases(
    words: TokenizedWords, starts: np.ndarray, is_eligible: np.ndarray
) -> np.ndarray:
    """Return the indices of the phrases, all of equal length, that can be extended by one word.

    Both the phrase and the one starting at the next word must be eligible and in the same segment.
    """
    prefix_idx = np.flatnonzero(
        is_eligible[:-1] & is_eligible[1:] & (np.diff(starts) == 1)
    )
    return prefix_idx[(np.diff(words.pieces) == 0)[starts[prefix_idx]]]


def _aggregate_by_bucket(
    texts: DataFrame,
    n_bytes: float,
    map_fn: Callable,
    partial_schema: str,
    reduce_fn: Callable,
    output_schema: str,
) -> DataFrame:
    """Run one counting pass, shuffling partial counts as arrays per hash bucket. Bucket count scales with text size."""
    n_buckets = max(1, ceil(n_bytes / _TEXT_BYTES_PER_BUCKET))
    n_tasks = max(
        min(n_buckets, texts.sparkSession.sparkContext.defaultParallelism),
        n_buckets // _BUCKETS_PER_TASK,
    )
    partial_counts = texts.mapInArrow(
        lambda batches: map_fn(batches, n_buckets), f"bucket long, {partial_schema}"
    )
    return stored(
        partial_counts.repartition(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(reduce_fn, output_schema)
    )


def _buffer_parts(parts: Iterable[Sized], n_entries: int) -> Iterator[list]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        if (size := size + len(part)) >= n_entries:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _get_bucket_ids(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((keys >> 32) * n_buckets >> 32).view(np.int64)


def _find_frequent_keys(
    texts: DataFrame, counting_pass: _CountingPass, min_count: int, n_bytes: float
) -> DataFrame:
    """Return each phrase `key` that the pass counts at least `min_count` times."""

    def count_partition(
        batches: Iterable[pa.RecordBatch], n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        keys = (
            part
            for batch in rebatch_by_size(batches, _HASHING_BYTES)
            for part in counting_pass.keys(batch)
        )
        return (
            _count_buffered_keys(buffer, n_buckets)
            for buffer in _buffer_parts(keys, _KEYS_AT_ONCE)
        )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        keys, counts = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("keys", "counts")
        )
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return pa.table({"key": unique_keys[np.bincount(inverse, counts) >= min_count]})

    return _aggregate_by_bucket(
        texts,
        n_bytes,
        count_partition,
        "keys array<long>, counts array<int>",
        merge_counts,
        "key long",
    )


def _count_buffered_keys(buffer: list[np.ndarray], n_buckets: int) -> pa.RecordBatch:
    """Count the buffered keys. Clears `buffer` right after copying it to free memory."""
    keys = np.concatenate(buffer)
    buffer.clear()
    keys.sort()
    runs = pc.run_end_encode(keys)
    keys = runs.values.to_numpy()
    counts = np.diff(runs.run_ends.to_numpy(), prepend=np.int32(0))
    buckets, sizes = np.unique(_get_bucket_ids(keys, n_buckets), return_counts=True)
    return pa.record_batch(
        {
            "bucket": buckets,
            "keys": build_list_array(keys.view(np.int64), sizes),
            "counts": build_list_array(counts, sizes),
        }
    )


def _build_bloom_filter(keys: DataFrame, max_bytes: int) -> Broadcast:
    """Build and broadcast a Bloom filter that sets three bits of one 64-bit word per key.

    Only the filter's words are collected to the driver, never the keys.
    """
    n_words = max(1, min(keys.count() * _FILTER_BYTES_PER_KEY, max_bytes) // 8)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    word_idx = (
        (F.shiftrightunsigned("key", _FILTER_WORD_SHIFT) % n_words)
        .cast("int")
        .alias("place")
    )
    nonzero_words = (
        keys.groupBy(word_idx).agg(F.bit_or(F.expr(mask_sql)).alias("bits")).toArrow()
    )
    bitset = np.zeros(n_words, np.uint64)
    bitset[nonzero_words["place"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return keys.sparkSession.sparkContext.broadcast(bitset)


def _might_contain(bloom_filter: Broadcast, keys: np.ndarray) -> np.ndarray:
    bitset = bloom_filter.value
    words = bitset[((keys >> _FILTER_WORD_SHIFT) % len(bitset)).view(np.int64)]
    matches = np.ones(len(keys), np.uint64)
    for shift in _FILTER_SHIFTS:
        matches &= words >> ((keys >> shift) & 63)
    return matches.astype(bool)


def _count_exact_phrases(
    texts: DataFrame, frequent: Broadcast, max_words: int, min_count: int, n_bytes: int
) -> DataFrame:
    """Return phrases that pass the Bloom filter and reach `min_count` by exact text, plus word totals per language."""

    def aggregate_columns(
        counts: pa.Table, agg_func: str, *value_cols: str
    ) -> pa.Table:
        keys = counts.drop_columns(value_cols).column_names
        totals = counts.group_by(keys, use_threads=False).aggregate(
            [(name, agg_func) for name in value_cols]
        )
        return totals.rename_columns([*keys, *value_cols])

    def count_partition(
        batches: Iterable[pa.RecordBatch], n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        for buffer in _buffer_parts(
            _count_candidate_phrases(batches, frequent, max_words), _PHRASES_AT_ONCE
        ):
            counts = pa.Table.from_batches(buffer)
            bucketed = counts.set_column(
                0, "bucket", [_get_bucket_ids(counts["key"].to_numpy(), n_buckets)]
            )
            packed = aggregate_columns(
                aggregate_columns(bucketed, "sum", "count"), "list", "phrase", "count"
            )
            yield from packed.set_column(
                2, "phrase", pc.binary_join(packed["phrase"], _LINE_END)
            ).to_batches()

    def merge_counts(bucket: pa.Table) -> pa.Table:
        langs = bucket["lang"].take(
            pc.list_parent_indices(bucket["count"].combine_chunks())
        )
        phrases, counts = map(
            pc.list_flatten,
            (pc.split_pattern(bucket["phrase"], _LINE_END), bucket["count"]),
        )
        totals = aggregate_columns(
            pa.table({"lang": langs, "phrase": phrases, "count": counts}),
            "sum",
            "count",
        )
        return totals.filter(
            (pc.field("count") >= min_count) | (pc.field("phrase") == b"")
        )

    schema_prefix = "lang string, phrase binary, count"
    counts = _aggregate_by_bucket(
        texts,
        n_bytes,
        count_partition,
        f"{schema_prefix} array<long>",
        merge_counts,
        f"{schema_prefix} long",
    )
    phrase = F.col("phrase").cast("string")
    return counts.select(
        "lang", phrase, F.regexp_count(phrase, F.lit("[^ ]+")).alias("words"), "count"
    )


def _count_candidate_phrases(
    batches: Iterable[pa.RecordBatch], frequent: Broadcast, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield counts by text for phrases that pass the Bloom filter, encoding each as (prefix ID, last word ID)."""
    for batch in rebatch_by_size(batches, _SPELLING_BYTES):
        words, word_keys = _split_and_hash_words(batch)
        encoded_langs = pc.dictionary_encode(batch["lang"])
        n_distinct = len(words.distinct)
        langs = encoded_langs.dictionary
        phrase_ids = encoded_langs.indices.to_numpy()[words.rows]
        phrases = pa.array([b""] * len(langs), pa.large_binary())
        yield _build_counts_batch(langs, phrases, phrase_ids, np.uint64(0))

        starts = np.arange(len(word_keys))
        keys = word_keys
        for length in range(1, max_words + 1):
            is_candidate = _might_contain(frequent, keys)
            starts = starts[is_candidate]
            keys = keys[is_candidate]
            phrase_ids = phrase_ids[is_candidate]
            encoded_phrases = pc.dictionary_encode(
                phrase_ids.astype(np.int64) * n_distinct
                + words.ids[starts + length - 1]
            )
            prefix_ids, last_word_ids = np.divmod(
                encoded_phrases.dictionary.to_numpy(), n_distinct
            )
            separator = pa.scalar(b" " if length > 1 else b"", pa.large_binary())
            phrases = pc.binary_join_element_wise(
                phrases.take(prefix_ids), words.distinct.take(last_word_ids), separator
            )
            langs = langs.take(prefix_ids)
            phrase_ids = encoded_phrases.indices.to_numpy()
            yield _build_counts_batch(langs, phrases, phrase_ids, keys)

            prefix_idx = _find_extendable_phrases(
                words, starts, np.ones(len(starts), bool)
            )
            starts = starts[prefix_idx]
            phrase_ids = phrase_ids[prefix_idx]
            keys = mix64(keys[prefix_idx]) + word_keys[starts + length]


def _build_counts_batch(
    langs: pa.Array, phrases: pa.Array, phrase_ids: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    counts = np.bincount(phrase_ids, minlength=len(phrases))
    phrase_keys = np.zeros(len(phrases), np.uint64)
    phrase_keys[phrase_ids] = keys
    batch = pa.record_batch(
        {
            "key": phrase_keys,
            "lang": langs,
            "phrase": phrases.cast("binary"),
            "count": counts,
        }
    )
    return batch.filter(counts > 0)
