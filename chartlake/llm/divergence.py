"""Measure how term distributions diverge between the sources of a corpus.

The first pass builds an exact vocabulary of the terms that meet a minimum document frequency in their
language. Executors build a minimal perfect hash for each vocabulary shard. The shards are broadcast, and
a second pass counts each source's terms in dense arrays, so it shuffles (shard, slot) indices instead of
term text and never shuffles rare terms. Sources are then compared in blocks, each covering one shard
and two tiles of sources.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.batches import build_list_array, rebatch_by_size
from chartlake.llm.documents import stored, text_or_empty
from chartlake.llm.perfect_hash import NOT_FOUND, PerfectHash, hash_keys
from chartlake.llm.words import split_words
from chartlake.operators.joins import lookup_join

# Terms are runs of ASCII letters and non-ASCII characters.
TERM_DELIMITERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())

SCALE = 1_000_000_000
TERMS_PER_SHARD = 1 << 15
SOURCES_PER_TILE = 32
MAX_BROADCAST_BYTES = 64 << 20

_BATCH_BYTES = 8 << 20
_SLOTS_AT_ONCE = 8 << 20
_SHARDS_SCHEMA = "lang string, shard int, n_shards int, size int, n_bytes long, pilots array<int>, terms array<binary>"
_COUNTS_SCHEMA = "lang string, source string, shard int, slot int, count long"
_GROUP = ["lang", "source"]
_TERM = ["lang", "shard", "slot"]


class TermCounts(NamedTuple):
    """All (`lang`, `source`) `groups`, each language's vocabulary `shards`, and the nonzero term `counts`."""

    groups: DataFrame
    shards: DataFrame
    counts: DataFrame

    def terms(self) -> DataFrame:
        """Return the `term` for each (`lang`, `shard`, `slot`)."""
        terms = self.shards.select(
            "lang", "shard", F.posexplode("terms").alias("slot", "term")
        )
        return terms.withColumn("term", F.col("term").cast("string"))


def count_terms(
    docs: DataFrame,
    min_docs: int = 10,
    shard_terms: int = TERMS_PER_SHARD,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> TermCounts:
    """Count, per `lang` and `source`, the terms that occur in at least `min_docs` documents of the language.

    A-Z is lowercased. Each broadcast is limited to `max_broadcast_bytes` plus one shard; a larger
    vocabulary is counted in multiple passes, with the same result.

    A null text, language or source is treated as the empty string. Texts are never truncated, duplicate
    rows count as separate documents, other columns are ignored, and empty input returns no groups.
    """
    group_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in _GROUP
    )
    texts = docs.select(*group_cols, text_or_empty().cast("binary").alias("text"))
    doc_freqs = texts.drop("source").mapInArrow(
        _count_document_frequencies, "lang string, term binary, docs long"
    )
    vocabulary = stored(
        doc_freqs.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"))
        .where(F.col("docs") >= min_docs)
    )

    shard_counts = stored(
        vocabulary.groupBy("lang").agg(
            F.ceil(F.count("*") / shard_terms).cast("int").alias("n_shards")
        )
    )
    sharded = lookup_join(vocabulary, shard_counts, "lang").withColumn(
        "shard", F.pmod(F.xxhash64("term"), "n_shards").cast("int")
    )
    shards = stored(
        sharded.groupBy("lang", "shard").applyInArrow(_build_shard, _SHARDS_SCHEMA)
    )

    byte_offset = F.sum("n_bytes").over(Window.orderBy("lang", "shard")) - F.col(
        "n_bytes"
    )
    plan = stored(
        shards.select(
            "lang", "shard", F.floor(byte_offset / max_broadcast_bytes).alias("turn")
        )
    )
    pass_ids = sorted(
        pass_id for (pass_id,) in plan.select("turn").distinct().collect()
    ) or [0]
    shards_by_pass = (
        shards.join(
            plan.where(F.col("turn") == pass_id), ["lang", "shard"], "left_semi"
        )
        for pass_id in pass_ids
    )
    counts = reduce(
        DataFrame.union,
        (_count_shard_terms(texts, pass_shards) for pass_shards in shards_by_pass),
    )
    return TermCounts(texts.select(_GROUP).distinct(), shards, counts)


def compute_source_divergence(
    term_counts: TermCounts,
    smoothing: int = 2,
    top_terms: int = 10,
    tile_sources: int = SOURCES_PER_TILE,
) -> DataFrame:
    """Return, per `lang` and `source`, its divergence from each other source and its most distinctive terms.

    A term's scaled probability is p = 1 + floor(`SCALE` (count + `smoothing`) / (N + `smoothing` V)), given
    N occurrences of the language's V vocabulary terms. The divergence between two probabilities is
    floor((p - q)^2 / (p + q)), all in exact integer arithmetic. Where `part` is "pair", `item` is another
    source in the language and `value` is the divergence summed over the vocabulary, or 0 if it is empty.
    Where `part` is "term", `item` is one of the `top_terms` overrepresented in the source relative to its
    language, and `value` is that term's divergence. `rank` orders each source and part by descending
    value, breaking ties by the item's bytes.
    """
    if smoothing < 1:
        raise ValueError("smoothing must be at least 1")

    def smoothed_prob(count_sql: str, total_sql: str) -> Column:
        numerator = f"{SCALE} * CAST({count_sql} + {smoothing} AS DECIMAL(20))"
        return F.expr(
            f"1 + ({numerator}) DIV greatest({total_sql} + {smoothing} * n_terms, 1)"
        )

    totals = term_counts.groups.join(
        term_counts.counts.groupBy(_GROUP).agg(F.sum("count").alias("total")),
        _GROUP,
        "left",
    )
    vocab_sizes = term_counts.shards.groupBy("lang").agg(F.sum("size").alias("n_terms"))
    n_tiles = F.ceil(F.count("*") / tile_sources).alias("n_tiles")
    lang_stats = (
        totals.groupBy("lang")
        .agg(F.sum("total").alias("lang_total"), n_tiles)
        .join(vocab_sizes, "lang", "left")
    )
    groups = stored(lookup_join(totals, lang_stats, "lang").fillna(0))
    observed_probs = lookup_join(term_counts.counts, groups, _GROUP).withColumn(
        "p", smoothed_prob("count", "total")
    )

    lang_counts = term_counts.counts.groupBy(_TERM).agg(
        F.sum("count").alias("lang_count")
    )
    joined = observed_probs.join(
        stored(lang_counts.join(term_counts.terms().hint("merge"), _TERM)), _TERM
    )
    overrepresented = joined.withColumn(
        "q", smoothed_prob("lang_count", "lang_total")
    ).where("p > q")
    terms = overrepresented.selectExpr(
        *_GROUP, "term AS item", "(p - q) * (p - q) DIV (p + q) AS value"
    )

    unseen_probs = groups.withColumn("p", smoothed_prob("0", "total"))
    shard_defaults = unseen_probs.join(
        term_counts.shards.select("lang", "shard", "size"), "lang", "left"
    ).fillna(0)
    pairs = _rank_items(
        _compute_pairwise_differences(observed_probs, shard_defaults), "pair"
    )
    return pairs.union(_rank_items(terms, "term").where(F.col("rank") <= top_terms))


def _iter_sorted_groups(rows: pa.RecordBatch, name: str) -> Iterator[tuple[str, slice]]:
    """Iterate over the distinct values of column `name` and their row slices. `rows` must be sorted by it."""
    runs = pc.run_end_encode(rows[name])
    ends = runs.run_ends.to_pylist()
    return zip(runs.values.to_pylist(), map(slice, [0, *ends], ends))


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        sorted_batch = batch.sort_by("lang")
        for lang, lang_slice in _iter_sorted_groups(sorted_batch, "lang"):
            words = split_words(sorted_batch["text"][lang_slice], TERM_DELIMITERS)
            if n_terms := len(words.distinct):
                doc_term_keys = np.sort(words.rows * n_terms + words.ids)
                doc_freqs = np.bincount(
                    doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0] % n_terms
                )
                terms = words.distinct.cast("binary")
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, n_terms), "term": terms, "docs": doc_freqs}
                )


def _build_shard(terms: pa.Table) -> pa.Table:
    table = PerfectHash.build(terms["term"].combine_chunks())
    return pa.table(
        {
            **{name: terms[name][:1] for name in ("lang", "shard", "n_shards")},
            "size": pa.array([len(terms)], pa.int32()),
            "n_bytes": [table.pilots.nbytes + table.keys.nbytes + terms[:1].nbytes],
            "pilots": build_list_array(table.pilots, [len(terms)]),
            "terms": build_list_array(table.keys, [len(terms)]),
        }
    )


class _Lexicon:
    """Term lookup over one language's broadcast shards, with slots numbered contiguously across shards."""

    def __init__(self, shards: pa.RecordBatch):
        self.n_shards = shards["n_shards"][0].as_py()
        self.shards = shards["shard"].to_numpy()
        self.offsets = np.concatenate([[0], np.cumsum(shards["size"].to_numpy())])
        self.tables = [
            PerfectHash(pilots.values.to_numpy(), terms.values)
            for pilots, terms in zip(shards["pilots"], shards["terms"])
        ]

    def slots(self, terms: pa.Array) -> np.ndarray:
        hashes = hash_keys(terms)
        slots = np.full(len(terms), NOT_FOUND)
        shard_ids = hashes[:, 0].astype(np.int64) % self.n_shards
        for shard, offset, table in zip(self.shards, self.offsets, self.tables):
            term_idx = np.flatnonzero(shard_ids == shard)
            local_slots = table.slots(terms.take(term_idx), hashes[term_idx])
            slots[term_idx] = np.where(
                local_slots == NOT_FOUND, NOT_FOUND, offset + local_slots
            )
        return slots

    def rows(self, lang: str, source: str, counts: np.ndarray) -> pa.RecordBatch:
        nonzero_slots = np.flatnonzero(counts)
        shard_idx = self.offsets.searchsorted(nonzero_slots, "right") - 1
        group_cols = {
            "lang": pa.repeat(lang, len(nonzero_slots)),
            "source": pa.repeat(source, len(nonzero_slots)),
        }
        local_slots = (nonzero_slots - self.offsets[shard_idx]).astype(np.int32)
        return pa.record_batch(
            {
                **group_cols,
                "shard": self.shards[shard_idx],
                "slot": local_slots,
                "count": counts[nonzero_slots],
            }
        )


def _count_shard_terms(texts: DataFrame, shards: DataFrame) -> DataFrame:
    """Count the terms of the given shards in a single pass over the texts."""
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(
        shards.toArrow().sort_by("lang").combine_chunks().to_batches()
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicons = {
            lang: _Lexicon(batch[rows])
            for batch in broadcast_shards.value
            for lang, rows in _iter_sorted_groups(batch, "lang")
        }
        counters, n_slots = {}, 0
        for group, slots in _iter_slots_by_group(batches, lexicons):
            if group not in counters:
                if n_slots >= _SLOTS_AT_ONCE:
                    yield from (
                        lexicons[lang].rows(lang, source, counter)
                        for (lang, source), counter in counters.items()
                    )
                    counters, n_slots = {}, 0
                counters[group] = np.zeros(lexicons[group[0]].offsets[-1], np.int64)
                n_slots += len(counters[group])
            np.add.at(counters[group], slots, 1)
        yield from (
            lexicons[lang].rows(lang, source, counter)
            for (lang, source), counter in counters.items()
        )

    counts = stored(
        texts.mapInArrow(count_partition, _COUNTS_SCHEMA)
        .groupBy("source", *_TERM)
        .agg(F.sum("count").alias("count"))
    )
    broadcast_shards.unpersist()
    return counts


def _iter_slots_by_group(
    batches: Iterable[pa.RecordBatch], lexicons: dict[str, _Lexicon]
) -> Iterator[tuple[tuple[str, str], np.ndarray]]:
    """Yield the slot of every in-vocabulary term occurrence, grouped by language and source."""
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        sorted_batch = batch.sort_by([(name, "ascending") for name in _GROUP])
        for lang, lang_slice in _iter_sorted_groups(sorted_batch, "lang"):
            if lang in lexicons:
                words = split_words(sorted_batch["text"][lang_slice], TERM_DELIMITERS)
                slots = lexicons[lang].slots(words.distinct)[words.ids]
                for source, source_slice in _iter_sorted_groups(
                    sorted_batch[lang_slice], "source"
                ):
                    source_slots = slots[
                        slice(
                            *words.rows.searchsorted(
                                [source_slice.start, source_slice.stop]
                            )
                        )
                    ]
                    yield (lang, source), source_slots[source_slots != NOT_FOUND]


def _compute_pairwise_differences(
    observed_probs: DataFrame, shard_defaults: DataFrame
) -> DataFrame:
    """Sum the divergence per source pair, using observed term probabilities and per-shard defaults for unseen terms."""
    columns = (*_GROUP, "n_tiles", "shard", "p")
    probs = observed_probs.select(*columns, "slot").unionByName(
        shard_defaults.select(*columns, "size"), allowMissingColumns=True
    )
    tiled = probs.withColumn("tile", F.pmod(F.xxhash64("source"), "n_tiles"))
    replicated = tiled.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    )
    tile_pairs = replicated.withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    ).drop("n_tiles")
    partial_sums = tile_pairs.groupBy("lang", "shard", "low", "high").applyInArrow(
        _compare_tiles, "lang string, source string, item string, value long"
    )
    return partial_sums.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))


def _compare_tiles(cell: pa.Table) -> pa.Table:
    sources = cell.filter(cell["slot"].is_null())
    observed = cell.filter(cell["slot"].is_valid())
    source_names = sources["source"].combine_chunks()
    probs = np.repeat(
        sources["p"].to_numpy()[:, None], sources["size"][0].as_py(), axis=1
    )
    probs[
        pc.index_in(observed["source"], source_names).to_numpy(),
        observed["slot"].to_numpy(),
    ] = observed["p"].to_numpy()

    pair_mask = np.triu(
        sources["other"].to_numpy()[:, None] == sources["tile"].to_numpy(), 1
    )
    sums = [
        ((p - probs[row_mask]) ** 2 // (p + probs[row_mask])).sum(axis=1)
        for p, row_mask in zip(probs, pair_mask)
    ]
    left_idx, right_idx = pair_mask.nonzero()
    return pa.table(
        {
            "lang": pa.repeat(cell["lang"][0], 2 * len(left_idx)),
            "source": source_names.take(np.concatenate([left_idx, right_idx])),
            "item": source_names.take(np.concatenate([right_idx, left_idx])),
            "value": np.concatenate(2 * sums),
        }
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(_GROUP).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *_GROUP, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
