"""Near-duplicate detection using SimHash fingerprints, BK-tree search in bounded shards, and connected components.

Fingerprints are deduplicated before the search. Any two within the Hamming radius agree on some
combination of bit blocks (Manku et al., WWW 2007), so each combination defines buckets, and each bucket
gets a BK-tree. Buckets are hash-partitioned into shards, and oversized ones are split across several.
The trees are materialized as a table, which is broadcast to the probes if it fits within a size limit.
Otherwise a sort-merge join sends each tree only to the tasks that probe it, bypassing driver memory.
"""

from collections.abc import Iterator
from itertools import combinations, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chartlake.llm.batches import make_text_udf
from chartlake.llm.bk_trees import BKForest
from chartlake.llm.documents import ROW_KEY, extract_doc_id, row_key
from chartlake.operators.columns import unique_column_name
from chartlake.operators.components import connected_components
from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import materialize

SEED = 42
SHARD_SIZE = 16384
MAX_BROADCAST_BYTES = 8 << 20

_TARGET_BUCKET_SIZE = 64
_MAX_TABLES = 64
_NODE_BYTES = 24
_SHARD_SCHEMA = "cell long, shard long, shards long, fingerprints array<long>, buckets array<long>, edges array<long>"


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash. Each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lower-cased. A text with fewer than `shingle_words`
    words forms a single shingle. Null texts and texts without words hash to zero.
    """

    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_simhash(text_bytes, shingle_words) for text_bytes in texts], pa.int64()
        )

    return make_text_udf(fingerprint_batch, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`; the search is exact.
    Texts without words are matched like any other, and texts are never truncated. Duplicate rows are
    preserved, a null id is the component id only if there is no other id, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    components = _assign_components(fingerprints, max_distance, shard_size)
    representatives = lookup_join(
        components, _select_representatives(components), "root", "inner"
    ).select("fingerprint", "leader")
    return lookup_join(fingerprints, representatives, "fingerprint", "inner").select(
        extract_doc_id(F.col(ROW_KEY)).alias("doc_id"),
        "fingerprint",
        extract_doc_id(F.col("leader")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the first row in corpus order, with all its columns, of each `find_near_duplicate_groups` group."""
    fingerprints = _compute_fingerprints(docs, shingle_words)
    key_col = unique_column_name("_key", docs)
    representatives = _select_representatives(
        _assign_components(fingerprints, max_distance, SHARD_SIZE)
    ).withColumnRenamed("leader", ROW_KEY)
    key_counts = (
        fingerprints.groupBy(ROW_KEY).count().join(representatives, ROW_KEY, "left")
    )
    is_representative = F.col("root").isNotNull()
    keys_to_drop = materialize(
        key_counts.where(~is_representative | (F.col("count") > 1)).select(
            F.col(ROW_KEY).alias(key_col), "root"
        )
    )

    # Join the texts only against the keys to drop. A representative with exact duplicates is also dropped,
    # then added back once.
    keyed_docs = docs.withColumn(key_col, row_key())
    duplicated_representatives = keys_to_drop.where(is_representative)
    deduplicated = keyed_docs.join(keys_to_drop, key_col, "left_anti")
    if not duplicated_representatives.isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(
                duplicated_representatives, key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = SHARD_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return edges between distinct `fingerprint` values that give the same components as all pairs within `radius`."""
    if not 0 <= radius < 64:
        raise ValueError("the radius must be 0 to 63 bits")
    n_fingerprints = fingerprints.count()
    masks = build_block_masks(n_fingerprints, radius)
    buckets = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    n_cells = max(1, ceil(2 * n_fingerprints * len(masks) / shard_size))
    entries = fingerprints.select("fingerprint", F.explode(buckets).alias("bucket"))
    entries = entries.withColumn("cell", F.pmod("bucket", F.lit(n_cells)))

    shard_counts = materialize(
        entries.groupBy("cell").agg(F.ceil(F.count("*") / shard_size).alias("shards"))
    )
    sharded = lookup_join(entries, shard_counts, "cell", "inner").withColumn(
        "shard", F.pmod(F.xxhash64("fingerprint"), "shards")
    )
    trees = materialize(
        sharded.groupBy("cell", "shard", "shards").applyInArrow(
            _build_shard, _SHARD_SCHEMA
        )
    )

    # Each shard probes its own trees and, if its cell (hash partition) was split, those of the cell's later shards.
    probes = trees.select(
        "cell",
        F.explode(F.sequence("shard", F.col("shards") - 1)).alias("shard"),
        F.col("fingerprints").alias("probes"),
        F.col("buckets").alias("probe_buckets"),
    )
    hinted_trees = (
        F.broadcast(trees)
        if n_fingerprints * len(masks) * _NODE_BYTES <= max_broadcast_bytes
        else trees.hint("merge")
    )
    shard_pairs = probes.join(hinted_trees, ["cell", "shard"]).select(
        "probes", "probe_buckets", *BKForest._fields
    )
    return shard_pairs.mapInArrow(
        lambda batches: _search_shards(batches, radius), "fingerprint long, linked long"
    )


def build_block_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `radius` are equal under at least one.

    Larger inputs split the 64 bits into more blocks. This produces more, wider masks, which keeps
    buckets small without changing the matches found.
    """
    n_blocks = radius + 1
    while (
        n_fingerprints >> (64 * (n_blocks - radius) // n_blocks) > _TARGET_BUCKET_SIZE
    ):
        if n_blocks == 64 or comb(n_blocks + 1, radius) > _MAX_TABLES:
            break
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, n_blocks - radius)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(F.col("text"), shingle_words)
    return materialize(
        docs.select(row_key().alias(ROW_KEY), fingerprint.alias("fingerprint"))
    )


def _assign_components(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its smallest row key (`first`) and its component's `root` fingerprint."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(ROW_KEY).alias("first"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_df, radius, shard_size)
    ).withColumnRenamed("node", "fingerprint")
    return distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _select_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("root").agg(F.min("first").alias("leader"))


def _build_shard(entries: pa.Table) -> pa.Table:
    forest = BKForest.build(
        entries["fingerprint"].to_numpy(), entries["bucket"].to_numpy()
    )
    group_keys = {name: entries[name][:1] for name in ("cell", "shard", "shards")}
    return pa.table(
        group_keys
        | {name: pa.array([values]) for name, values in forest._asdict().items()}
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the smallest in its component within a shard pair, instead of to every match."""
    for batch in batches:
        for row in zip(*batch.columns):
            probes, buckets, *forest_arrays = (field.values.to_numpy() for field in row)
            fingerprints = np.union1d(probes, forest_arrays[0])
            roots = np.arange(len(fingerprints))
            for probe, match in BKForest(*forest_arrays).within(
                radius, probes, buckets
            ):
                roots = _union_components(
                    roots,
                    np.searchsorted(fingerprints, probe),
                    np.searchsorted(fingerprints, match),
                )
            has_parent = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints[has_parent],
                    "linked": fingerprints[roots[has_parent]],
                }
            )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find over arrays of edges, pointing each node directly at the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
