"""Exact top-k inner-product search with block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024).

A term is a (dimension, sign) pair. Vectors are sharded by their largest-magnitude term, ordered within
each shard so that similar vectors are adjacent, and split into blocks that store each term's maximum.
The dot product of a query's terms with those maxima is an upper bound on every score in the block. Blocks
are scored from their forward index in descending order of that bound, until it falls below the k-th score.

The index is materialized once and never reshuffled; queries are broadcast to it in size-limited batches.
Each query first searches its home shard, the one it would be indexed in. The k-th score found there is
its threshold for all other shards, which are searched only if their upper bound reaches that threshold.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chartlake.llm.batches import build_list_array, concat_ranges
from chartlake.llm.documents import stored

BLOCK_ROWS = 32
SHARD_CELLS = 1 << 19
MAX_BROADCAST_BYTES = 32 << 20

# Range partition boundaries are sampled, so partition sizes vary. Target less than a full shard.
_RANGE_FILL_FACTOR = 0.8
_QUERY_BATCH_SIZE = 512
_EXACT_DOUBLE_LIMIT = 2.0**52
_MATCHES_SCHEMA = "query_id long, vec_id long, score long"

# Sentinels at the limits of the long range: no match, and scores at or beyond the lower or upper limit.
_NO_SCORE = -(2**63) + 1
_TOO_LOW = -(2**63) + 2
_TOO_HIGH = 2**63 - 1


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(`scale` * x), stored as a double so that it is exact at any magnitude.

    Return null if the vector is null, or if any component is null or non-finite after scaling.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    floored = F.transform(scaled, lambda x: F.rint(x) - (F.rint(x) > x).cast("int"))
    return F.when(F.forall(scaled, lambda x: F.abs(x) < float("inf")), floored)


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    shard_cells: int = SHARD_CELLS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return up to `k` best matches for each query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must have `vec_id` and `vector`, an array of integer values of any magnitude, such as
    the output of `quantize`. The score is the exact inner product, and ties go to the smaller id. An
    overflow error is raised only if a returned score is at or beyond the limits of the long range.

    A query never matches its own id. Rows with a null id or vector are skipped, duplicate ids keep the
    greatest vector, and shorter vectors are zero-padded. Other columns are ignored. If either input
    is empty, no rows are returned.
    """
    return search_index(
        queries, build_index(corpus, shard_cells), k, max_broadcast_bytes
    )


def build_index(corpus: DataFrame, shard_cells: int = SHARD_CELLS) -> DataFrame:
    """Build an index with one row per block, which can be saved as Parquet and reused with `search_index`."""
    vectors = _prepare_vectors(corpus)
    n_rows, n_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    rows_per_shard = max(1, shard_cells // max(n_dims or 0, BLOCK_ROWS))
    n_partitions = max(1, ceil(n_rows / rows_per_shard / _RANGE_FILL_FACTOR))
    sorted_df = vectors.repartitionByRange(n_partitions, "place").sortWithinPartitions(
        "place"
    )
    vector_type = vectors.schema["vector"].dataType.simpleString()
    schema = f"shard long, lowest long, highest long, ids array<long>, forward {vector_type}, maxima array<double>"
    return stored(
        sorted_df.mapInArrow(
            lambda batches: map(
                _build_blocks, _rebatch_by_rows(batches, rows_per_shard)
            ),
            schema,
        )
    )


def search_index(
    queries: DataFrame,
    index: DataFrame,
    k: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Search an index created by `build_index`. See `top_k_search` for the result format."""
    if k < 1:
        raise ValueError("k must be at least 1")
    query_batches = _split_query_batches(_prepare_vectors(queries), max_broadcast_bytes)
    top_matches = reduce(
        DataFrame.union,
        (_search_query_batch(batch, index, k) for batch in query_batches),
    )
    overflow_error = F.raise_error(
        F.format_string(
            "the score of query %d and vector %d fits no long", "query_id", "vec_id"
        )
    )
    score = F.col("score")
    return top_matches.withColumn(
        "score",
        F.when(score.isin(_TOO_LOW, _TOO_HIGH), overflow_error).otherwise(score),
    )


class BlockIndex(NamedTuple):
    """Per-block row ids, forward index and term maxima. A partial block is padded by repeating its last row."""

    ids: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "BlockIndex":
        order = np.concatenate(
            _bisect_into_blocks(
                vectors.clip(-(2**32), 2**32).astype(np.float32), np.argsort(ids)
            )
        )
        row_indices = np.pad(order, (0, -len(order) % BLOCK_ROWS), "edge").reshape(
            -1, BLOCK_ROWS
        )
        forward = vectors[row_indices]
        maxima = np.hstack(
            [forward.max(axis=1), -forward.min(axis=1).astype(np.float64)]
        )
        # Bounds are summed in floating point, so inflate the maxima by more than the possible rounding error.
        return cls(ids[row_indices], forward, maxima + np.abs(maxima) * 2.0**-36)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray | int = _NO_SCORE,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top-k ids and scores, and the total number of blocks scored.

        Only scores at or above the query's threshold are kept, and results are padded with `_NO_SCORE`.
        """
        top_ids = np.zeros((len(queries), k), np.int64)
        top_scores = np.full((len(queries), k), _NO_SCORE)
        kth_scores = np.maximum(top_scores[:, -1], thresholds)
        bounds = _compute_upper_bounds(queries, self.maxima)
        is_padding = np.pad(np.diff(self.ids) == 0, ((0, 0), (1, 0)))
        query_norms = _compute_clipped_norms(queries)
        block_norms = _compute_clipped_norms(self.forward).max(axis=1)
        active, n_scored = np.arange(len(queries)), 0
        for next_block in np.argsort(-bounds, axis=1).T:
            active = active[bounds[active, next_block[active]] >= kth_scores[active]]
            if not len(active):
                break
            block = next_block[active]
            n_scored = n_scored + len(active)
            scores = _compute_dot_products(
                self.forward[block],
                queries[active],
                block_norms[block],
                query_norms[active],
            )
            is_self_match = self.ids[block] == query_ids[active, None]
            scores[
                is_padding[block] | is_self_match | (scores < kth_scores[active, None])
            ] = _NO_SCORE

            has_candidates = scores.max(axis=1) > _NO_SCORE
            rows = active[has_candidates]
            ids = np.hstack([top_ids[rows], self.ids[block[has_candidates]]])
            scores = np.hstack([top_scores[rows], scores[has_candidates]])
            top_idx = np.lexsort((ids, -scores), axis=1)[:, :k]
            top_ids[rows], top_scores[rows] = np.take_along_axis(
                ids, top_idx, 1
            ), np.take_along_axis(scores, top_idx, 1)
            kth_scores[rows] = np.maximum(kth_scores[rows], top_scores[rows, -1])
        return top_ids, top_scores, n_scored


def _compute_upper_bounds(queries: np.ndarray, maxima: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        bounds = (
            np.hstack([queries, -queries.astype(np.float64)]).clip(min=0) @ maxima.T
        )
    return np.where(np.isfinite(bounds), bounds, np.inf)


def _compute_clipped_norms(vectors: np.ndarray) -> np.ndarray:
    """Return L2 norms with components clipped to the range needed to detect precision loss in doubles."""
    return np.linalg.norm(
        vectors.clip(-_EXACT_DOUBLE_LIMIT, _EXACT_DOUBLE_LIMIT), axis=-1
    )


def _compute_dot_products(
    blocks: np.ndarray,
    queries: np.ndarray,
    block_norms: np.ndarray,
    query_norms: np.ndarray,
) -> np.ndarray:
    """Score each query against its block, using doubles if all partial sums are exact and Python ints otherwise."""
    needs_bigint = block_norms * query_norms >= _EXACT_DOUBLE_LIMIT
    scores = np.matmul(
        blocks, np.where(needs_bigint[:, None], 0.0, queries)[..., None]
    )[..., 0].astype(np.int64)
    if needs_bigint.any():
        to_bigint = np.frompyfunc(int, 1, 1)
        exact_scores = (
            to_bigint(blocks[needs_bigint]) * to_bigint(queries[needs_bigint, None])
        ).sum(axis=2)
        scores[needs_bigint] = exact_scores.clip(_TOO_LOW, _TOO_HIGH)
    return scores


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate vectors by id and add the sort key `place`: the largest-magnitude term, salted with an id hash."""
    element_type = (
        "long"
        if isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast(f"array<{element_type}>")
    )
    valid_df = typed_df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    terms = F.transform(
        "vector",
        lambda x, i: F.struct(F.abs(x.cast("double")), (2 * i + (x < 0).cast("long"))),
    )
    sort_key = F.shiftleft(
        F.zeroifnull(F.array_max(terms)["col2"]), 32
    ) + F.shiftrightunsigned(F.xxhash64("vec_id"), 32)
    return stored(
        valid_df.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("place", sort_key)
    )


def _rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= n_rows:
            yield buffer[:n_rows]
            buffer = buffer[n_rows:]
    if buffer:
        yield buffer


def _build_blocks(shard: pa.RecordBatch) -> pa.RecordBatch:
    index = BlockIndex.build(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]))
    n_blocks = len(index.ids)
    metadata = {
        "shard": shard["vec_id"][0],
        "lowest": shard["place"][0],
        "highest": shard["place"][-1],
    }
    columns = {
        name: build_list_array(array.ravel(), [array[0].size] * n_blocks)
        for name, array in index._asdict().items()
    }
    return pa.record_batch(
        {name: pa.repeat(value, n_blocks) for name, value in metadata.items()} | columns
    )


def _bisect_into_blocks(
    vectors: np.ndarray, row_indices: np.ndarray
) -> list[np.ndarray]:
    """Group row indices into blocks by recursively bisecting along the axis between two distant vectors."""
    if len(row_indices) <= BLOCK_ROWS:
        return [row_indices]
    centred = vectors[row_indices] - vectors[row_indices].mean(axis=0)
    pivot = centred[np.einsum("rd,rd->r", centred, centred).argmax()]
    sorted_indices = row_indices[
        np.argsort(
            centred @ (pivot - centred[(centred @ pivot).argmin()]), kind="stable"
        )
    ]
    mid = ceil(len(row_indices) / 2 / BLOCK_ROWS) * BLOCK_ROWS
    return _bisect_into_blocks(vectors, sorted_indices[:mid]) + _bisect_into_blocks(
        vectors, sorted_indices[mid:]
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), values.dtype)
    matrix.flat[concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)] = (
        values
    )
    return matrix


def _split_query_batches(queries: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the queries into batches, each verified to fit in `max_bytes` or to hold a single query."""
    n_rows, n_dims = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    row_limit, n_batches, largest_batch_rows = (
        max(1, max_bytes // (8 * ((n_dims or 0) + 3))),
        1,
        n_rows,
    )
    while largest_batch_rows > row_limit:
        n_batches = ceil(n_batches * largest_batch_rows / row_limit)
        largest_batch_rows = (
            queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n_batches)))
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    return [
        queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_batches)) == batch_id)
        for batch_id in range(n_batches)
    ]


def _search_query_batch(queries: DataFrame, index: DataFrame, k: int) -> DataFrame:
    query_table = queries.toArrow().sort_by("vec_id")
    sc = index.sparkSession.sparkContext
    query_ids = query_table["vec_id"].to_numpy()
    bc_queries = sc.broadcast(
        (query_ids, query_table["place"].to_numpy(), _to_matrix(query_table["vector"]))
    )
    home_matches = _select_top_k(
        index.mapInArrow(
            lambda blocks: _find_matches(blocks, k, *bc_queries.value), _MATCHES_SCHEMA
        ),
        k,
    )

    kth_matches = home_matches.where(F.col("rank") == k).toArrow()
    thresholds = np.full(len(query_table), _NO_SCORE)
    thresholds[query_ids.searchsorted(kth_matches["query_id"].to_numpy())] = (
        kth_matches["score"].to_numpy()
    )
    bc_thresholds = sc.broadcast(thresholds)
    other_matches = index.mapInArrow(
        lambda blocks: _find_matches(blocks, k, *bc_queries.value, bc_thresholds.value),
        _MATCHES_SCHEMA,
    )
    top_matches = _select_top_k(other_matches.union(home_matches.drop("rank")), k)
    bc_queries.unpersist()
    return top_matches


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return stored(
        matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            F.col("rank") <= k
        )
    )


def _find_matches(
    blocks: Iterable[pa.RecordBatch],
    k: int,
    query_ids: np.ndarray,
    sort_keys: np.ndarray,
    vectors: np.ndarray,
    thresholds: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top matches in its home shard or, given `thresholds`, in each other shard not pruned."""
    for shard in _group_by_shard(blocks):
        ids, forward, maxima = (
            shard[name].flatten().to_numpy().reshape(len(shard), -1)
            for name in BlockIndex._fields
        )
        index = BlockIndex(ids, forward.reshape(*ids.shape, -1), maxima)
        n_dims = maxima.shape[1] // 2
        is_home_shard = (sort_keys >= shard["lowest"][0].as_py()) & (
            sort_keys <= shard["highest"][0].as_py()
        )
        query_idx = np.flatnonzero(
            is_home_shard if thresholds is None else ~is_home_shard
        )
        for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
            batch_idx = query_idx[start : start + _QUERY_BATCH_SIZE]
            queries = np.pad(
                vectors[batch_idx, :n_dims],
                ((0, 0), (0, max(0, n_dims - vectors.shape[1]))),
            )
            min_scores = (
                np.full(len(batch_idx), _NO_SCORE)
                if thresholds is None
                else thresholds[batch_idx]
            )
            should_search = (
                _compute_upper_bounds(queries, maxima.max(axis=0)) >= min_scores
            )
            active_query_ids = query_ids[batch_idx[should_search]]
            top_ids, scores, _ = index.search(
                active_query_ids, queries[should_search], k, min_scores[should_search]
            )
            is_match = scores > _NO_SCORE
            yield pa.record_batch(
                {
                    "query_id": active_query_ids[is_match.nonzero()[0]],
                    "vec_id": top_ids[is_match],
                    "score": scores[is_match],
                }
            )


def _group_by_shard(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group consecutive blocks by shard. A shard split across tasks is searched in parts, with the same result."""

    def split_by_shard(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        run_ends = pc.run_end_encode(batch["shard"]).run_ends.to_pylist()
        return (batch[start:end] for start, end in pairwise([0, *run_ends]))

    runs = (run for batch in blocks for run in split_by_shard(batch))
    return (
        pa.concat_batches(list(shard_runs))
        for _, shard_runs in groupby(runs, lambda run: run["shard"][0].as_py())
    )
