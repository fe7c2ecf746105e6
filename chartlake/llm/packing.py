"""Pack tokenized documents into training sequences of several allowed lengths.

Best-fit decreasing bin packing avoids splitting documents as concatenation would (Ding et al., 2024).
Here bins come in several sizes, each with its own cost. Pieces are hash-partitioned into shards of bounded
size, each with a representative length distribution, so packing shards independently wastes about one bin per shard.
Rows with the same id and text are first salted with a copy number, so that duplicates also spread across shards.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import (
    decode_utf8,
    build_list_array,
    concat_ranges,
    iter_batch_slices,
)
from chartlake.llm.documents import ROW_KEY, replicate_rows, row_key, text_or_empty
from chartlake.llm.tokenizer import Vocabulary
from chartlake.sources.scratch import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
SHARD_BYTES = 8 << 20

_PIECE_OVERHEAD_BYTES = 256
_PIECES_SCHEMA = "doc_id long, piece int, tokens binary"
_SEQUENCES_SCHEMA = (
    "sequence_id long, length int, n_tokens int, doc_ids array<long>, "
    "pieces array<int>, piece_lengths array<int>, tokens array<int>"
)


def default_costs(lengths: Sequence[int] = SEQUENCE_LENGTHS) -> dict[int, float]:
    """Estimate the training cost per sequence length: fixed overhead, a per-token term and quadratic attention."""
    return {length: 96 + length + length * length / 32768 for length in lengths}


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    costs: Mapping[int, float] | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize all texts and pack them into sequences. `costs` maps each allowed length to its cost.

    Each document gets an end-of-text token and is split into numbered pieces only if it exceeds the
    maximum length. Each output row is one sequence: `sequence_id`, its allowed `length`, the
    `n_tokens` used, the unpadded `tokens`, and the ordered per-piece arrays `doc_ids`, `pieces` and
    `piece_lengths`. Every token appears in exactly one sequence, and the output is deterministic.

    Null and empty texts produce only the end-of-text token. Duplicate rows are each packed, null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    costs = dict(default_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("at least one length is needed, and all must be positive")
    texts_df = docs.select(
        row_key().alias(ROW_KEY),
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    estimated_bytes = F.sum(F.octet_length("text") + _PIECE_OVERHEAD_BYTES)
    stats_df = texts_df.groupBy(ROW_KEY).agg(
        estimated_bytes.alias("bytes"), F.count("*").alias("copies")
    )
    n_bytes, max_copies = (
        value or 0 for value in stats_df.agg(F.sum("bytes"), F.max("copies")).first()
    )
    n_shards = max(1, ceil(n_bytes / shard_bytes))
    max_length = max(costs)

    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    token_dtype = np.min_scalar_type(vocabulary.end_of_text)

    def tokenize_rows(df: DataFrame) -> DataFrame:
        input_df = df.select("doc_id", F.col("text").cast("binary"))
        return input_df.mapInArrow(
            lambda batches: _tokenize(
                batches, Vocabulary(vocab_bc.value), max_length, token_dtype
            ),
            _PIECES_SCHEMA,
        )

    if max_copies > 1:
        duplicate_keys = materialize(
            stats_df.where(F.col("copies") > 1).select(ROW_KEY)
        )
        counts_df = (
            tokenize_rows(texts_df.join(duplicate_keys, ROW_KEY, "left_semi"))
            .groupBy("doc_id", "piece", "tokens")
            .count()
        )
        unique_df = tokenize_rows(
            texts_df.join(duplicate_keys, ROW_KEY, "left_anti")
        ).withColumn("copy", F.lit(0))
        pieces_df = unique_df.unionByName(replicate_rows(counts_df))
    else:
        pieces_df = tokenize_rows(texts_df).withColumn("copy", F.lit(0).cast("long"))
    sharded_df = pieces_df.withColumn(
        "shard", F.pmod(F.xxhash64(*pieces_df.columns), F.lit(n_shards))
    ).drop("copy")
    return sharded_df.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, costs, token_dtype), _SEQUENCES_SCHEMA
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Return the bin id of each item and the length of each bin. `sizes` must be in descending order.

    Each item goes to the open bin with the least free space that fits it, regardless of bin length. If none
    fits, a new bin is opened at the length with the lowest cost per token it can still expect to hold.
    Finally, every bin is downsized to the cheapest length that fits its contents.
    """
    open_bins: list[tuple[int, int]] = []
    bin_ids, loads, remaining = [], [], sum(sizes)
    for size in sizes:
        if (best_fit_idx := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            candidates = (length for length in costs if length >= size)
            free_space = min(
                candidates,
                key=lambda length: (costs[length] / min(length, remaining), length),
            )
            bin_id = len(loads)
            loads.append(0)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
        bin_ids.append(bin_id)
        loads[bin_id] += size
        remaining -= size
    lengths_by_cost = sorted(costs, key=lambda length: (costs[length], length))
    return bin_ids, [
        next(length for length in lengths_by_cost if length >= load) for load in loads
    ]


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    max_length: int,
    token_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    encode = vocabulary.encoder()
    end_of_text = [vocabulary.end_of_text]
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    ):
        pieces, piece_counts = [], []
        for text in rows["text"].to_pylist():
            tokens = np.concatenate(
                [*encode(decode_utf8(text)), end_of_text],
                dtype=token_dtype,
                casting="unsafe",
            )
            pieces.extend(
                tokens[start : start + max_length].tobytes()
                for start in range(0, len(tokens), max_length)
            )
            piece_counts.append(ceil(len(tokens) / max_length))
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(
                    np.repeat(np.arange(len(rows)), piece_counts)
                ),
                "piece": concat_ranges(
                    np.zeros(len(rows), int), np.array(piece_counts)
                ).astype(np.int32),
                "tokens": pa.array(pieces, pa.binary()),
            }
        )


def _pack_shard(
    shard: pa.Table, costs: Mapping[int, float], token_dtype: np.dtype
) -> pa.Table:
    shard = shard.append_column(
        "size",
        pc.divide(pc.binary_length(shard["tokens"]), token_dtype.itemsize).cast(
            "int32"
        ),
    )
    shard = shard.sort_by(
        [
            ("size", "descending"),
            *((name, "ascending") for name in ("doc_id", "piece", "tokens")),
        ]
    )
    bin_ids, lengths = pack_best_fit(shard["size"].to_pylist(), costs)
    n_pieces = np.bincount(bin_ids)
    n_tokens = np.bincount(bin_ids, shard["size"].to_numpy()).astype(np.int32)
    packed = shard.take(np.argsort(bin_ids, kind="stable"))
    tokens = np.frombuffer(b"".join(packed["tokens"].to_pylist()), token_dtype).astype(
        np.int32
    )
    return pa.table(
        {
            "sequence_id": (shard["shard"][0].as_py() << 32) + np.arange(len(lengths)),
            "length": pa.array(lengths, pa.int32()),
            "n_tokens": n_tokens,
            "doc_ids": build_list_array(packed["doc_id"].combine_chunks(), n_pieces),
            "pieces": build_list_array(packed["piece"].combine_chunks(), n_pieces),
            "piece_lengths": build_list_array(
                packed["size"].combine_chunks(), n_pieces
            ),
            "tokens": build_list_array(tokens, n_tokens),
        }
    )
