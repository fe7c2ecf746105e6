"""Helpers for running NumPy code over Arrow batches of text in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MAX_SLICE_BYTES = 1 << 20

_ROW_OVERHEAD_BYTES = 1 << 10


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of at most `MAX_SLICE_BYTES` plus one text, each with a bounded row count."""
    sizes = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), _ROW_OVERHEAD_BYTES
    )
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // MAX_SLICE_BYTES
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `target_bytes`, regardless of Spark's batch size. Requires a `text` column."""
    buffer, buffered_bytes = [], 0
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    ):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def make_text_udf(
    func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a function from a list of UTF-8 texts to an array as an Arrow UDF. Nulls are passed as empty bytes."""

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice].fill_null(b"").to_pylist())
                for row_slice in iter_batch_slices(texts)
            ]
        )

    return lambda text: text_udf(text.cast("binary"))


def make_predict_udf(
    spark: SparkSession, model: tuple, return_type: str
) -> Callable[[Column], Column]:
    """Broadcast a model (a named tuple of arrays) and wrap its `predict` method as a UDF."""
    model_cls = type(model)
    broadcast_model = spark.sparkContext.broadcast(tuple(model))
    return make_text_udf(
        lambda texts: model_cls(*broadcast_model.value).predict(texts), return_type
    )


def decode_utf8(text: bytes) -> str:
    return text.decode("utf-8", "replace")


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def build_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Group flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
