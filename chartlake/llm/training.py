"""Bounded, deterministic sampling of labelled documents for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.documents import ROW_KEY, row_key, text_or_empty
from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import materialize, scratch_scope


class Sample(NamedTuple):
    """Full texts in pseudorandom order, their labels, and the sampling rate for each label."""

    texts: list[bytes]
    labels: list
    rates: dict


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Return a stratified sample of at most `max_rows` documents and `max_bytes` of text, with an equal budget per label.

    `labels` has `doc_id` and `label`. Null labels and ids are ignored, duplicate rows count once,
    and conflicting labels resolve to the maximum. Only the sampled texts are shuffled and collected.
    """
    doc_labels = (
        labels.where(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    doc_sizes = docs.select(
        "doc_id",
        row_key().alias(ROW_KEY),
        F.octet_length(text_or_empty()).alias("bytes"),
    )
    with scratch_scope():
        examples = materialize(
            doc_sizes.join(doc_labels, "doc_id")
            .where(F.col("bytes") <= max_bytes)
            .distinct()
        )
        totals = materialize(
            examples.groupBy("label").agg(
                F.count("*").alias("rows"), F.sum("bytes").alias("total")
            )
        )
        fraction = 1 / max(totals.count(), 1)
        rate = F.least(
            F.lit(1.0),
            fraction * max_rows / F.col("rows"),
            F.try_divide(F.lit(fraction * max_bytes), "total"),
        )
        uniform_hash = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40
        sampled = (
            lookup_join(examples, totals, "label", "inner")
            .withColumn("rate", rate)
            .where(uniform_hash < F.col("rate"))
        )
        ordered = sampled.orderBy(F.xxhash64(ROW_KEY), ROW_KEY).limit(max_rows)
        selected = ordered.select(ROW_KEY, "label", "rate", "bytes").toArrow()
    selected = selected[
        : np.searchsorted(np.cumsum(selected["bytes"].to_numpy()), max_bytes, "right")
    ]
    if not len(selected):
        return Sample([], [], {})

    positions = docs.sparkSession.createDataFrame(
        pa.table({ROW_KEY: selected[ROW_KEY], "place": np.arange(len(selected))})
    )
    keyed_docs = docs.select(
        row_key().alias(ROW_KEY), text_or_empty().cast("binary").alias("text")
    )
    texts = (
        keyed_docs.join(F.broadcast(positions), ROW_KEY)
        .select("place", "text")
        .dropDuplicates(["place"])
        .toArrow()
    )
    text_by_pos = dict(zip(texts["place"].to_pylist(), texts["text"].to_pylist()))
    targets = selected["label"].to_pylist()
    return Sample(
        [text_by_pos[pos] for pos in range(len(targets))],
        targets,
        dict(zip(targets, selected["rate"].to_pylist())),
    )
