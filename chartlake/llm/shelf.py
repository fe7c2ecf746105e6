"""Bucketed storage for documents used in multiple joins, so that their texts are shuffled only once."""

from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.documents import ROW_KEY, row_key, text_or_empty
from chartlake.llm.sessions import bind_to_corpus_session
from chartlake.operators.columns import unique_column_name
from chartlake.sources.buckets import materialize_bucketed

BUCKET_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 64


class Shelf(NamedTuple):
    """Materialized documents (`rows`), bucketed by the column named in `seat`.

    The bucket key is the row key salted with the input partition id, so that heavily duplicated rows
    do not skew a single bucket.
    """

    rows: DataFrame
    seat: str
    n_buckets: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Shelf":
        n_bytes = (
            docs.agg(
                F.sum(F.octet_length(text_or_empty()) + _ROW_OVERHEAD_BYTES)
            ).first()[0]
            or 0
        )
        n_buckets = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            ceil(n_bytes / BUCKET_BYTES),
        )
        bucket_col = unique_column_name("_seat", docs)
        keyed_docs = docs.withColumn(
            bucket_col,
            F.struct(row_key().alias(ROW_KEY), F.spark_partition_id().alias("task")),
        )
        return cls(
            materialize_bucketed(
                bind_to_corpus_session(keyed_docs), bucket_col, n_buckets
            ),
            bucket_col,
            n_buckets,
        )

    def with_facts(
        self, attributes: DataFrame, output_col: str, one_seat: bool = False
    ) -> DataFrame:
        """Left join `attributes` on `ROW_KEY`, adding the matching row (or null) as the struct column `output_col`.

        The document texts are not shuffled. With `one_seat`, the attributes of a duplicated row are
        joined to only one of its bucket keys.
        """
        bucket_keys = (
            self.rows.select(self.seat)
            .distinct()
            .withColumn(ROW_KEY, F.col(self.seat)[ROW_KEY])
        )
        if one_seat:
            bucket_keys = bucket_keys.groupBy(ROW_KEY).agg(
                F.min(self.seat).alias(self.seat)
            )
        keyed_attributes = attributes.join(bucket_keys, ROW_KEY).select(
            self.seat, F.struct(*attributes.drop(ROW_KEY).columns).alias(output_col)
        )
        return self.rows.join(
            keyed_attributes.repartition(self.n_buckets, self.seat).hint(
                "shuffle_hash"
            ),
            self.seat,
            "left",
        )
