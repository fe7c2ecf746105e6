"""Bucketed Parquet folders, which can be joined or aggregated on the bucket key without a shuffle.

Spark tracks bucketing only in its catalog, so each write and scan goes through a uniquely named
external table. The table is dropped immediately afterwards, leaving its files in place.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartlake.functions.cells import quoted, to_sql_literal
from chartlake.sources.folders import Folder
from chartlake.sources.scratch import get_checkpoint_folder, create_temp_folder


def write_buckets(df: DataFrame, folder: Folder, key: str, n_buckets: int) -> None:
    """Write `df` bucketed and sorted by `key`. Repartition it the same way first to get one file per bucket."""
    with _temporary_table(df.sparkSession) as table_name:
        df.write.bucketBy(n_buckets, key).sortBy(key).saveAsTable(
            table_name, "parquet", path=folder.location
        )


def scan_buckets(
    spark: SparkSession, pattern: str, schema: StructType, key: str, n_buckets: int
) -> DataFrame:
    """Read all folders matching the glob pattern as one table. They must share the same schema and bucketing."""
    bucket_ddl = f"CLUSTERED BY ({quoted(key)}) INTO {n_buckets} BUCKETS LOCATION {to_sql_literal(pattern)}"
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {bucket_ddl}"
        )
        return spark.table(table_name)


def materialize_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Like `materialize`, but bucketed by `key` so that all later joins on it reuse a single shuffle."""
    folder = create_temp_folder(get_checkpoint_folder(df.sparkSession))
    write_buckets(df.repartition(n_buckets, key), folder, key, n_buckets)
    return scan_buckets(df.sparkSession, folder.location, df.schema, key, n_buckets)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"chartlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
