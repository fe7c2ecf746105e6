"""Ingestion of entity tables and raw JSON payloads into Bronze."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import DATA_COLUMNS, ENTITIES, SOURCE_FILE
from chartlake.operators.columns import create_empty_df, union_by_name
from chartlake.operators.partitions import spread
from chartlake.operators.payloads import parse_payloads
from chartlake.sources.feeds import JSON_PAYLOADS, open_lake_for_batch, read_feed
from chartlake.sources.lake import Lake
from chartlake.sources.scans import scan_csv_inferred
from chartlake.stages.landing import DEFAULT_EPOCH, land_batches, land_payloads

_RECEIPT_SCHEMA = "entity string, batch_name string, total_rows bigint, empty_cells bigint, total_chars bigint"
_PROFILE_SCHEMA = "entity string, column_name string, data_type string, filled_cells bigint, total_rows bigint"


def land_bronze_batches(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    epoch: int = DEFAULT_EPOCH,
) -> DataFrame:
    """Land each entity as one raw CSV batch, and return load metrics computed by reading the batch back."""
    lake = Lake.open(spark, lake_root)
    tables = {
        entity: read_feed(spark, data_dir, entity).select(*DATA_COLUMNS[entity])
        for entity in ENTITIES
    }

    def build_receipt(entity: str, batch_name: str) -> DataFrame:
        batch_df = lake.bronze_batches().read(batch_name)
        lengths = [
            F.coalesce(F.length(col_name), F.lit(0)).cast("long")
            for col_name in batch_df.columns
        ]
        return batch_df.agg(
            F.lit(entity).alias("entity"),
            F.lit(batch_name).alias("batch_name"),
            F.count("*").alias("total_rows"),
            F.sum(sum((length == 0).cast("long") for length in lengths)).alias(
                "empty_cells"
            ),
            F.sum(sum(lengths)).alias("total_chars"),
        )

    receipts = (
        build_receipt(entity, batch_name)
        for entity, batch_name in land_batches(tables, lake, epoch).items()
    )
    return union_by_name([create_empty_df(spark, _RECEIPT_SCHEMA), *receipts])


def profile_landed_batches(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    epoch: int = DEFAULT_EPOCH,
) -> DataFrame:
    """Land each entity as a raw CSV batch, and report each column's inferred type and non-null count.

    A numeric column that is inferred as `string` indicates type drift in the feed.
    """
    lake = Lake.open(spark, lake_root)
    tables = {
        entity: read_feed(spark, data_dir, entity).select(*DATA_COLUMNS[entity])
        for entity in ENTITIES
    }

    def profile_batch(entity: str, batch_name: str) -> DataFrame:
        batch_df = scan_csv_inferred(
            spark, (lake.bronze_batches().folder / batch_name).path, lineage=SOURCE_FILE
        )
        column_stats = (
            F.struct(
                F.lit(entity),
                F.lit(col_name),
                F.lit(dtype),
                F.count(col_name),
                F.count(SOURCE_FILE),
            )
            for col_name, dtype in batch_df.drop(SOURCE_FILE).dtypes
        )
        return batch_df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    profiles = (
        profile_batch(entity, batch_name)
        for entity, batch_name in land_batches(tables, lake, epoch).items()
    )
    return reduce(DataFrame.union, profiles, create_empty_df(spark, _PROFILE_SCHEMA))


def ingest_json_payloads(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
) -> DataFrame:
    """Ingest home-monitor payloads with an explicit schema, storing malformed ones separately with their raw text."""
    raw_payloads = spread(read_feed(spark, data_dir, JSON_PAYLOADS), "payload_id")
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, JSON_PAYLOADS)
    return land_payloads(parse_payloads(raw_payloads, "payload_id"), lake, batch)
