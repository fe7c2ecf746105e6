"""Readers for the raw tables in a data directory. Each is a Parquet file or folder read with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import DATA_COLUMNS, ENTITIES
from chartlake.operators.columns import nullify_missing
from chartlake.operators.partitions import spread
from chartlake.operators.repair import transform_to_silver
from chartlake.sources.folders import Folder
from chartlake.sources.lake import Lake
from chartlake.sources.scans import MAX_BYTES_PER_BATCH, file_stream_reader

BRONZE_FILES = "bronze_files"
ARRIVAL_EVENTS = "arrival_events"
JSON_PAYLOADS = "json_payloads"
RECOVERY_RUNS = "recovery_runs"

SCHEMAS = {
    **{
        entity: ", ".join(f"{name} string" for name in columns)
        + ", source_file string, landed_at timestamp_ntz"
        for entity, columns in DATA_COLUMNS.items()
    },
    BRONZE_FILES: "file_key string, landed_at timestamp_ntz, content string",
    ARRIVAL_EVENTS: (
        "event_id bigint, event_time timestamp_ntz, records array<struct<bucket: string, object_key: string>>"
    ),
    JSON_PAYLOADS: "payload_id bigint, received_at timestamp_ntz, payload string",
    RECOVERY_RUNS: (
        "run_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz, status string, entities array<string>"
    ),
}


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table without any transformation."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def open_lake_for_batch(
    spark: SparkSession, data_dir: str, lake_root: str | None, batch: str, *names: str
) -> Lake:
    """Open the lake and claim `batch` for these raw tables; raise `BatchNameConflictError` if other inputs used it."""
    lake = Lake.open(spark, lake_root)
    for name in names:
        lake.claim(batch, Folder(spark, data_dir) / f"{name}.parquet")
    return lake


def stream_feed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int | None = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a raw table as a file stream that picks up new files added to the table's folder."""
    table_path = Folder(spark, data_dir) / f"{name}.parquet"
    if not table_path.exists():
        raise FileNotFoundError(table_path.path)
    # The file stream source rejects a single-file path but accepts a glob that matches one file.
    return file_stream_reader(spark, SCHEMAS[name], max_bytes_per_batch).parquet(
        f"{data_dir}/{{{table_path.name}}}"
    )


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clinics' CSV files, one row per file, partitioned for parsing."""
    return spread(read_feed(spark, data_dir, BRONZE_FILES), "file_key")


def read_entity(
    spark: SparkSession, data_dir: str, entity: str, codes: Sequence[str] | None = None
) -> DataFrame:
    """Read an entity's raw rows, normalizing missing values in data columns to null.

    Pass `codes` instead of filtering the result: only a filter on the raw column is pushed down to the scan.
    """
    df = read_feed(spark, data_dir, entity)
    if codes is not None:
        df = df.where(F.col("code").isin(*codes))
    return nullify_missing(df, DATA_COLUMNS[entity])


def read_entities(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read patients, observations and encounters with `read_entity`, keyed by entity name."""
    return {entity: read_entity(spark, data_dir, entity) for entity in ENTITIES}


def read_as_silver(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read an entity and apply the Silver transformations without writing any layer."""
    return transform_to_silver(
        read_entity(spark, data_dir, entity), DATA_COLUMNS[entity]
    )
