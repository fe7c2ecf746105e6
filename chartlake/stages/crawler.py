"""Crawl landed files into typed, partitioned tables that can be queried by name in SQL.

Each crawl parses only new files and writes one folder containing the list of processed files, type
inference statistics merged with those of earlier crawls, and each entity's new records partitioned by
month. Every value is stored both as a string and in its column's current inferred type. When later
files widen a type, the schema evolves without rewrites or data loss: the catalog table gains a column,
and the entity's view falls back to casting the string values of older records.
"""

import hashlib
import logging
import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chartlake.entities import ENTITIES, UNKNOWN_ENTITY
from chartlake.functions.cells import column, quoted, to_sql_literal
from chartlake.functions.names import entity_of
from chartlake.functions.times import month_label
from chartlake.operators.columns import create_empty_df, union_by_name
from chartlake.operators.files import (
    flatten_records,
    profile_file_columns,
    parse_file_records,
    filter_files_by_entity,
)
from chartlake.operators.joins import filter_by_keys
from chartlake.operators.schemas import narrowest_type
from chartlake.session import parallel_map, together
from chartlake.sources.folders import Folder
from chartlake.sources.lake import Lake
from chartlake.sources.scans import scan_with_schema
from chartlake.sources.scratch import (
    materialize,
    materialize_with_counts,
    scratch_scope,
)
from chartlake.sources.stores import PARQUET, BatchStore

logger = logging.getLogger(__name__)

MONTH_COLUMN = "landed_month"

_FILES_SCHEMA = "crawl int, file_key string, entity string, problem string"
_COLUMNS_SCHEMA = (
    "crawl int, entity string, name string, files bigint, position_sum bigint, fitting int, "
    "data_type string, previous_type string, stored_types array<string>"
)
_REGISTERED_CRAWLS_PROPERTY = "chartlake.crawls"


@dataclass(frozen=True)
class CrawledTable:
    """A registered table, read by its SQL name, with the `read_table_definitions` rows for its header columns.

    The table's last column is the month partition column.
    """

    name: str
    rows: DataFrame
    columns: list[Row]


def crawl(
    files: DataFrame, lake: Lake, name: str | None = None, database: str | None = None
) -> list[CrawledTable]:
    """Append new, valid files (`file_key`, `landed_at`, `content`) to their entities' tables.

    Types are inferred from all values crawled so far. A crawl commits atomically and is idempotent
    per `name`. The tables are then registered with `register_crawled_tables`.
    """
    previous_crawls = _crawl_store(lake).batches()
    if name not in [folder.partition("-")[2] for folder in previous_crawls]:
        number = len(previous_crawls) + 1
        staged = _crawl_store(lake).staging_folder()
        _ingest_new_files(files, lake, number, staged)
        _crawl_store(lake).commit({f"{number:010d}-{name or 'crawl'}": staged})
    return register_crawled_tables(lake, database)


def register_crawled_tables(
    lake: Lake, database: str | None = None
) -> list[CrawledTable]:
    """Sync the catalog with the lake's crawls, using only stored data, and return each entity's table.

    The data is registered as an external table, with columns and partitions added as needed. Each entity
    gets a view over its table: a permanent view in `database` if given, otherwise a temporary view.
    """
    crawls = _crawl_store(lake).batches()
    columns_by_entity = _collect_columns_by_entity(
        _read_crawl_output(lake, "columns", _COLUMNS_SCHEMA, crawls[-1:])
    )
    return [
        _register_entity_table(
            lake, entity, columns_by_entity[entity], crawls, database
        )
        for entity in sorted(columns_by_entity)
    ]


def read_table_definitions(lake: Lake) -> DataFrame:
    """Return each table's columns as of each `crawl`, with their `data_type`, `previous_type` and `files` count."""
    return _read_crawl_output(
        lake, "columns", _COLUMNS_SCHEMA, _crawl_store(lake).batches()
    )


def read_crawled_files(lake: Lake) -> DataFrame:
    """Return every crawled file with its `crawl` and the `problem`, if any, that excluded it from the tables."""
    return _read_crawl_output(
        lake, "files", _FILES_SCHEMA, _crawl_store(lake).batches()
    )


def _crawl_store(lake: Lake) -> BatchStore:
    return lake.store("catalog/crawls")


def _read_crawl_output(
    lake: Lake, subfolder: str, schema: str, crawls: list[str]
) -> DataFrame:
    paths = [(_crawl_store(lake).folder / name / subfolder).path for name in crawls]
    return (
        scan_with_schema(lake.spark, paths, PARQUET, schema)
        if paths
        else create_empty_df(lake.spark, schema)
    )


def _collect_columns_by_entity(definitions_df: DataFrame) -> dict[str, list[Row]]:
    """Return each entity's columns ordered by mean header position. Only metadata is collected to the driver."""
    columns_by_entity = defaultdict(list)
    for col_def in sorted(
        definitions_df.collect(),
        key=lambda found: (found.position_sum / found.files, found.name),
    ):
        columns_by_entity[col_def.entity].append(col_def)
    return columns_by_entity


@scratch_scope()
def _ingest_new_files(
    files: DataFrame, lake: Lake, number: int, staged: Folder
) -> None:
    if number > 1:
        new_keys_df = files.select("file_key").join(
            read_crawled_files(lake), "file_key", "left_anti"
        )
        files = filter_by_keys(files, materialize(new_keys_df), "file_key")
    parsed_df = parse_file_records(
        filter_files_by_entity(files, *ENTITIES), month=month_label("landed_at")
    ).drop("header")
    records_df, (n_malformed,) = materialize_with_counts(
        parsed_df, F.col("problem").isNotNull()
    )
    if n_malformed:
        logger.warning("crawl %d passes over %d broken files", number, n_malformed)

    unknown_entity_df = files.where(entity_of("file_key") == UNKNOWN_ENTITY).select(
        "file_key", F.lit(UNKNOWN_ENTITY), F.lit("unknown_entity")
    )
    crawled_files_df = (
        records_df.select("file_key", "entity", "problem")
        .distinct()
        .union(unknown_entity_df)
    )
    previous_stats_df = _read_crawl_output(
        lake, "columns", _COLUMNS_SCHEMA, _crawl_store(lake).batches()[-1:]
    )
    definitions_df = _merge_column_stats(previous_stats_df, records_df)
    together(
        lake.spark,
        lambda: crawled_files_df.withColumn("crawl", F.lit(number)).write.parquet(
            (staged / "files").path
        ),
        lambda: definitions_df.withColumn("crawl", F.lit(number)).write.parquet(
            (staged / "columns").path
        ),
    )
    columns_by_entity = _collect_columns_by_entity(
        scan_with_schema(
            lake.spark, [(staged / "columns").path], PARQUET, _COLUMNS_SCHEMA
        )
    )

    def write_entity(entity: str) -> None:
        col_defs = columns_by_entity[entity]
        raw_df = flatten_records(
            records_df.where(F.col("entity") == entity),
            [col_def.name for col_def in col_defs],
            F.col("month"),
        )
        raw_df = raw_df.toDF(
            *(_physical_column_name(col_def, "string") for col_def in col_defs),
            MONTH_COLUMN,
        )
        typed_columns = {
            _physical_column_name(col_def, col_def.data_type): column(
                _physical_column_name(col_def, "string")
            ).try_cast(col_def.data_type)
            for col_def in col_defs
            if col_def.data_type != "string"
        }
        raw_df.withColumns(typed_columns).hint("rebalance", MONTH_COLUMN).write.parquet(
            (staged / entity).path, partitionBy=MONTH_COLUMN
        )

    parallel_map(lake.spark, write_entity, columns_by_entity)


def _merge_column_stats(
    previous_stats_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Merge column statistics by intersecting each file's compatible types, so earlier files need no rescan."""
    file_stats_df = profile_file_columns(
        records_df.withColumn("header", F.col("names"))
    ).select(
        "entity",
        F.col("column_name").alias("name"),
        F.lit(1).alias("files"),
        F.col("position").alias("position_sum"),
        "fitting",
    )
    merged_df = (
        union_by_name([previous_stats_df, file_stats_df])
        .groupBy("entity", "name")
        .agg(
            *(F.sum(name).alias(name) for name in ("files", "position_sum")),
            F.bit_and("fitting").alias("fitting"),
            F.max("data_type").alias("previous_type"),
            F.coalesce(F.max("stored_types"), F.lit(["string"])).alias("stored_types"),
        )
    )
    typed_df = merged_df.withColumn(
        "data_type", F.coalesce(narrowest_type(F.col("fitting")), F.lit("string"))
    )
    return typed_df.withColumn(
        "stored_types", F.array_union("stored_types", F.array("data_type"))
    )


def _physical_column_name(found: Row, data_type: str) -> str:
    """Return a catalog-safe name for a column stored as `data_type`, since headers may contain arbitrary text."""
    sanitized = re.sub("[^a-z0-9]", "_", found.name)[:40]
    digest = hashlib.sha256(found.name.encode()).hexdigest()[:16]
    return f"{data_type}_{sanitized}_{digest}"


def _register_entity_table(
    lake: Lake, entity: str, columns: list[Row], crawls: list[str], database: str | None
) -> CrawledTable:
    spark = lake.spark
    folder = _crawl_store(lake).folder
    db_prefix = f"{quoted(database)}." if database else ""
    table = f"{db_prefix}{entity}_cells_{hashlib.sha256(folder.location.encode()).hexdigest()[:12]}"

    physical_types = {
        _physical_column_name(col_def, data_type): data_type
        for col_def in columns
        for data_type in col_def.stored_types
    }
    existing_columns = (
        set(spark.table(table).columns) if spark.catalog.tableExists(table) else set()
    )
    new_columns_ddl = ", ".join(
        f"{name} {data_type}"
        for name, data_type in physical_types.items()
        if name not in existing_columns
    )
    if not existing_columns:
        layout_ddl = f"PARTITIONED BY ({MONTH_COLUMN} string, crawl int) LOCATION {to_sql_literal(folder.location)}"
        spark.sql(
            f"CREATE TABLE {table} ({new_columns_ddl}) USING parquet {layout_ddl} TBLPROPERTIES ('{_REGISTERED_CRAWLS_PROPERTY}' = 0)"
        )
    elif new_columns_ddl:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({new_columns_ddl})")

    # Update the view's types before adding the partitions that require them.
    month_alias = MONTH_COLUMN
    column_names = {col_def.name for col_def in columns}
    while month_alias in column_names:
        month_alias += "_"
    view = f"{'' if database else 'TEMPORARY '}VIEW {db_prefix}{entity}"
    spark.sql(
        f"CREATE OR REPLACE {view} AS SELECT {', '.join(map(_column_select_sql, columns))}, {MONTH_COLUMN} {month_alias} FROM {table}"
    )

    n_registered = int(
        spark.sql(f"SHOW TBLPROPERTIES {table} ('{_REGISTERED_CRAWLS_PROPERTY}')")
        .first()
        .value
    )
    partition_specs = [
        f"PARTITION ({MONTH_COLUMN} = {to_sql_literal(partition_dir.partition('=')[2])}, crawl = {number}) "
        f"LOCATION {to_sql_literal((folder / name / entity / partition_dir).location)}"
        for number, name in enumerate(crawls[n_registered:], n_registered + 1)
        for partition_dir in (folder / name / entity).names()
    ]
    if partition_specs:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}")
        spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{_REGISTERED_CRAWLS_PROPERTY}' = {len(crawls)})"
        )
    return CrawledTable(entity, spark.table(f"{db_prefix}{entity}"), columns)


def _column_select_sql(found: Row) -> str:
    value_sql = _physical_column_name(found, found.data_type)
    if found.data_type != "string" and set(found.stored_types) - {
        "string",
        found.data_type,
    }:
        value_sql = f"coalesce({value_sql}, try_cast({_physical_column_name(found, 'string')} AS {found.data_type}))"
    return f"{value_sql} AS {quoted(found.name)}"
