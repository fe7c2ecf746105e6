"""Schema drift handling for Bronze files: schema inference, evolution, enforcement and drift reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.entities import DATA_COLUMNS, ENCOUNTERS, ENTITIES, PATIENTS, SOURCE_FILE
from chartlake.functions.cells import column
from chartlake.functions.times import DEFAULT_CUTOFFS, build_batch_filters
from chartlake.operators.columns import create_empty_df, union_by_name
from chartlake.operators.files import (
    flatten_records,
    profile_file_columns,
    parse_file_records,
    filter_files_by_entity,
    with_headers,
)
from chartlake.operators.layout import (
    conform_records,
    parse_classified_records,
    with_cell_map,
    extract_other_cells,
)
from chartlake.operators.ordered import OrderedGroups, before
from chartlake.operators.schemas import enforce_schema, narrowest_type
from chartlake.session import parallel_map
from chartlake.sources.feeds import BRONZE_FILES, open_lake_for_batch, read_files
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialize
from chartlake.stages.crawler import CrawledTable, crawl

ENCOUNTER_FILE_SCHEMA = (
    "id string, started_at timestamp_ntz, stopped_at timestamp_ntz, patient string, code string, "
    "description string, facility string, cost double"
)
USUAL_ADDED_COLUMNS = ("household_size", "consent")

_CATALOG_SCHEMA = (
    "table_name string, column_name string, data_type string, previous_type string, files_with_column bigint, "
    "table_partitions bigint, table_rows bigint, filled_rows bigint"
)


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest data type and count the missing values for each column of each valid file."""
    column_profiles = profile_file_columns(
        parse_file_records(read_files(spark, data_dir))
    )
    inferred_type = narrowest_type(F.col("fitting")).alias("inferred_type")
    return column_profiles.select(
        "file_key", "position", "column_name", "missing_cells", inferred_type
    )


def union_evolving_files(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
    added_columns: Sequence[str] = USUAL_ADDED_COLUMNS,
) -> DataFrame:
    """Append patient files to one Parquet dataset by column name, and read back the declared and added columns.

    The dataset preserves every value under its source column name, regardless of the number of distinct columns.
    """
    dataset = open_lake_for_batch(
        spark, data_dir, lake_root, batch, BRONZE_FILES
    ).store("bronze/patient_files")
    files = filter_files_by_entity(read_files(spark, data_dir), PATIENTS)
    batch_filters = build_batch_filters("landed_at", cutoffs, batch)

    def append_batch(batch_id: str) -> None:
        dataset.append(
            with_cell_map(
                conform_records(
                    parse_classified_records(files.where(batch_filters[batch_id])),
                    PATIENTS,
                )
            ),
            batch_id,
        )

    parallel_map(spark, append_batch, batch_filters)
    stored_df = extract_other_cells(dataset.read(), added_columns)
    return stored_df.select(
        F.col(SOURCE_FILE).alias("source_file"),
        *DATA_COLUMNS[PATIENTS],
        *map(column, added_columns),
    )


def enforce_schema_encounter_files(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Cast encounter files to a fixed schema, count the values that fail to cast, and overwrite the Silver table."""
    schema = StructType.fromDDL(ENCOUNTER_FILE_SCHEMA)
    files = filter_files_by_entity(read_files(spark, data_dir), ENCOUNTERS)
    raw_df = flatten_records(parse_file_records(files), schema.names, F.col("file_key"))
    typed_df = enforce_schema(
        raw_df, schema, keep=(F.col("file_key").alias("source_file"),)
    )
    return (
        Lake.open(spark, lake_root)
        .table(f"silver/{ENCOUNTERS}/typed_files")
        .replace(typed_df)
    )


def register_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Crawl the files into one typed table per entity, and profile each column by querying the catalog table."""
    tables = crawl(
        read_files(spark, data_dir), Lake.open(spark, lake_root), database=database
    )
    return _describe_tables(spark, tables).drop("previous_type", "table_partitions")


def crawl_catalog_changes(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
    cutoffs: Sequence[date] = (date(2023, 1, 8), date(2023, 7, 1), date(2024, 7, 1)),
    database: str | None = None,
) -> DataFrame:
    """Crawl all files landed by the end of each period, and report each table's growth and schema changes."""
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, BRONZE_FILES)
    files = read_files(spark, data_dir)
    report_log = lake.log("catalog_reports")
    cumulative_filter = F.lit(False)
    for batch_id, batch_filter in build_batch_filters(
        "landed_at", cutoffs, batch
    ).items():
        cumulative_filter |= batch_filter
        report_df = _describe_tables(
            spark, crawl(files.where(cumulative_filter), lake, batch_id, database)
        )
        report_log.append(
            report_df.withColumn("crawl", F.lit(len(report_log.batches()) + 1)),
            batch_id,
        )
    return report_log.read_as(f"crawl int, {_CATALOG_SCHEMA}").drop("files_with_column")


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header changes between each valid file and the previous file of the same entity."""
    files = with_headers(filter_files_by_entity(read_files(spark, data_dir), *ENTITIES))
    metadata_cols = ("landed_at", "file_key", "header", "names")
    headers = materialize(
        files.where(F.col("problem").isNull()).select("entity", *metadata_cols)
    )
    ordered_headers = OrderedGroups.of(headers, ["entity"], ["landed_at", "file_key"])
    drifted_df = ordered_headers.annotate(
        previous=before(F.max, F.struct(*metadata_cols))
    ).rows.where("header != previous.header")
    common_names = F.array_intersect("names", "previous.names")
    return drifted_df.select(
        "file_key",
        "entity",
        F.col("previous.file_key").alias("previous_key"),
        F.sort_array(F.array_except("names", "previous.names")).alias("added"),
        F.sort_array(F.array_except("previous.names", "names")).alias("dropped"),
        (common_names != F.array_intersect("previous.names", "names")).alias(
            "reordered"
        ),
        (
            F.size(F.array_intersect("header", "previous.header"))
            < F.size(common_names)
        ).alias("recased"),
    )


def _describe_tables(spark: SparkSession, tables: Sequence[CrawledTable]) -> DataFrame:
    """Return one row per header column, with counts computed by querying the catalog table."""

    def describe_table(table: CrawledTable) -> DataFrame:
        *fields, partition_field = table.rows.schema
        non_null_counts = F.array(
            *(F.count(column(field.name)) for field in fields)
        ).alias("filled")
        partition_counts = table.rows.groupBy(column(partition_field.name)).agg(
            F.count("*").alias("rows"), non_null_counts
        )
        column_counts = partition_counts.select(
            "rows", F.posexplode("filled").alias("position", "filled")
        )
        grouped_counts = column_counts.union(
            spark.range(len(fields)).selectExpr("0", "int(id)", "0")
        ).groupBy("position")
        position = F.col("position")
        return grouped_counts.agg(
            F.lit(table.name).alias("table_name"),
            F.lit([field.name for field in fields])[position].alias("column_name"),
            F.lit([field.dataType.simpleString() for field in fields])[position].alias(
                "data_type"
            ),
            F.lit([column_info.previous_type for column_info in table.columns])[
                position
            ].alias("previous_type"),
            F.lit([column_info.files for column_info in table.columns])[position].alias(
                "files_with_column"
            ),
            F.count_if(F.col("rows") > 0).alias("table_partitions"),
            F.sum("rows").alias("table_rows"),
            F.sum("filled").alias("filled_rows"),
        ).drop("position")

    return union_by_name(
        [create_empty_df(spark, _CATALOG_SCHEMA), *map(describe_table, tables)]
    )
