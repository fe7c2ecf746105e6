"""Silver table jobs: routing and recovery, strict routing, schema enforcement, deduplication and compaction."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.entities import (
    DATA_COLUMNS,
    ENCOUNTERS,
    ENTITIES,
    OBSERVATIONS,
    PATIENTS,
)
from chartlake.functions.times import build_batch_filters
from chartlake.operators.columns import create_empty_df, union_by_name, union_with_label
from chartlake.operators.joins import lookup_join
from chartlake.operators.repair import ZERO
from chartlake.operators.routing import QUARANTINE, SILVER, destination
from chartlake.operators.rules import first_violated_rule, standard_rules
from chartlake.operators.schemas import enforce_schema
from chartlake.session import parallel_map
from chartlake.sources.feeds import open_lake_for_batch, read_entity, read_feed
from chartlake.sources.lake import RECOVERED_BRANCH, Lake
from chartlake.sources.scratch import materialize
from chartlake.sources.stores import BATCH, FILE, TARGET_FILE_BYTES, append_split
from chartlake.stages.compaction import compact_silver
from chartlake.stages.silver import (
    BRANCH_COLUMN,
    build_silver,
    build_silver_per_upload,
    compact_by_month,
    load_silver,
    get_silver_stores,
)

OBSERVATION_SCHEMA = "id string, observed_at timestamp_ntz, patient string, encounter string, code string, value double, units string"
CLEAN = "clean"

_BRANCH_STATS_SCHEMA = (
    "entity string, branch string, batches bigint, row_count bigint, patients bigint, null_cells bigint, "
    "total_chars bigint, data_files bigint"
)


def silver_patients(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
) -> DataFrame:
    """Build Silver patients, keeping complete rows unchanged and filling missing values with `Unknown`."""
    return _build_silver_table(spark, data_dir, PATIENTS, lake_root, batch)


def silver_observations(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
) -> DataFrame:
    """Build Silver observations. Complete rows are unchanged; in the rest, a missing or sentinel value becomes `0`."""
    return _build_silver_table(spark, data_dir, OBSERVATIONS, lake_root, batch)


def silver_encounters(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
) -> DataFrame:
    """Build Silver encounters, keeping complete rows unchanged and filling missing values with `Unknown`."""
    return _build_silver_table(spark, data_dir, ENCOUNTERS, lake_root, batch)


def route_strict(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
) -> DataFrame:
    """Route rows using all quality rules, and count the stored rows by the first rule they violate.

    Rows are written unchanged as Parquet, separately from the default route, whose repair step
    would move quarantined rows straight back to Silver.
    """
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, *ENTITIES)

    def route_entity(entity: str) -> DataFrame:
        outcome = F.coalesce(first_violated_rule(standard_rules(entity)), F.lit(CLEAN))
        df = read_feed(spark, data_dir, entity).withColumn("outcome", outcome)
        stores = {
            SILVER: lake.store(f"silver/{entity}/strict"),
            QUARANTINE: lake.store(f"quarantine_strict/{entity}"),
        }
        append_split(df, destination(F.col("outcome") != CLEAN), stores, batch)
        stored_dfs = {
            layer: store.read_as("outcome string, source_file string")
            for layer, store in stores.items()
        }
        return union_with_label(stored_dfs, "destination")

    routed_df = union_with_label(
        dict(zip(ENTITIES, parallel_map(spark, route_entity, ENTITIES)))
    )
    return routed_df.groupBy("entity", "outcome", "destination").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("source_file").alias("batches"),
    )


def enforce_schema_observations(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write observations with typed time and value columns. Values that fail to cast become null and are counted."""
    typed_df = enforce_schema(
        read_feed(spark, data_dir, OBSERVATIONS), StructType.fromDDL(OBSERVATION_SCHEMA)
    )
    return (
        Lake.open(spark, lake_root)
        .table(f"silver/{OBSERVATIONS}/typed")
        .replace(typed_df)
    )


def drop_duplicate_rows(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Deduplicate observations and write each with its occurrence count and first arrival time.

    Nearly all rows are unique, so a map-side aggregation would hold a whole decompressed file split in memory.
    Rebalancing first gives each task an evenly sized partition. It uses a hash of the data columns, because a
    shuffle on the columns themselves would be reused for the aggregation, and skewed partitions could not be split.
    """
    deduplicated_df = (
        read_entity(spark, data_dir, OBSERVATIONS)
        .withColumn("share", F.hash(*DATA_COLUMNS[OBSERVATIONS]))
        .hint("rebalance", "share")
        .groupBy(*DATA_COLUMNS[OBSERVATIONS])
        .agg(F.count("*").alias("copies"), F.min("landed_at").alias("first_landed_at"))
    )
    return (
        Lake.open(spark, lake_root)
        .table(f"silver/{OBSERVATIONS}/deduplicated")
        .replace(deduplicated_df)
    )


def compact_silver_by_month(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
) -> DataFrame:
    """Rewrite both branches of Silver observations as one table partitioned by month, and return monthly stats."""
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, OBSERVATIONS)
    build_silver({OBSERVATIONS: read_feed(spark, data_dir, OBSERVATIONS)}, lake, batch)
    compacted_df = compact_by_month(lake, OBSERVATIONS, "observed_at")
    return compacted_df.groupBy("month").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("branch") == RECOVERED_BRANCH).alias("recovered_rows"),
        F.count_distinct("patient").alias("patients"),
        F.count_if(F.col("value") == ZERO).alias("zero_values"),
    )


def compact_small_batches(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoffs: Sequence[date] = (date(2024, 7, 1),),
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write each upload as its own Silver batch, compact after each period, and return stats per branch.

    All uploads are replayed at the end to show that ingestion stays idempotent after compaction.
    """
    lake = Lake.open(spark, lake_root)
    raw_dfs = {entity: read_feed(spark, data_dir, entity) for entity in ENTITIES}
    uploads_df = materialize(
        union_with_label(raw_dfs)
        .groupBy("entity", "source_file")
        .agg(F.min("landed_at").alias("since"))
    )
    for period_filter in build_batch_filters("since", cutoffs).values():
        period_uploads = {
            entity: uploads_df.where((F.col("entity") == entity) & period_filter)
            for entity in ENTITIES
        }
        build_silver_per_upload(
            {
                name: lookup_join(
                    raw_dfs[name], period_uploads[name], "source_file", "left_semi"
                )
                for name in raw_dfs
            },
            lake,
        )
        compact_silver(lake, target_bytes)
    build_silver_per_upload(raw_dfs, lake)

    branches = (
        (entity, branch, store.located())
        for entity in raw_dfs
        for branch, store in get_silver_stores(lake, entity).items()
    )
    summary_dfs = (
        _summarize_branch(entity, branch, df)
        for entity, branch, df in branches
        if df is not None
    )
    return union_by_name([create_empty_df(spark, _BRANCH_STATS_SCHEMA), *summary_dfs])


def _summarize_branch(entity: str, branch: str, df: DataFrame) -> DataFrame:
    data_cols = DATA_COLUMNS[entity]
    return df.groupBy(F.lit(entity).alias("entity"), F.lit(branch).alias("branch")).agg(
        F.count_distinct(BATCH).alias("batches"),
        F.count("*").alias("row_count"),
        F.count_distinct("patient").alias("patients"),
        F.sum(sum(F.col(name).isNull().cast("long") for name in data_cols)).alias(
            "null_cells"
        ),
        F.sum(F.length(F.concat_ws("", *data_cols))).alias("total_chars"),
        F.count_distinct(FILE).alias("data_files"),
    )


def _build_silver_table(
    spark: SparkSession, data_dir: str, entity: str, lake_root: str | None, batch: str
) -> DataFrame:
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, entity)
    build_silver({entity: read_feed(spark, data_dir, entity)}, lake, batch)
    return load_silver(lake, entity).select(
        *DATA_COLUMNS[entity], F.col(BRANCH_COLUMN).alias("branch")
    )
