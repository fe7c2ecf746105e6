"""Jobs that build the Gold per-patient summary: full rebuild, incremental refresh, strict mode and end-to-end runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import (
    DATA_COLUMNS,
    ENCOUNTERS,
    ENTITIES,
    OBSERVATIONS,
    PATIENTS,
)
from chartlake.functions.tiers import tier_or_no_data
from chartlake.functions.times import landed_before, build_batch_filters
from chartlake.lakehouse import run_lakehouse, run_stages
from chartlake.operators.partitions import spread
from chartlake.operators.payloads import parse_payloads
from chartlake.operators.reports import with_tier
from chartlake.operators.summary import (
    SUMMARY_TABLE,
    build_patient_360,
    build_person_360,
    build_strict_patient_360,
)
from chartlake.plans.silver.identities import link_patient_identities
from chartlake.sources.feeds import (
    BRONZE_FILES,
    JSON_PAYLOADS,
    open_lake_for_batch,
    read_as_silver,
    read_entities,
    read_feed,
)
from chartlake.sources.lake import RECOVERED_BRANCH, Lake
from chartlake.stages.gold import rebuild_gold, refresh_gold, silver_version
from chartlake.stages.landing import (
    DEFAULT_EPOCH,
    land_batches,
    land_file_bundle,
    land_payloads,
)
from chartlake.stages.routing import PAYLOAD_ID, route_landed_payloads
from chartlake.stages.silver import BRANCH_COLUMN, build_silver, load_silver


def gold_patient_360(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
) -> DataFrame:
    """Build Silver from the raw tables, then replace `patient_360_summary` from its stored branches."""
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, *ENTITIES)
    build_silver(
        {entity: read_feed(spark, data_dir, entity) for entity in ENTITIES}, lake, batch
    )
    return rebuild_gold(lake)


def gold_patient_360_strict(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the strict summary: one row per patient, with a mean that excludes duplicates, sentinels and zero fills."""
    strict_summary = build_strict_patient_360(**read_entities(spark, data_dir))
    return (
        Lake.open(spark, lake_root)
        .gold(f"{SUMMARY_TABLE}_strict")
        .replace(strict_summary)
    )


def gold_person_360(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the strict per-person summary, where a person with several patient keys gets one mean and one tier."""
    raw = read_entities(spark, data_dir)
    summary = build_person_360(
        link_patient_identities(spark, data_dir), raw[OBSERVATIONS], raw[ENCOUNTERS]
    )
    tiered = summary.withColumn("health_category", tier_or_no_data("avg_vital_value"))
    return Lake.open(spark, lake_root).gold("person_360_summary").replace(tiered)


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
    new_from: date = date(2024, 7, 1),
) -> DataFrame:
    """Build Gold from the rows that landed before `new_from`, merge in the later rows, and flag what changed."""
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, *ENTITIES)
    silver_dfs = [read_as_silver(spark, data_dir, entity) for entity in ENTITIES]
    for batch_id, batch_filter in build_batch_filters(
        "landed_at", [new_from], batch
    ).items():
        gold = refresh_gold(
            lake, batch_id, *(df.where(batch_filter) for df in silver_dfs)
        )
    return gold


def lakehouse_end_to_end(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
) -> DataFrame:
    """Land the clinic files, run every stage, and return Gold with each row's risk tier."""
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, BRONZE_FILES)
    land_file_bundle(read_feed(spark, data_dir, BRONZE_FILES), lake, batch)
    return with_tier(run_lakehouse(spark, lake.root.path).gold)


def lakehouse_from_tables(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    epoch: int = DEFAULT_EPOCH,
) -> DataFrame:
    """Land the three raw tables as Bronze CSV batches, run every stage, and return patient counts per risk tier."""
    lake = open_lake_for_batch(spark, data_dir, lake_root, f"epoch-{epoch}", *ENTITIES)
    tables = {
        entity: read_feed(spark, data_dir, entity).select(*DATA_COLUMNS[entity])
        for entity in ENTITIES
    }
    land_batches(tables, lake, epoch, resume=True)
    return run_lakehouse(spark, lake.root.path).tier_counts


def lakehouse_with_payloads(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
) -> DataFrame:
    """Load home-monitor payloads and the raw tables into Silver, then overwrite a Gold summary with payload counts."""
    lake = open_lake_for_batch(
        spark, data_dir, lake_root, batch, JSON_PAYLOADS, *ENTITIES
    )
    raw_payloads = spread(read_feed(spark, data_dir, JSON_PAYLOADS), PAYLOAD_ID)
    land_payloads(parse_payloads(raw_payloads, PAYLOAD_ID), lake, batch)
    route_landed_payloads(lake)
    build_silver(
        {entity: read_feed(spark, data_dir, entity) for entity in ENTITIES}, lake, batch
    )

    is_payload = F.col(PAYLOAD_ID).isNotNull()
    summary = build_patient_360(
        load_silver(lake, PATIENTS),
        load_silver(lake, OBSERVATIONS, PAYLOAD_ID),
        load_silver(lake, ENCOUNTERS),
        payload_observations=is_payload,
        recovered_payloads=is_payload & (F.col(BRANCH_COLUMN) == RECOVERED_BRANCH),
    )
    return lake.gold(f"{SUMMARY_TABLE}_with_payloads").update(
        silver_version(lake), lambda _: with_tier(summary)
    )


def lakehouse_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    stop_on: date = date(2024, 1, 1),
) -> DataFrame:
    """Simulate crash recovery: interrupt a run at its most vulnerable point, restart it, and return Gold totals per tier.

    The first run processes the files landed before `stop_on` and stops with its repaired rows written but
    not yet removed from Quarantine. The remaining files land, the job restarts, and then it runs once more
    as a no-op. The totals must match those of a single uninterrupted run.
    """
    lake = open_lake_for_batch(spark, data_dir, lake_root, "before-stop", BRONZE_FILES)
    files = read_feed(spark, data_dir, BRONZE_FILES)
    land_file_bundle(files.where(landed_before(stop_on)), lake, "before-stop")
    run_stages(lake, through="repair")
    land_file_bundle(files.where(~landed_before(stop_on)), lake, "after-stop")
    run_lakehouse(spark, lake.root.path)
    gold = with_tier(run_lakehouse(spark, lake.root.path).gold)
    return gold.groupBy("health_category").agg(
        F.count("*").alias("gold_rows"),
        F.count("patient_id").alias("total_patients"),
        F.sum("total_observations").alias("total_observations"),
        F.sum("total_encounters").alias("total_encounters"),
    )
