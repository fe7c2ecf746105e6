"""Upload withdrawal jobs: impact analysis, soft deletion from the lake, and permanent purging of withdrawn rows."""

import hashlib
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import ENTITIES, OBSERVATIONS, PATIENTS, SOURCE_FILE
from chartlake.functions.cells import to_number
from chartlake.functions.tiers import risk_tier, round_metric
from chartlake.functions.times import build_batch_filters
from chartlake.operators.columns import (
    create_empty_df,
    union_by_name,
    with_computed_once,
)
from chartlake.operators.joins import lookup_join
from chartlake.operators.ordered import OrderedGroups, after, before
from chartlake.operators.reports import with_tier
from chartlake.operators.summary import GOLD_COLUMNS, value_aggregates
from chartlake.plans.bronze.uploads import resent_files_report
from chartlake.session import together
from chartlake.sources.feeds import (
    BRONZE_FILES,
    open_lake_for_batch,
    read_as_silver,
    read_feed,
    read_files,
)
from chartlake.sources.lake import Lake
from chartlake.stages.compaction import compact_silver
from chartlake.stages.gold import corrections_store, read_live_gold, merge_into_gold
from chartlake.stages.recovery import recover_quarantine
from chartlake.stages.retention import expire
from chartlake.stages.routing import route_files
from chartlake.stages.silver import build_silver, silver_rows, get_silver_stores
from chartlake.stages.withdrawal import withdraw

# Test uploads have this tag in their file name.
TEST_BATCH_TAG = "CLEAN_BATCH_"


def upload_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Gold rows each observations upload contributes to, and how many would change tier if only it were withdrawn.

    Each key's leave-one-out mean is computed from prefix and suffix sums over its uploads,
    so all uploads are evaluated in one pass and none has to be subtracted from a rounded total.
    """
    observations = read_as_silver(spark, data_dir, OBSERVATIONS).withColumn(
        "number", to_number("value")
    )
    upload_totals = observations.groupBy("patient", "source_file").agg(
        *value_aggregates(F.col("number")), F.count("*").alias("n")
    )
    running_totals = OrderedGroups.of(
        upload_totals, ["patient"], ["source_file"]
    ).annotate(
        sum_before=before(F.sum, "value_sum"),
        sum_after=after(F.sum, "value_sum"),
        count_before=before(F.sum, "value_count"),
        count_after=after(F.sum, "value_count"),
    )
    other_sum, other_count = (
        F.zeroifnull(f"{name}_before") + F.zeroifnull(f"{name}_after")
        for name in ("sum", "count")
    )
    means = with_computed_once(
        running_totals.rows,
        mean=round_metric(
            F.try_divide(
                other_sum + F.zeroifnull("value_sum"),
                other_count + F.col("value_count"),
            )
        ),
        mean_without=round_metric(F.try_divide(other_sum, other_count)),
    )
    patient_row_counts = (
        read_as_silver(spark, data_dir, PATIENTS).groupBy("patient").count()
    )

    # Tier labels sort from the highest mean to the lowest.
    current_tier = risk_tier("mean")
    tier_without_upload = risk_tier("mean_without")
    gold_rows = F.zeroifnull("count")
    return (
        lookup_join(means, patient_row_counts, "patient")
        .groupBy("source_file")
        .agg(
            F.sum("n").alias("observations"),
            F.sum(gold_rows).alias("gold_rows_fed"),
            F.sum(gold_rows * (tier_without_upload < current_tier).cast("int")).alias(
                "would_rise"
            ),
            F.sum(gold_rows * (tier_without_upload > current_tier).cast("int")).alias(
                "would_fall"
            ),
        )
    )


def withdraw_uploads(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
    uploads: Sequence[str] = (),
    containing: str = TEST_BATCH_TAG,
) -> DataFrame:
    """Load the raw tables into Gold, withdraw the selected uploads, and return corrected Gold with each key's previous tier.

    Selects the files in `uploads` or, if that is empty, every upload whose name includes the substring `containing`.
    """
    lake = _open_and_load_lake(spark, data_dir, lake_root, batch)
    merge_into_gold(
        lake, batch, *(silver_rows(lake, entity, batch) for entity in ENTITIES)
    )
    return _read_corrected_gold(
        lake, _run_withdrawal(lake, data_dir, batch, uploads, containing)
    )


def withdraw_resent_files(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
    cutoffs: Sequence[date] = (date(2024, 7, 1),),
) -> DataFrame:
    """Load the clinic files into Gold, withdraw those that duplicate an earlier file, and return corrected Gold.

    A file resent under a new key is double-counted until it is withdrawn; the identical rows from the original
    file are kept. Files are loaded in one batch per period, and Silver is compacted concurrently with the withdrawal.
    """
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, BRONZE_FILES)
    for batch_id, batch_filter in build_batch_filters(
        "landed_at", cutoffs, batch
    ).items():
        route_files(read_files(spark, data_dir).where(batch_filter), lake, batch_id)
        recover_quarantine(lake)
        merge_into_gold(
            lake,
            batch_id,
            *(silver_rows(lake, entity, batch_id) for entity in ENTITIES),
        )
    resent_files = resent_files_report(spark, data_dir)
    correction_batch_id, _ = together(
        spark,
        lambda: withdraw(lake, resent_files, f"{batch}-resent"),
        lambda: compact_silver(lake),
    )
    return _read_corrected_gold(lake, correction_batch_id)


def purge_withdrawn_rows(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
    uploads: Sequence[str] = (),
    containing: str = TEST_BATCH_TAG,
) -> DataFrame:
    """Withdraw uploads and purge their rows from Silver's files; return each branch's physical row count before and after.

    A withdrawal on its own is only a soft delete. Uploads are selected as in `withdraw_uploads`.
    """
    lake = _open_and_load_lake(spark, data_dir, lake_root, batch)
    correction_batch_id = _run_withdrawal(lake, data_dir, batch, uploads, containing)
    purge_log = lake.log("purges")
    purge_log.append(_count_physical_rows(lake, "rows_before"), correction_batch_id)
    compact_silver(lake, purge=True)
    expire(
        lake,
        tables=[
            store
            for entity in ENTITIES
            for store in get_silver_stores(lake, entity).values()
        ],
    )
    return (
        purge_log.read(correction_batch_id)
        .join(_count_physical_rows(lake, "rows_after"), ["entity", "branch"], "left")
        .fillna(0)
    )


def _open_and_load_lake(
    spark: SparkSession, data_dir: str, lake_root: str | None, batch: str
) -> Lake:
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, *ENTITIES)
    raw = {
        entity: read_feed(spark, data_dir, entity).withColumnRenamed(
            "source_file", SOURCE_FILE
        )
        for entity in ENTITIES
    }
    build_silver(raw, lake, batch)
    return lake


def _run_withdrawal(
    lake: Lake, data_dir: str, batch: str, uploads: Sequence[str], containing: str
) -> str:
    """Withdraw the selected uploads under an ID derived from the request, so that a retry resumes the same withdrawal."""
    if uploads:
        selected_files = lake.spark.range(1).select(F.explode(F.lit(list(uploads))))
    else:
        source_files = union_by_name(
            read_feed(lake.spark, data_dir, entity).select("source_file")
            for entity in ENTITIES
        )
        selected_files = source_files.where(
            F.col("source_file").contains(containing) & F.lit(bool(containing))
        )
    request_hash = hashlib.sha256(
        repr(sorted(set(uploads)) or containing).encode()
    ).hexdigest()[:16]
    return withdraw(lake, selected_files.toDF("file_key"), f"{batch}-{request_hash}")


def _read_corrected_gold(lake: Lake, batch_id: str) -> DataFrame:
    """Return live Gold with each row's current tier and its key's tier before the given correction batch."""
    gold = lookup_join(
        with_tier(read_live_gold(lake).select(*GOLD_COLUMNS)),
        corrections_store(lake).read(batch_id),
        "patient_id",
    )
    return gold.withColumn(
        "previous_category", F.coalesce("previous_category", "health_category")
    )


def _count_physical_rows(lake: Lake, count_column: str) -> DataFrame:
    """Count the rows in active data files per entity and branch, including soft-deleted rows."""
    branch_dfs = [create_empty_df(lake.spark, "entity string, branch string")]
    for entity in ENTITIES:
        for branch, store in get_silver_stores(lake, entity).items():
            if (df := replace(store, deletes=None).read()) is not None:
                branch_dfs.append(
                    df.select(
                        F.lit(entity).alias("entity"), F.lit(branch).alias("branch")
                    )
                )
    return (
        union_by_name(branch_dfs)
        .groupBy("entity", "branch")
        .agg(F.count("*").alias(count_column))
    )
