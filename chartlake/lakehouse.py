"""Entry point for the end-to-end pipeline: Bronze, Silver, Gold and the risk report."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators.reports import count_by_tier
from chartlake.operators.summary import SUMMARY_TABLE
from chartlake.sources.catalog import register_table
from chartlake.sources.lake import Lake
from chartlake.stages.gold import rebuild_gold
from chartlake.stages.recovery import append_repaired, retire_recovered
from chartlake.stages.routing import (
    route_landed_batches,
    route_landed_payloads,
    unusable_files,
)
from chartlake.streaming.files import route_new_files

logger = logging.getLogger(__name__)

RISK_TABLE = "risk_segmentation"

STAGES = {
    "route_batches": route_landed_batches,
    "route_payloads": route_landed_payloads,
    "route_files": route_new_files,
    "repair": append_repaired,
    "clear_quarantine": retire_recovered,
    "gold": rebuild_gold,
}


@dataclass(frozen=True)
class LakehouseRun:
    """Outputs of a completed pipeline run."""

    gold: DataFrame
    tier_counts: DataFrame
    unusable_files: DataFrame


def run_stages(lake: Lake, through: str = "gold") -> None:
    """Run the stages in order, up to and including `through`. All progress is persisted in the lake."""
    stage_names = list(STAGES)
    for stage_name in stage_names[: stage_names.index(through) + 1]:
        logger.info("stage %s in %s", stage_name, lake.root.path)
        STAGES[stage_name](lake)


def run_lakehouse(
    spark: SparkSession,
    root: str,
    database: str | None = None,
    allow_empty: bool = False,
) -> LakehouseRun:
    """Bring the lake at `root` up to date with its Bronze folder and register `patient_360_summary`.

    A run picks up wherever an earlier one stopped, and changes no data if nothing new has landed.
    Broken files and unknown entities are reported. An entity without any Silver data is an error,
    unless it is allowed to count as empty.
    """
    lake = Lake.open(spark, root)
    run_stages(lake, through="clear_quarantine")
    rebuild_gold(lake, allow_empty)
    unusable_df = unusable_files(lake)
    for problem, file_count in unusable_df.groupBy("problem").count().collect():
        logger.warning("%d landed files cannot reach Gold: %s", file_count, problem)

    summary_table = lake.gold(SUMMARY_TABLE)
    gold_df = register_table(summary_table, SUMMARY_TABLE, database)
    tier_counts_df = lake.gold(RISK_TABLE).update(
        summary_table.current().name, lambda _: count_by_tier(gold_df)
    )
    return LakehouseRun(gold_df, tier_counts_df.orderBy("health_category"), unusable_df)
