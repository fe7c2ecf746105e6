"""Streaming join of observations to their encounters.

Spark's stream-stream join puts every row into its state store and cannot split a skewed key. Instead,
each micro-batch is batch-joined with itself and with recent rows from earlier batches. This lets
adaptive query execution split a skewed encounter, and a multi-year backlog leaves only its last days
in state. Each batch appends its rows to the state table and looks up only its own encounter keys.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.entities import DATA_COLUMNS, ENCOUNTERS, OBSERVATIONS
from chartlake.operators.columns import nullify_missing, union_with_label
from chartlake.operators.joins import lookup_join
from chartlake.sources.lake import Lake
from chartlake.sources.stores import BatchStore
from chartlake.sources.tables import IndexedTable
from chartlake.stages.retention import expire_old_state
from chartlake.streaming.runner import (
    MAX_ROWS_PER_STEP,
    advance_watermark,
    process_in_landing_order,
    start_stream,
)

OBSERVATION_DETAIL_COLUMNS = ("id", "encounter", "patient", "code", "value")
VISIT_DETAIL_COLUMNS = ("visit_code", "facility")


def get_matched_observations_store(lake: Lake) -> BatchStore:
    """Return the output store of `match_encounters`."""
    return lake.store(f"silver/{OBSERVATIONS}/with_visit")


def matchable_rows(lake: Lake) -> IndexedTable:
    """Return the state table of `match_encounters`. Rows that can no longer match are evicted during compaction."""
    return IndexedTable(lake.root, "state/matchable_rows", ["encounter"])


def match_encounters(
    observations_df: DataFrame,
    encounters_df: DataFrame,
    lake: Lake,
    every: str | None = None,
    within_days: int = 14,
    max_rows_per_step: int = MAX_ROWS_PER_STEP,
) -> StreamingQuery:
    """Join each observation to the rows of its encounter that landed up to `within_days` before or after it.

    Rows within a micro-batch may be in any order, and either feed may lag behind the other. A row
    older than the watermark (the latest landing time both feeds have reached) raises `OutOfOrder`,
    because its matches may already have been evicted from state.
    """
    feeds = {
        OBSERVATIONS: nullify_missing(
            observations_df, DATA_COLUMNS[OBSERVATIONS]
        ).select(*OBSERVATION_DETAIL_COLUMNS, "landed_at"),
        ENCOUNTERS: nullify_missing(encounters_df, DATA_COLUMNS[ENCOUNTERS])
        .withColumnsRenamed({"id": "encounter", "code": "visit_code"})
        .select("encounter", *VISIT_DETAIL_COLUMNS, "landed_at"),
    }
    state_table = matchable_rows(lake)
    progress_table = lake.table("state/match_progress")

    def match_batch(batch_df: DataFrame, batch_name: str) -> None:
        if state_table.has(batch_name):
            return
        retention_cutoff = advance_watermark(
            progress_table, batch_df, batch_name, len(feeds)
        ) - F.lit(timedelta(days=within_days))
        candidates_df = batch_df.withColumn("is_new", F.lit(True))
        if (state_df := state_table.read_matching(batch_df)) is not None:
            candidates_df = candidates_df.unionByName(
                state_df.withColumn("is_new", F.lit(False))
            )
        get_matched_observations_store(lake).append(
            _find_new_matches(candidates_df, within_days), batch_name
        )
        state_table.add(
            batch_df,
            batch_name,
            keep=F.coalesce(F.col("landed_at") >= retention_cutoff, F.lit(True)),
        )
        expire_old_state(state_table, progress_table)

    combined_df = union_with_label(feeds).dropna(subset="encounter")
    return start_stream(
        combined_df,
        lake,
        "match-encounters",
        process_in_landing_order(match_batch, max_rows_per_step),
        every,
    )


def _find_new_matches(candidates_df: DataFrame, within_days: int) -> DataFrame:
    """Return the matches in which at least one row is new.

    The join key includes a landing-time bucket, so an id reused for years only joins rows from nearby weeks.
    """
    landed_at = F.col("landed_at")
    tolerance = F.lit(timedelta(days=within_days))

    def to_time_bucket(timestamp: Column) -> Column:
        return F.floor(F.unix_date(timestamp.cast("date")) / (2 * within_days + 1))

    observations_df = candidates_df.where(F.col("entity") == OBSERVATIONS).select(
        *OBSERVATION_DETAIL_COLUMNS,
        "landed_at",
        "is_new",
        to_time_bucket(landed_at).alias("period"),
    )
    encounters_df = candidates_df.where(F.col("entity") == ENCOUNTERS).select(
        "encounter",
        *VISIT_DETAIL_COLUMNS,
        (landed_at - tolerance).alias("earliest"),
        (landed_at + tolerance).alias("latest"),
        F.col("is_new").alias("is_new_visit"),
        F.explode(
            F.sequence(
                to_time_bucket(landed_at - tolerance),
                to_time_bucket(landed_at + tolerance),
            )
        ).alias("period"),
    )
    joined_df = lookup_join(
        observations_df, encounters_df, ["encounter", "period"], "inner"
    )
    is_within_tolerance = landed_at.between(F.col("earliest"), F.col("latest"))
    has_new_row = F.col("is_new") | F.col("is_new_visit")
    return joined_df.where(is_within_tolerance & has_new_row).select(
        *OBSERVATION_DETAIL_COLUMNS, *VISIT_DETAIL_COLUMNS
    )
