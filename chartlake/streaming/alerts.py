"""Emit alerts when newly landed observations move a patient into a different risk tier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chartlake.entities import OBSERVATIONS
from chartlake.functions.cells import present, to_reading
from chartlake.functions.tiers import risk_tier, round_metric
from chartlake.operators.columns import create_empty_df, with_computed_once
from chartlake.operators.joins import lookup_join
from chartlake.operators.ordered import OrderedGroups, before
from chartlake.operators.summary import value_aggregates
from chartlake.operators.versions import latest
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialize_with_counts
from chartlake.sources.stores import PARQUET, BatchStore
from chartlake.sources.tables import BucketedTable
from chartlake.stages.retention import expire_old_state
from chartlake.streaming.runner import (
    MAX_ROWS_PER_STEP,
    advance_watermark,
    process_in_landing_order,
    start_stream,
)

_ALERTS_SCHEMA = "patient string, landed_at timestamp_ntz, from_tier string, to_tier string, avg_vital_value double, readings bigint"
_SUPERSEDED_SCHEMA = "batch string, raised_for string, raised_at timestamp_ntz"
_LAST_STEPS_SCHEMA = (
    "patient string, landed_at timestamp_ntz, from_tier string, to_tier string, total double, readings bigint, "
    "judged_in string"
)


def get_alert_store(lake: Lake) -> BatchStore:
    """Return the sink for `alert_on_tier_change`. Alerts superseded by more rows with their `landed_at` are deleted."""
    delete_store = lake.store(
        "deletes/tier_changes", schema=StructType.fromDDL(_SUPERSEDED_SCHEMA)
    )
    delete_condition = "patient = raised_for AND landed_at = raised_at"
    return BatchStore(
        lake.root,
        "alerts/tier_changes",
        PARQUET,
        StructType.fromDDL(_ALERTS_SCHEMA),
        delete_store,
        delete_condition,
    )


def tier_alerts(lake: Lake) -> DataFrame:
    """Return the stored alerts."""
    return get_alert_store(lake).read_as(_ALERTS_SCHEMA)


def alert_on_tier_change(
    observations_df: DataFrame,
    lake: Lake,
    trigger_interval: str | None = None,
    max_rows_per_step: int = MAX_ROWS_PER_STEP,
) -> StreamingQuery:
    """Append an alert for each landing time at which a patient's mean reading moves into a different tier.

    A micro-batch may span many landing times; each is evaluated separately, and all alerts are written
    together. If a later batch has more rows for the latest landing time, the affected patients are
    re-evaluated. A row with an earlier landing time raises `OutOfOrder`.
    """
    alert_store = get_alert_store(lake)
    watermark_table = lake.table("state/alert_progress")
    state_table = BucketedTable(
        lake.root, "state/last_steps", ["patient"], latest(["patient"], by="readings")
    )
    empty_state_df = create_empty_df(lake.spark, _LAST_STEPS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        if state_table.has(batch):
            return
        advance_watermark(
            watermark_table,
            batch_df.withColumn("entity", F.lit(OBSERVATIONS)),
            batch,
            n_feeds=1,
        )
        aggregates_df = batch_df.groupBy("patient", "landed_at").agg(
            *value_aggregates(F.col("reading"))
        )
        landings = OrderedGroups.of(aggregates_df, ["patient"], ["landed_at"])
        transitions_df = _compute_tier_transitions(
            landings,
            state_table.before(batch).read_matching(landings.rows) or empty_state_df,
        )
        supersedes_alert = F.expr(
            "landed_at = last.landed_at AND NOT last.from_tier <=> last.to_tier"
        )
        transitions_df, (n_superseded,) = materialize_with_counts(
            transitions_df.withColumn("judged_in", F.lit(batch)), supersedes_alert
        )
        if n_superseded:
            superseded_df = transitions_df.where(supersedes_alert).select(
                "last.judged_in", "patient", "landed_at"
            )
            alert_store.deletes.append(
                superseded_df.toDF(*alert_store.deletes.schema.names), batch
            )
        alert_store.append(
            transitions_df.where("NOT from_tier <=> to_tier").select(
                alert_store.schema.names
            ),
            batch,
        )
        state_table.add(
            state_table.combine(transitions_df.select(empty_state_df.columns)), batch
        )
        expire_old_state(state_table, watermark_table)

    readings_df = with_computed_once(observations_df, reading=to_reading("value"))
    valid_df = readings_df.select(
        present("patient").alias("patient"), "landed_at", "reading"
    ).dropna()
    return start_stream(
        valid_df,
        lake,
        "tier-alerts",
        process_in_landing_order(process_batch, max_rows_per_step),
        trigger_interval,
    )


def _compute_tier_transitions(
    landings: OrderedGroups, state_df: DataFrame
) -> DataFrame:
    """Return the running mean and the old and new tier per landing, with the state from earlier batches in `last`."""
    cumulative = landings.annotate(
        sum_before=before(F.sum, "value_sum"), count_before=before(F.sum, "value_count")
    )
    last_state = F.struct(*state_df.drop("patient").columns).alias("last")
    sum_before = F.zeroifnull("last.total") + F.zeroifnull("sum_before")
    count_before = F.zeroifnull("last.readings") + F.zeroifnull("count_before")
    running_sum = sum_before + F.col("value_sum")
    running_count = count_before + F.col("value_count")
    means_df = with_computed_once(
        lookup_join(cumulative.rows, state_df.select("patient", last_state), "patient"),
        old_mean=round_metric(F.try_divide(sum_before, count_before)),
        avg_vital_value=round_metric(running_sum / running_count),
    )
    from_tier = F.when(
        F.col("landed_at") == F.col("last.landed_at"), F.col("last.from_tier")
    )
    return means_df.select(
        "patient",
        "landed_at",
        from_tier.when(F.col("old_mean").isNotNull(), risk_tier("old_mean")).alias(
            "from_tier"
        ),
        risk_tier("avg_vital_value").alias("to_tier"),
        "avg_vital_value",
        running_sum.alias("total"),
        running_count.alias("readings"),
        "last",
    )
