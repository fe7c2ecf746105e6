"""Streams that incrementally maintain Gold, tier counts and daily vitals.

These streams accept arbitrarily late rows, so they use no watermark. Each micro-batch is aggregated
and merged into a stored table of additive aggregates, which also stays readable between batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.entities import (
    DATA_COLUMNS,
    ENCOUNTERS,
    ENTITIES,
    OBSERVATIONS,
    PATIENTS,
)
from chartlake.functions.cells import present, to_time
from chartlake.functions.times import SECONDS_PER_HOUR, seconds_between
from chartlake.operators.columns import nullify_missing, union_with_label
from chartlake.operators.partitions import spread
from chartlake.operators.payloads import parse_payloads
from chartlake.operators.repair import transform_to_silver
from chartlake.operators.summary import GOLD_COLUMN_MAPPING, observation_stats
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import cached, scratch_scope
from chartlake.sources.tables import SnapshotTable
from chartlake.stages.gold import merge_into_gold
from chartlake.stages.standings import Standings
from chartlake.streaming.runner import start_stream

FAILED_MEASUREMENT_VALUE = -999.0

_RAW_PAYLOAD_COLUMNS = ("payload_id", "received_at", "payload")


def maintain_gold(
    patients_df: DataFrame,
    observations_df: DataFrame,
    encounters_df: DataFrame,
    lake: Lake,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update `patient_360_live` so that it matches a full rebuild from the three raw feeds."""
    feeds = {
        PATIENTS: _raw_to_silver(patients_df, PATIENTS).select(*GOLD_COLUMN_MAPPING),
        OBSERVATIONS: _raw_to_silver(observations_df, OBSERVATIONS).select(
            "patient", "value"
        ),
        ENCOUNTERS: _raw_to_silver(encounters_df, ENCOUNTERS).select("patient"),
    }

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            merge_into_gold(
                lake,
                batch_name,
                *(batch_df.where(F.col("entity") == entity) for entity in ENTITIES),
            )

    return start_stream(union_with_label(feeds), lake, "gold", merge_batch, every)


def tier_standings(lake: Lake) -> Standings:
    """Return the tables that hold the aggregates and published counts of `maintain_tier_counts`."""
    return Standings.open(lake, "tier_standings", "risk_segmentation_live")


def maintain_tier_counts(
    observations_df: DataFrame,
    patients_df: DataFrame,
    lake: Lake,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the row count per risk tier of a static patients table, at startup and after every batch."""
    standings = tier_standings(lake)
    zero = F.lit(0).cast("long")

    @scratch_scope()
    def merge_aggregates(aggregates_df: DataFrame, load_name: str) -> None:
        aligned_df = aggregates_df.select(
            "patient", "patient_rows", "value_sum", "value_count"
        )
        standings.commit(load_name, standings.changes(load_name, aligned_df))

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        merge_aggregates(
            observation_stats(batch_df).withColumn("patient_rows", zero), batch_name
        )

    if not (standings.figures.has(PATIENTS) and standings.tier_counts.has(PATIENTS)):
        patient_counts_df = (
            _raw_to_silver(patients_df, PATIENTS)
            .groupBy("patient")
            .agg(F.count("*").alias("patient_rows"))
        )
        merge_aggregates(
            patient_counts_df.withColumns(
                {"value_sum": F.lit(0.0), "value_count": zero}
            ),
            PATIENTS,
        )
    values_df = (
        _raw_to_silver(observations_df, OBSERVATIONS)
        .select("patient", "value")
        .dropna(subset=["patient"])
    )
    return start_stream(values_df, lake, "tier-counts", merge_batch, every)


def daily_vitals(lake: Lake) -> SnapshotTable:
    """Return the output table of `maintain_daily_vitals`."""
    return lake.gold("daily_vitals")


def maintain_daily_vitals(
    payloads_df: DataFrame, lake: Lake, every: str | None = None, grace_hours: int = 24
) -> StreamingQuery:
    """Maintain daily aggregates per measurement code from JSON payloads, and store late payloads separately.

    A payload is late if it was received more than `grace_hours` after its own measurement time.
    A watermark would make lateness depend on arrival order.
    """
    is_late = (
        seconds_between("measured", "received_at") > grace_hours * SECONDS_PER_HOUR
    )

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(_filter_valid_payloads(spread(batch_df, "payload_id"))) as valid_df:
            lake.store("rejected/late_payloads").append(
                valid_df.where(is_late).select(*_RAW_PAYLOAD_COLUMNS), batch_name
            )
            metrics_df = valid_df.select(
                F.col("measured").cast("date").alias("day"),
                "code",
                (~is_late).cast("long").alias("on_time"),
                is_late.cast("long").alias("late"),
                *(
                    F.when(~is_late, F.col("value")).alias(name)
                    for name in ("value_sum", "min_value", "max_value")
                ),
            )
            daily_vitals(lake).update(
                batch_name,
                lambda existing_df: _merge_daily_aggregates(existing_df, metrics_df),
            )

    return start_stream(payloads_df, lake, "daily-vitals", merge_batch, every)


def _filter_valid_payloads(raw_df: DataFrame) -> DataFrame:
    """Return the payloads with a `code`, a valid `measured` time and a `value` other than the failure sentinel."""
    parsed_df = parse_payloads(raw_df, *_RAW_PAYLOAD_COLUMNS)
    measurements_df = parsed_df.select(
        *_RAW_PAYLOAD_COLUMNS,
        present("code").alias("code"),
        to_time("observed_at").alias("measured"),
        "value",
    )
    return measurements_df.dropna(subset=["code", "measured"]).where(
        F.col("value") != FAILED_MEASUREMENT_VALUE
    )


def _merge_daily_aggregates(
    existing_df: DataFrame | None, metrics_df: DataFrame
) -> DataFrame:
    combined_df = (
        metrics_df if existing_df is None else existing_df.unionByName(metrics_df)
    )
    return combined_df.groupBy("day", "code").agg(
        *(F.sum(name).alias(name) for name in ("on_time", "late", "value_sum")),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def _raw_to_silver(raw_df: DataFrame, entity: str) -> DataFrame:
    return transform_to_silver(
        nullify_missing(raw_df, DATA_COLUMNS[entity]), DATA_COLUMNS[entity]
    )
