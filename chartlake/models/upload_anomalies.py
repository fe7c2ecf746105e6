"""Anomaly detection for uploads, scored against a baseline learned from their peer group.

Each upload is summarised as a set of *signals*. A signal's residual compares the observed value
with the value expected for the upload's size, scaled so that sampling noise is about 1 and small
uploads are not flagged for being noisy. Residuals are then standardised by the peer group's median
and IQR, which are robust to a few bad uploads. Peers share the same entity and resend flag.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.entities import DATA_COLUMNS, OBSERVATIONS
from chartlake.functions.cells import is_sentinel, to_reading
from chartlake.functions.names import SAMPLE_TAG, base_name
from chartlake.functions.times import SECONDS_PER_DAY, epoch_seconds
from chartlake.models.imputation import MAX_DEVIATIONS, NORMAL_IQR
from chartlake.operators.columns import union_with_label, with_computed_once
from chartlake.operators.joins import lookup_join
from chartlake.operators.partitions import coalesce_for_sketching
from chartlake.sources.scratch import materialize

SIZE = "size"
VALUE_SHIFT = "value_shift"

_PEER_GROUP_KEYS = ["entity", "is_resend", "signal"]
_UPLOAD_COLUMNS = ["entity", "source_file", "landed_at", "total_rows"]


def score_uploads(tables: Mapping[str, DataFrame], threshold: float) -> DataFrame:
    """Return each upload's maximum `score`, its `top_signal`, and all signals above the threshold as `reasons`.

    Size and value shift are two-sided; missing values, sentinels and outliers are flagged only when high.
    """
    signals_df = union_with_label(
        {entity: _compute_signals(df, entity) for entity, df in tables.items()}
    )
    signals_df = materialize(
        signals_df.withColumn(
            "is_resend", base_name("source_file").startswith(SAMPLE_TAG)
        )
    )
    residuals_df = _compute_residuals(signals_df)

    quartiles = F.percentile_approx("residual", [0.25, 0.5, 0.75])
    peer_stats_df = residuals_df.groupBy(*_PEER_GROUP_KEYS).agg(
        quartiles[1].alias("center"),
        F.greatest((quartiles[2] - quartiles[0]) / NORMAL_IQR, F.lit(1.0)).alias(
            "spread"
        ),
    )
    z_score = (F.col("residual") - F.col("center")) / F.col("spread")
    score = F.when(F.col("signal").isin(SIZE, VALUE_SHIFT), F.abs(z_score)).otherwise(
        z_score
    )
    scored_df = lookup_join(residuals_df, peer_stats_df, _PEER_GROUP_KEYS).withColumn(
        "score", F.round(score, 3)
    )
    # collect_list is bounded: an upload has one row per signal, a dozen at most.
    return scored_df.groupBy(*_UPLOAD_COLUMNS).agg(
        F.max("score").alias("score"),
        F.max(F.struct("score", "signal"))["signal"].alias("top_signal"),
        (F.max("score") > threshold).alias("is_anomalous"),
        F.sort_array(
            F.collect_list(F.when(F.col("score") > threshold, F.col("signal")))
        ).alias("reasons"),
    )


def _compute_signals(df: DataFrame, entity: str) -> DataFrame:
    """Return one row per upload and signal, with the observed `amount` and the number of `trials`."""
    row_count = F.count("*")
    signals = {SIZE: (row_count, F.lit(1))}
    signals |= {
        f"missing_{name}": (row_count - F.count(name), row_count)
        for name in DATA_COLUMNS[entity]
    }
    if entity == OBSERVATIONS:
        df = _with_robust_z_score(df)
        is_outlier = F.abs("z") > MAX_DEVIATIONS
        signals["sentinels"] = (F.count_if(is_sentinel("value")), row_count)
        signals["wild_values"] = (F.count_if(is_outlier), F.count("z"))
        signals[VALUE_SHIFT] = (
            F.sum(F.when(~is_outlier, F.col("z"))),
            F.count_if(~is_outlier),
        )
    signal_structs = (
        F.struct(
            F.lit(name).alias("signal"),
            amount.cast("double").alias("amount"),
            trials.cast("long").alias("trials"),
        )
        for name, (amount, trials) in signals.items()
    )
    uploads_df = df.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        row_count.alias("total_rows"),
        F.array(*signal_structs).alias("signals"),
    )
    return uploads_df.select(*_UPLOAD_COLUMNS[1:], F.inline("signals")).where(
        F.col("trials") > 0
    )


def _with_robust_z_score(observations_df: DataFrame) -> DataFrame:
    """Add `z`, each reading's robust z-score based on the median and IQR for its code and units."""
    readings_df = with_computed_once(observations_df, reading=to_reading("value"))
    approx_quartiles = F.percentile_approx("reading", [0.25, 0.5, 0.75], 1000)
    quartiles_df = (
        coalesce_for_sketching(readings_df)
        .groupBy("code", "units")
        .agg(approx_quartiles.alias("q"))
    )
    quartiles = F.col("q")
    z_score = F.try_divide(
        F.col("reading") - quartiles[1], (quartiles[2] - quartiles[0]) / NORMAL_IQR
    )
    return lookup_join(
        readings_df, materialize(quartiles_df), ["code", "units"]
    ).withColumn("z", z_score)


def _compute_residuals(signals_df: DataFrame) -> DataFrame:
    """Compare size with a log-linear trend, since uploads grow over time, and other signals with the peer rate."""
    day = epoch_seconds("landed_at").cast("double") / SECONDS_PER_DAY
    log_size = F.log("total_rows")
    baseline_df = signals_df.groupBy(*_PEER_GROUP_KEYS).agg(
        (F.sum("amount") / F.sum("trials")).alias("rate"),
        F.avg(log_size).alias("log_size"),
        F.avg(day).alias("middle_day"),
        F.coalesce(F.regr_slope(log_size, day), F.lit(0.0)).alias("growth"),
    )
    trend = F.exp(F.col("log_size") + F.col("growth") * (day - F.col("middle_day")))
    observed = F.col("amount")
    expected = F.col("rate") * F.col("trials")
    residual = (
        F.when(F.col("signal") == SIZE, _anscombe_residual(observed, trend))
        .when(F.col("signal") == VALUE_SHIFT, (observed - expected) / F.sqrt("trials"))
        .otherwise(_anscombe_residual(observed, expected))
    )
    return lookup_join(signals_df, baseline_df, _PEER_GROUP_KEYS).select(
        *_UPLOAD_COLUMNS, *_PEER_GROUP_KEYS[1:], residual.alias("residual")
    )


def _anscombe_residual(observed: Column, expected: Column) -> Column:
    """Return the Anscombe residual of a Poisson count, whose standard deviation is near 1 regardless of the mean."""
    return 2 * (F.sqrt(observed + 0.375) - F.sqrt(expected + 0.375))
