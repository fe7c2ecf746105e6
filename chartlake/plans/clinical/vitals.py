"""Vital sign reports per measure, in contrast to Gold, which averages across all measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import OBSERVATIONS, PATIENTS
from chartlake.functions.cells import is_sentinel, to_reading, to_time
from chartlake.operators.clipping import sigma_clip
from chartlake.operators.columns import with_computed_once
from chartlake.operators.joins import lookup_join
from chartlake.operators.keys import distinct_patient_keys
from chartlake.operators.ordered import overall
from chartlake.operators.partitions import coalesce_for_sketching
from chartlake.operators.percentiles import (
    exact_percentiles,
    percentile,
    rank_value_counts,
)
from chartlake.sources.feeds import read_entity
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialize

MEASURE_KEYS = ["code", "units"]
MAIN_VITALS = ("bmi", "resp_rate", "pain_score", "heart_rate", "systolic_bp")

_FLOAT_TOLERANCE = 1e-9


def vital_stats_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and the mean, standard deviation and exact percentiles of readings per code and units."""
    reading_counts = (
        read_entity(spark, data_dir, OBSERVATIONS)
        .groupBy(*MEASURE_KEYS, to_reading("value").alias("reading"))
        .agg(
            F.count("*").alias("copies"),
            F.count_if(is_sentinel("value")).alias("sentinels"),
        )
    )
    reading = F.col("reading")
    frequency = F.col("copies")
    group_size = F.col("group_size")
    ranked_df = rank_value_counts(
        reading_counts,
        MEASURE_KEYS,
        "reading",
        group_sum=overall(F.sum, reading * frequency),
    )
    mean = F.col("group_sum") / group_size
    return ranked_df.groupBy(*MEASURE_KEYS).agg(
        F.sum(frequency).alias("total_rows"),
        F.sum("sentinels").alias("sentinel_rows"),
        F.coalesce(F.max(group_size), F.lit(0)).alias("readings"),
        F.max(mean).alias("mean_value"),
        F.sqrt(
            F.try_divide(
                F.sum((reading - mean) ** 2 * frequency), F.max(group_size) - 1
            )
        ).alias("stddev_value"),
        F.min(reading).alias("min_value"),
        percentile("reading", 0.5).alias("median_value"),
        percentile("reading", 0.95).alias("p95_value"),
        F.max(reading).alias("max_value"),
    )


def vital_outliers(
    spark: SparkSession, data_dir: str, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return readings more than `iqr_multiplier` interquartile ranges outside their measure's exact quartiles."""
    readings = _load_readings(spark, data_dir)
    quartiles = materialize(
        exact_percentiles(readings, MEASURE_KEYS, "value", {"q1": 0.25, "q3": 0.75})
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = iqr_multiplier * (q3 - q1)
    side = F.when(value < q1 - margin - _FLOAT_TOLERANCE, "low").when(
        value > q3 + margin + _FLOAT_TOLERANCE, "high"
    )
    joined_df = lookup_join(readings, quartiles, MEASURE_KEYS, "inner")
    return joined_df.select(
        "id", "patient", *MEASURE_KEYS, "value", side.alias("side"), q1, q3
    ).dropna(subset="side")


def approx_vital_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles per measure with a fixed-size sketch, with a relative rank error of about 1/10,000."""
    fractions = [pct / 100 for pct in percentiles]
    quantiles_df = (
        coalesce_for_sketching(_load_readings(spark, data_dir))
        .groupBy(*MEASURE_KEYS)
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx("value", fractions, 10_000).alias("estimates"),
        )
    )
    estimates = quantiles_df.select(
        *MEASURE_KEYS,
        "readings",
        F.posexplode("estimates").alias("position", "estimate"),
    )
    percentile_col = F.lit(list(percentiles))[F.col("position")]
    return estimates.select(
        *MEASURE_KEYS, percentile_col.alias("percentile"), "readings", "estimate"
    )


def clipped_vital_ranges(
    spark: SparkSession, data_dir: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute a plausible range per measure by sigma clipping the readings until no outliers remain."""
    return sigma_clip(
        _load_readings(spark, data_dir), MEASURE_KEYS, num_stddevs
    ).withColumnRenamed("passes", "rounds")


def latest_vitals_wide(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    codes: Sequence[str] = MAIN_VITALS,
) -> DataFrame:
    """Write one row per patient in the patients feed, pivoting the latest reading of each code into its own column."""
    observations = read_entity(spark, data_dir, OBSERVATIONS, codes)
    readings = with_computed_once(
        observations, time=to_time("observed_at"), reading=to_reading("value")
    )
    valid_df = readings.dropna(subset=["patient", "time", "reading"])
    sort_key = F.struct("time", "landed_at", "reading")
    latest_df = valid_df.groupBy("patient").agg(
        *(
            F.max(F.when(F.col("code") == code, sort_key))["reading"].alias(code)
            for code in codes
        ),
        F.max("time").alias("last_observed_at"),
    )
    wide_df = distinct_patient_keys(read_entity(spark, data_dir, PATIENTS)).join(
        latest_df, "patient", "left"
    )
    return (
        Lake.open(spark, lake_root)
        .gold("latest_vitals")
        .replace(wide_df.withColumnRenamed("patient", "patient_id"))
    )


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load observations with a non-null code, units and reading, replacing the raw `value` with the parsed reading."""
    parsed_df = with_computed_once(
        read_entity(spark, data_dir, OBSERVATIONS), reading=to_reading("value")
    )
    return parsed_df.select(
        "id", "patient", *MEASURE_KEYS, F.col("reading").alias("value")
    ).dropna(subset=[*MEASURE_KEYS, "value"])
