"""Reports on a Gold summary. Rows are not deduplicated, so a repeated patient id is counted each time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.tiers import risk_tier


def with_tier(gold_df: DataFrame) -> DataFrame:
    """Add the risk tier as `health_category`."""
    return gold_df.withColumn("health_category", risk_tier("avg_vital_value"))


def count_by_tier(gold_df: DataFrame) -> DataFrame:
    """Count rows with a non-null patient id per tier, ordered by tier. Empty tiers are omitted."""
    counts_df = (
        with_tier(gold_df)
        .groupBy("health_category")
        .agg(F.count("patient_id").alias("total_patients"))
    )
    return counts_df.orderBy("health_category")


def summarize_demographics(gold_df: DataFrame) -> DataFrame:
    """Aggregate patient counts and hospital utilization by tier and gender."""
    grouped = with_tier(gold_df).groupBy("health_category", "gender")
    return grouped.agg(
        F.count("*").alias("total_patients"),
        F.sum("total_encounters").alias("total_encounters"),
        F.sum("total_observations").alias("total_observations"),
        (F.sum("total_encounters") / F.count("*")).alias("encounters_per_patient"),
    )


def encounter_distribution_stats(gold_df: DataFrame) -> DataFrame:
    """Return one row with the mean, exact percentiles, maximum and skewness of `total_encounters`.

    `percentile` keeps one counter per distinct value, which is safe here: counts that sum to n
    encounters have at most sqrt(2n) distinct values.
    """
    encounter_count = F.col("total_encounters")
    percentiles = F.percentile(encounter_count, [0.5, 0.9, 0.99])
    return gold_df.agg(
        F.count("*").alias("gold_rows"),
        F.avg(encounter_count).alias("mean_encounters"),
        percentiles[0].alias("median_encounters"),
        percentiles[1].alias("p90_encounters"),
        percentiles[2].alias("p99_encounters"),
        F.max(encounter_count).alias("max_encounters"),
        F.when(
            F.max(encounter_count) > F.min(encounter_count), F.skewness(encounter_count)
        ).alias("skewness"),
    )


def count_by_encounter_bucket(gold_df: DataFrame) -> DataFrame:
    """Count rows in power-of-two buckets of `total_encounters`, with cumulative shares from the highest bucket down."""
    bucket_low = F.expr(
        "if(total_encounters = 0, 0L, shiftleft(1L, length(bin(total_encounters)) - 1))"
    )
    buckets_df = gold_df.groupBy(bucket_low.alias("bucket_low")).agg(
        F.count("*").alias("total_patients"),
        F.sum("total_encounters").alias("total_encounters"),
    )
    # There are at most 64 buckets, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy(F.desc("bucket_low"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share_sources = {
        "patient_share_from": "total_patients",
        "encounter_share_from": "total_encounters",
    }
    return buckets_df.select(
        "bucket_low",
        F.greatest(2 * F.col("bucket_low") - 1, F.lit(0)).alias("bucket_high"),
        *share_sources.values(),
        *(
            F.try_divide(
                F.sum(total_col).over(cumulative_window),
                F.sum(total_col).over(total_window),
            ).alias(share_col)
            for share_col, total_col in share_sources.items()
        ),
    )
