"""Measurement imputation from per-measure reference statistics and per-patient offsets.

A reading is modelled as its measure's median plus a patient offset plus noise. The offset is the
patient's mean deviation, shrunk towards zero according to the ratio of within-patient to
between-patient variance in the training data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup_join
from chartlake.operators.percentiles import percentile, rank_value_counts, value_counts
from chartlake.sources.scratch import materialize

# Readings with an absolute robust z-score above this are treated as data entry errors, such as a missing decimal point.
MAX_DEVIATIONS = 6.0

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def with_imputed_estimates(targets: DataFrame, training: DataFrame) -> DataFrame:
    """Add an `estimate` clamped to the code's training range, dropping targets whose code has no training readings.

    Both tables have `patient`, `code` and `units`; training rows also have a non-null `reading`.
    """
    ref_stats = materialize(_compute_reference_stats(training))
    z_score = F.try_divide(
        F.col("reading") - F.col("norm.center"), F.col("norm.spread")
    )
    z_scores = _join_reference_stats(
        training.dropna(subset="patient"), ref_stats
    ).select("patient", "code", z_score.alias("z"))
    patient_stats = materialize(
        z_scores.where(F.abs("z") <= MAX_DEVIATIONS)
        .groupBy("patient", "code")
        .agg(
            F.count("*").alias("n"),
            F.avg("z").alias("mean"),
            F.var_pop("z").alias("variance"),
        )
    )

    n = F.col("n")
    within_var = F.coalesce(
        F.try_divide(F.sum(n * F.col("variance")), F.sum(n - 1)), F.lit(1.0)
    )
    between_var = F.greatest(
        F.avg(F.col("mean") ** 2) - within_var * F.avg(1 / n), F.lit(1e-6)
    )
    shrinkage = materialize(
        patient_stats.groupBy("code").agg(
            (within_var / between_var).alias("prior_weight")
        )
    )
    offsets = lookup_join(patient_stats, shrinkage, "code").select(
        "patient",
        "code",
        (F.col("mean") * n / (n + F.col("prior_weight"))).alias("offset"),
    )

    joined = lookup_join(
        _join_reference_stats(targets, ref_stats), offsets, ["patient", "code"]
    )
    estimate = F.round(
        F.col("norm.center") + F.col("norm.spread") * F.coalesce("offset", F.lit(0.0)),
        6,
    )
    return joined.select(
        *targets.columns, F.least(F.greatest(estimate, "low"), "high").alias("estimate")
    )


def _compute_reference_stats(training: DataFrame) -> DataFrame:
    """Compute the exact median, IQR-based standard deviation, count and range of readings per code and units."""
    group_cols = ["code", "units"]
    ranked = rank_value_counts(
        value_counts(training, group_cols, "reading"), group_cols, "reading"
    )
    robust_std = (
        percentile("reading", 0.75) - percentile("reading", 0.25)
    ) / NORMAL_IQR
    return ranked.groupBy(*group_cols).agg(
        F.struct(
            percentile("reading", 0.5).alias("center"), robust_std.alias("spread")
        ).alias("norm"),
        F.sum("copies").alias("readings"),
        F.min("reading").alias("low"),
        F.max("reading").alias("high"),
    )


def _join_reference_stats(df: DataFrame, ref_stats: DataFrame) -> DataFrame:
    """Join reference stats on code and units, falling back to the code's most common units if the row's are null or unseen."""
    code_stats = ref_stats.groupBy("code").agg(
        F.max(F.struct("readings", "norm"))["norm"].alias("usual"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    joined = lookup_join(
        lookup_join(df, code_stats, "code", "inner"),
        ref_stats.select("code", "units", "norm"),
        ["code", "units"],
    )
    return joined.withColumn("norm", F.coalesce("norm", "usual"))
