"""Exact percentiles for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task. Here values are counted
first and then ranked with a distributed running total.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.ordered import OrderedGroups, WindowAggregate, before, overall


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with its frequency in `copies`."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))


def rank_value_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **extra_aggs: WindowAggregate
) -> DataFrame:
    """Add `group_size` (non-null values in the group) and `below` (those less than the current value).

    `extra_aggs` are additional window aggregates to compute in the same pass.
    """
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col("copies"))
    groups = OrderedGroups.of(counts_df, keys, [value_col])
    ranked_df = groups.annotate(
        below=before(F.sum, non_null_count),
        group_size=overall(F.sum, non_null_count),
        **extra_aggs
    ).rows
    return ranked_df.fillna({"below": 0})


def percentile(value_col: str, fraction: float) -> Column:
    """Aggregate `rank_value_counts` output to the linearly interpolated value at position `fraction * (n - 1)`."""
    position = fraction * (F.col("group_size") - 1)
    lower = F.max(F.when(F.col("below") <= F.floor(position), F.col(value_col)))
    upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col(value_col)))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, with one percentile column per named fraction. Null values are ignored."""
    ranked_df = rank_value_counts(value_counts(df, keys, value_col), keys, value_col)
    return ranked_df.groupBy(*keys).agg(
        *(
            percentile(value_col, fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )
