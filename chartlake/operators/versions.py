"""Merge strategies for rows that multiple loads have written for the same key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest(keys: Sequence[str], by: str) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner that deduplicates on `keys`, keeping the row with the greatest `by` value."""

    def combine(df: DataFrame) -> DataFrame:
        latest_record = F.max(F.struct(by, *df.drop(by, *keys).columns)).alias("winner")
        return (
            df.groupBy(*keys)
            .agg(latest_record)
            .select(*keys, "winner.*")
            .select(df.columns)
        )

    return combine


def make_signed_combiner(sign_col: str) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner that sums `sign_col` over otherwise identical rows and drops those that net to zero."""

    def combine(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(df.drop(sign_col).columns).agg(
            F.sum(sign_col).alias(sign_col)
        )
        return totals_df.where(F.col(sign_col) != 0).select(df.columns)

    return combine
