"""Route complete rows to Silver and incomplete rows to Quarantine."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from chartlake.functions.cells import column

SILVER = "silver"
QUARANTINE = "quarantine"


def has_null(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return whether any of `columns` (default: all) is null or NaN. Apply `nullify_missing` to raw text first."""
    checks = []
    for name in df.columns if columns is None else columns:
        checks.append(column(name).isNull())
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
            checks.append(F.isnan(column(name)))
    return reduce(or_, checks, F.lit(False))


def destination(is_invalid: Column) -> Column:
    """Return `quarantine` for invalid rows and `silver` otherwise."""
    return F.when(is_invalid, QUARANTINE).otherwise(SILVER)


def clean_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the complete rows. Sentinels, non-numeric values and future dates all count as complete."""
    return df.where(~has_null(df, columns))


def quarantine_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the rows that `clean_rows` filters out, unchanged."""
    return df.where(has_null(df, columns))


def routing_aggregates(invalid_flag_col: str) -> list[Column]:
    """Return aggregates that count total, clean and quarantined rows. Rows with a null flag are not counted."""
    return [
        F.count(invalid_flag_col).alias("total_rows"),
        F.count_if(~F.col(invalid_flag_col)).alias("clean_rows"),
        F.count_if(invalid_flag_col).alias("quarantined_rows"),
    ]


def routing_counts(
    df: DataFrame, is_invalid: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `routing_aggregates` per group."""
    return (
        df.withColumn("_bad", is_invalid)
        .groupBy(*group_cols)
        .agg(*routing_aggregates("_bad"))
    )
