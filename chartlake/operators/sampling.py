"""Deterministic seeded sampling, independent of input order and partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.cells import column
from chartlake.functions.draws import deterministic_uniform, fingerprint
from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import materialize


def sample_share(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability `fraction`, without a shuffle. Duplicate rows are kept or dropped together."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return df.where(deterministic_uniform(fingerprint(df.columns, seed)) < fraction)


def sample_exactly(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement; raise ValueError if `df` has fewer.

    Each row gets an exponentially distributed arrival time, and the earliest rows are selected.
    Duplicate rows share a hash but must be sampled independently, so they are counted and their
    arrival times generated in order: the next of `n` remaining duplicates arrives `Exp(1) / n` later.
    At most `size` arrival times are generated per distinct row, and only fingerprints are shuffled.
    """
    hashed_df = df.withColumn("_row", fingerprint(df.columns, seed))

    def interarrival_time(copy_index: Column) -> Column:
        return -F.log(deterministic_uniform(F.col("_row"), copy_index.cast("long"))) / (
            F.col("count") - copy_index
        )

    candidates_df = (
        hashed_df.groupBy("_row")
        .count()
        .orderBy(interarrival_time(F.lit(0)), "_row")
        .limit(size)
    )
    exploded_df = candidates_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.least("count", F.lit(size)) - 1))
    )
    arrivals_df = exploded_df.withColumn(
        "wait",
        F.sum(interarrival_time(F.col("copy"))).over(
            Window.partitionBy("_row").orderBy("copy")
        ),
    )
    selected_df = (
        arrivals_df.orderBy("wait", "_row", "copy")
        .limit(size)
        .groupBy("_row")
        .agg(F.count("*").alias("_times"))
    )

    row_struct = F.min(F.struct(*map(column, df.columns))).alias("content")
    matched_df = (
        lookup_join(hashed_df, materialize(selected_df), "_row", "inner")
        .groupBy("_row", "_times")
        .agg(row_struct)
    )
    sample_df = materialize(
        matched_df.select(
            F.inline(F.array_repeat("content", F.col("_times").cast("int")))
        )
    )
    if (available := sample_df.count()) < size:
        raise ValueError(f"cannot draw {size} rows from {available}")
    return sample_df
