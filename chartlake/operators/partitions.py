"""Partitioning helpers for workloads where Spark's size-based partition count is a poor fit."""

from pyspark.sql import DataFrame

MAX_SKETCHING_TASKS = 8192


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores by a unique key, ahead of expensive parsing.

    Text compresses so well that a single file split can take minutes to parse. A scan with at least
    one partition per core is returned unchanged, so large tables are never shuffled here.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )


def repartition_for_explode(df: DataFrame, key: str) -> DataFrame:
    """Repartition to a fixed count before an explode, so AQE does not coalesce the still-small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the partition count without a shuffle, so each task reads several splits of a very large table.

    Every task sends its sketches to a single merge task. With one task per split, the cost of that
    merge would grow with the table.
    """
    return df.coalesce(MAX_SKETCHING_TASKS)
