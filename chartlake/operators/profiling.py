"""Column profiling for any table. Only nulls count as missing, so apply `nullify_missing` to raw text first."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.cells import column
from chartlake.operators.partitions import coalesce_for_sketching

# 2^14 registers give a standard error of 0.8% in 8 to 16 KB.
SKETCH_BITS = 14

# Frequent-items sketches are large, so they are partially merged by this many tasks before the final merge.
_NUM_MERGE_TASKS = 64


def exact_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row count, null count, exact distinct count, min and max as strings, and max length."""
    string_values = F.array(*(column(name).cast("string") for name in columns))
    counts_df = (
        df.select(F.posexplode(string_values).alias("position", "cell"))
        .groupBy("position", "cell")
        .count()
    )
    # Add a zero-count row per column so that an empty table still reports every column.
    positions_df = df.sparkSession.range(len(columns), numPartitions=1)
    placeholders_df = positions_df.select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )
    profile_df = (
        counts_df.union(placeholders_df)
        .groupBy("position")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(F.when(F.col("cell").isNull(), F.col("count"))).alias(
                "missing_cells"
            ),
            F.count("cell").alias("distinct_values"),
            F.min("cell").alias("min_value"),
            F.max("cell").alias("max_value"),
            F.max(F.length("cell")).alias("max_length"),
        )
    )
    return profile_df.select(
        F.lit(list(columns))[F.col("position")].alias("column_name"),
        *profile_df.columns[1:]
    )


def approx_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and approximate distinct count, in one pass that shuffles only sketches."""

    def profile_column(name: str) -> Column:
        sketch = F.hll_sketch_agg(column(name).cast("string"), SKETCH_BITS)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(column(name)).alias("filled_cells"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    return (
        coalesce_for_sketching(df)
        .agg(F.array(*map(profile_column, columns)).alias("profiles"))
        .select(F.inline("profiles"))
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the non-null keys that account for roughly `min_share` of the rows or more, with `rows_estimate`.

    Uses a fixed-size frequent-items sketch instead of a count per key. The error is at most
    3.5 / `max_items_tracked` of the rows, and the sketch is sized to keep it near a tenth of `min_share`.
    """
    top_k = int(1 / min_share) + 1
    max_items_tracked = 40 * top_k
    non_null_df = coalesce_for_sketching(df.where(column(key).isNotNull()))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", column(key), F.lit(max_items_tracked)
    )
    partial_df = non_null_df.groupBy(F.spark_partition_id() % _NUM_MERGE_TASKS).agg(
        partial_sketch.alias("state"), F.count("*").alias("rows")
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("state"), F.lit(max_items_tracked)
    )
    # Group by a constant: a global aggregate merges zero sketches in every empty task, which Spark cannot serialize.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        merged_sketch.alias("state"), F.sum("rows").alias("total")
    )
    top_k_df = merged_df.select(
        F.call_function("approx_top_k_estimate", F.col("state"), F.lit(top_k)).alias(
            "top"
        ),
        "total",
    )
    heavy_hitters_df = top_k_df.select("total", F.inline("top")).where(
        F.col("count") >= min_share * F.col("total")
    )
    return heavy_hitters_df.select(
        F.col("item").alias(key), F.col("count").alias("rows_estimate")
    )
