"""Interval merging and point-in-interval lookups per key, without a many-to-many range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.columns import union_by_name
from chartlake.operators.joins import lookup_join
from chartlake.operators.ordered import OrderedGroups, before
from chartlake.sources.scratch import materialize


def with_run_start(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `run_start`, the start of each row's run of overlapping or adjacent intervals (gaps and islands).

    Intervals span `start` to `stop`, and `start` must be unique per key.
    """
    is_run_start = F.col("reach").isNull() | (F.col("start") > F.col("reach"))
    runs_df = (
        OrderedGroups.of(intervals_df, keys, ["start"])
        .annotate(reach=before(F.max, "stop"))
        .annotate(run_start=before(F.max, F.when(is_run_start, F.col("start"))))
        .rows
    )
    return runs_df.withColumn(
        "run_start", F.when(is_run_start, F.col("start")).otherwise(F.col("run_start"))
    ).drop("reach")


def count_by_coverage(
    events_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Count events as `rows`, grouped by `by` and by whether an interval with the same key contains their `time`.

    Intervals span `start` to `stop`, inclusive; those with null or reversed bounds are treated as empty.
    `covered` is null for events whose key has no intervals, and only those rows retain their key values.

    A key's intervals almost always overlap, so a single join to their outer bounds resolves most
    events. Only events within the bounds of a key with gaps fall back to a sorted timeline scan.
    """
    start, stop = (
        F.when(F.col("start") <= F.col("stop"), F.col(bound))
        for bound in ("start", "stop")
    )
    bounds_df = intervals_df.groupBy(*keys).agg(
        F.min(start).alias("first_start"),
        F.max(stop).alias("last_stop"),
        F.coalesce(F.max(start) > F.min(stop), F.lit(False)).alias("has_gaps"),
    )
    in_bounds = F.coalesce(
        F.col("time").between(F.col("first_start"), F.col("last_stop")), F.lit(False)
    )
    is_unresolved = F.coalesce(in_bounds & F.col("has_gaps"), F.lit(False))
    covered = F.when(F.col("has_gaps").isNotNull() & ~is_unresolved, in_bounds)
    counts_df = materialize(
        lookup_join(events_df, bounds_df, keys)
        .groupBy(
            *by,
            covered.alias("covered"),
            *(F.when(covered.isNull(), F.col(key)).alias(key) for key in keys),
            F.when(is_unresolved, F.col("time")).alias("time"),
        )
        .agg(F.count("*").alias("rows"))
    )
    resolved_df = counts_df.where(F.col("time").isNull())
    unresolved_df = counts_df.where(F.col("time").isNotNull())
    if not unresolved_df.isEmpty():
        resolved_df = union_by_name(
            [resolved_df, _flag_covered_events(unresolved_df, intervals_df, keys, by)]
        )
    return resolved_df.drop("time")


def _flag_covered_events(
    events_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Flag an event as `covered` if the maximum `stop` of the intervals started by its `time` is at or after that time."""
    matched_intervals_df = lookup_join(
        intervals_df.dropna(subset="start"),
        events_df.select(*keys).distinct(),
        keys,
        "left_semi",
    )
    starts_df = matched_intervals_df.groupBy(*keys, F.col("start").alias("time")).agg(
        F.max("stop").alias("stop")
    )
    # Interval starts have a null `rows`, so they sort before events with the same timestamp.
    timeline = OrderedGroups.of(
        union_by_name([starts_df, events_df]), keys, ["time", "rows", *by]
    )
    annotated_df = timeline.annotate(reach=before(F.max, "stop")).rows.dropna(
        subset="rows"
    )
    return annotated_df.select(
        *by, (F.col("reach") >= F.col("time")).alias("covered"), "rows"
    )
