"""Test the operators that handle data skew by spreading a hot key across tasks."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup_join
from chartlake.operators.ordered import OrderedGroups, after, before, overall
from chartlake.operators.percentiles import exact_percentiles
from tests.support import (
    assert_same_rows,
    get_final_plan,
    collect_sorted_rows,
    settings,
)

# Default settings, scaled down from gigabyte workloads to kilobytes of test data.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"),
        F.sha1(F.col("id").cast("string")).alias("text"),
    )
    lookup_df = (
        spark.range(0, 3_000).groupBy((F.col("id") % 1_000).alias("key")).count()
    )

    def summarize(joined_df):
        return joined_df.groupBy("key").agg(
            F.count("*"), F.max(F.struct(*joined_df.columns))
        )

    with settings(spark, SMALL_CLUSTER_CONF):
        result_df = summarize(lookup_join(skewed_df, lookup_df, "key", how))
        assert "skew=true" in get_final_plan(result_df)
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            summarize(skewed_df.join(lookup_df, "key", how))
        )


def test_sliced_windows_match_native_windows_and_split_hot_key(spark):
    df = spark.range(3_000).select(
        F.when(F.col("id") % 2 == 0, "hot")
        .when(F.col("id") % 7 > 0, (F.col("id") % 40).cast("string"))
        .alias("key"),
        F.col("id").alias("step"),
        F.when(F.col("id") % 900 < 300, F.hash("id") % 100).alias("value"),
    )
    window = Window.partitionBy("key")
    frames = {
        before: window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1),
        overall: window,
    }
    frames[after] = window.orderBy("step").rowsBetween(1, Window.unboundedFollowing)
    cases = {
        f"{frame_fn.__name__}_{agg_fn.__name__}": (frame_fn, agg_fn)
        for frame_fn in frames
        for agg_fn in (F.sum, F.min, F.max)
    }

    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        groups = OrderedGroups.of(df, ["key"], ["step"])
        annotated = groups.annotate(
            **{
                name: frame_fn(agg_fn, "value")
                for name, (frame_fn, agg_fn) in cases.items()
            }
        )
    expected_df = df.withColumns(
        {
            name: agg_fn("value").over(frames[frame_fn])
            for name, (frame_fn, agg_fn) in cases.items()
        }
    )
    assert collect_sorted_rows(annotated.rows) == collect_sorted_rows(expected_df)
    assert (
        groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0]
        < 3_000 / 8
    )


def test_percentiles_match_numpy(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 9 + ["b", None]),
            rng.choice([rng.gauss(0, 1e6), 2.0, -0.0, None]),
        )
        for _ in range(2_000)
    ]
    rows += [("one", 5.0), ("two", 1.0), ("two", 2.0)]
    fractions = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    groups = defaultdict(list)
    for key, value in rows:
        groups[key] += [] if value is None else [value]
    expected = [
        (key, *map(float, np.quantile(values, list(fractions.values()))))
        for key, values in groups.items()
    ]

    df = spark.createDataFrame([*rows, ("empty", None)], "key string, value double")
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        actual = exact_percentiles(df, ["key"], "value", fractions).collect()
    assert_same_rows(actual, [*expected, ("empty", *[None] * 5)])
