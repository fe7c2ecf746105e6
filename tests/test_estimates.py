"""Test sketch estimates against exact results, and sigma clipping against a pure-Python reference."""

import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chartlake.operators.clipping import sigma_clip
from chartlake.operators.profiling import find_heavy_hitters, approx_profile
from chartlake.plans.clinical.utilization import approx_active_patients
from chartlake.plans.clinical.vitals import approx_vital_quantiles, clipped_vital_ranges
from chartlake.plans.quality.profiles import (
    approx_distinct_profile,
    approx_heavy_patients,
)
from tests.support import assert_same_rows, query


@pytest.fixture(params=["generated", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_readings_by_measure(data_dir):
    sql = """SELECT code, units, list(reading ORDER BY reading) FROM observation_rows
             WHERE code || units || reading IS NOT NULL GROUP BY ALL"""
    return {(code, units): readings for code, units, readings in query(data_dir, sql)}


def assert_counts_close(estimated, exact):
    """Assert that keys and exact counts match, and that the estimate in the last column is within 5% or 2."""
    estimated, exact = sorted(map(tuple, estimated)), sorted(exact)
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[-1] == pytest.approx(exact_row[-1], rel=0.05, abs=2)


def test_distinct_profile(spark, data_dir):
    cells_sql = (
        "SELECT entity, unnest(names) AS name, unnest(cells) AS cell FROM entity_rows"
    )
    exact = query(
        data_dir,
        f"SELECT entity, name, count(cell), count(DISTINCT cell) FROM ({cells_sql}) GROUP BY ALL",
    )
    assert_counts_close(approx_distinct_profile(spark, data_dir).collect(), exact)


def test_distinct_profile_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(600_000).select(
        (F.col("id") % 400_000).alias("many"), F.lit(None).cast("string").alias("none")
    )
    assert_counts_close(
        approx_profile(df, df.columns).collect(),
        [("many", 600_000, 400_000), ("none", 0, 0)],
    )


def test_active_patients(spark, data_dir):
    periods_sql = "[strftime(started, '%Y-%m'), year(started) || '-Q' || quarter(started), year(started)::VARCHAR, 'all']"
    visits_sql = f"""SELECT unnest({periods_sql}) AS period, patient FROM encounter_rows
                 WHERE patient IS NOT NULL AND started IS NOT NULL"""
    exact = query(
        data_dir,
        f"SELECT period, count(*), count(DISTINCT patient) FROM ({visits_sql}) GROUP BY ALL",
    )
    assert_counts_close(approx_active_patients(spark, data_dir).collect(), exact)


def assert_heavy_hitters(estimates: dict, exact_counts: dict):
    total = sum(exact_counts.values())
    assert {
        key for key, count in exact_counts.items() if count >= 0.004 * total
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.002 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total + 1
        )


def test_heavy_patients(spark, data_dir):
    rows = approx_heavy_patients(spark, data_dir).collect()
    for entity in ("observations", "encounters"):
        counts = query(
            data_dir,
            f"SELECT patient, count(*) FROM entity_rows WHERE entity = '{entity}' AND patient IS NOT NULL GROUP BY ALL",
        )
        assert_heavy_hitters(
            {row.patient: row.rows_estimate for row in rows if row.entity == entity},
            dict(counts),
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(400_000).select(
        F.when(F.col("id") % 5 == 0, F.floor(F.sqrt("id") / 10))
        .otherwise(F.col("id") + 100)
        .alias("key")
    )
    estimates = dict(find_heavy_hitters(df, "key", 0.003).collect())
    assert estimates
    assert_heavy_hitters(estimates, Counter(df.toArrow()["key"].to_pylist()))


def test_quantiles(spark, data_dir):
    readings = query_readings_by_measure(data_dir)
    estimates = defaultdict(list)
    for row in approx_vital_quantiles(spark, data_dir).orderBy("percentile").collect():
        values = readings[row.code, row.units]
        fraction = row.percentile / 100
        assert row.readings == len(values)
        assert bisect_left(values, row.estimate) <= (fraction + 0.001) * len(values) + 1
        assert (
            bisect_right(values, row.estimate) >= (fraction - 0.001) * len(values) - 1
        )
        estimates[row.code, row.units].append(row.estimate)
    assert set(estimates) == set(readings)
    assert all(
        len(quantiles) == 5 and quantiles == sorted(quantiles)
        for quantiles in estimates.values()
    )


def reference_sigma_clip(values):
    retained, passes = values, 0
    while True:
        mean, stddev = statistics.fmean(retained), statistics.pstdev(retained)
        inliers = [
            value for value in retained if abs(value - mean) <= 3 * stddev + 1e-9
        ]
        if len(inliers) == len(retained):
            return (
                passes,
                len(retained),
                len(values) - len(retained),
                mean,
                stddev,
                min(retained),
                max(retained),
            )
        retained, passes = inliers, passes + 1


def test_clipped_ranges(spark, data_dir):
    expected = [
        (*measure, *reference_sigma_clip(values))
        for measure, values in query_readings_by_measure(data_dir).items()
    ]
    assert_same_rows(clipped_vital_ranges(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("max_values_per_task", [30, 10_000])
def test_sigma_clip_matches_reference_regardless_of_task_size_limit(
    spark, max_values_per_task
):
    rng = random.Random(2)
    groups = {
        "stays large": [rng.uniform(0, 1) for _ in range(200)] + [1e3, 1e12],
        "shrinks to fit": [float(i % 28) for i in range(300)]
        + [10.0**power for power in range(3, 12)],
        "constant": [0.1] * 50,
        "single": [4.0],
    }
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value double",
    )
    clipped_df = sigma_clip(df, ["key"], max_values_per_task=max_values_per_task)
    columns = (
        "key",
        "passes",
        "kept_rows",
        "dropped_rows",
        "mean_value",
        "stddev_value",
        "low_value",
        "high_value",
    )
    assert_same_rows(
        clipped_df.select(*columns).collect(),
        [(key, *reference_sigma_clip(values)) for key, values in groups.items()],
    )
