"""Test sampling and fault injection. The corrupted values are synthesized by the code under test."""

from collections import Counter
from math import sqrt

import pytest
from pyspark.sql import functions as F

from chartlake.entities import DATA_COLUMNS
from chartlake.operators.faults import (
    FUTURE_DATE,
    STANDARD_FAULTS,
    NullBursts,
    TypeDrift,
    inject_faults,
)
from chartlake.operators.rules import violates_any_rule, standard_rules
from chartlake.operators.sampling import sample_exactly, sample_share
from chartlake.plans.bronze import rehearsal
from chartlake.sources.feeds import read_feed
from tests.support import read_table, collect_sorted_rows


def assert_count_near(count, expected):
    assert abs(count - expected) <= 6 * sqrt(expected) + 2


def reorder_rows(df):
    return df.repartition(5).sortWithinPartitions(F.desc(df.columns[-1]))


def test_fixed_batch_is_sampled_from_input_and_landed_in_bronze(spark, generated, lake):
    sample_df = rehearsal.sample_fixed_batch(spark, generated, lake.root.path, epoch=17)
    source_counts = Counter(
        tuple(row[name] for name in sample_df.columns)
        for row in read_table(generated, "observations")
    )
    assert (
        sample_df.count() == 500
        and not Counter(collect_sorted_rows(sample_df)) - source_counts
    )
    assert lake.bronze_batches().batches() == ["CLEAN_BATCH_17_observations.csv"]
    assert lake.bronze_batches().read().count() == 500


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(90_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("n")
    )
    sample = collect_sorted_rows(sample_exactly(df, 600, seed=1))
    assert len(sample) == 600 and 150 < sample.count((-1,)) < 250
    assert sample == collect_sorted_rows(sample_exactly(reorder_rows(df), 600, seed=1))
    assert sample != collect_sorted_rows(sample_exactly(df, 600, seed=2))


def test_sample_size_can_equal_but_not_exceed_row_count(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), (None, None), (None, None)], "x string, y string"
    )
    assert collect_sorted_rows(sample_exactly(df, 4, seed=1)) == collect_sorted_rows(df)
    with pytest.raises(ValueError, match="5 rows from 4"):
        sample_exactly(df, 5, seed=1)


def test_fractional_sample_is_uniform_and_deterministic(spark, generated):
    source_df = read_feed(spark, generated, "encounters")
    sample_df = rehearsal.sample_fraction(spark, generated, seed=3)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        sample_share(reorder_rows(source_df), 0.05, seed=3)
    )
    assert not Counter(collect_sorted_rows(sample_df)) - Counter(
        collect_sorted_rows(source_df)
    )
    sample_counts = dict(sample_df.groupBy("facility").count().collect())
    for facility, count in source_df.groupBy("facility").count().collect():
        assert_count_near(sample_counts.get(facility, 0), 0.05 * count)


@pytest.mark.parametrize(
    "entity, rates",
    [
        ("observations", {"sentinel": 0.02}),
        ("patients", {"missing_key": 0.01, "future_date": 0.01}),
        ("encounters", {}),
    ],
)
def test_injected_faults_match_rates_preserve_other_rows_and_violate_rules(
    spark, generated, entity, rates
):
    source_df = read_feed(spark, generated, entity)
    corrupted_df = getattr(rehearsal, f"inject_faults_{entity}")(spark, generated)
    rows = corrupted_df.collect()
    assert (
        corrupted_df.columns == [*DATA_COLUMNS[entity], "source_file", "faults"]
        and len(rows) == source_df.count()
    )
    for fault, rate in rates.items():
        assert_count_near(sum(fault in row.faults for row in rows), rate * len(rows))
    min_null_rate, max_null_rate = (
        (0.004, 0.04) if entity == "observations" else (0.002, 0.06)
    )
    assert (
        min_null_rate
        < sum("null" in row.faults for row in rows) / len(rows)
        < max_null_rate
    )
    assert not Counter(tuple(row)[:-1] for row in rows if not row.faults) - Counter(
        collect_sorted_rows(source_df.drop("landed_at"))
    )
    rules = standard_rules(entity, as_of=F.current_date())
    assert (
        corrupted_df.where((F.size("faults") > 0) & ~violates_any_rule(rules)).count()
        == 0
    )


def test_rules_detect_all_injected_faults_and_routing_detects_only_missing_values(
    spark, generated
):
    report = {
        (row.entity, row.fault): row
        for row in rehearsal.fault_detection_report(spark, generated).collect()
    }
    fault_counts_df = (
        rehearsal.inject_faults_observations(spark, generated)
        .select(F.explode("faults"))
        .groupBy("col")
        .count()
    )
    assert all(
        report["observations", fault].planted_rows == count
        for fault, count in fault_counts_df.collect()
    )
    for (_, fault), row in report.items():
        assert row.stopped_by_rules == row.planted_rows
        assert (row.stopped_by_routing == row.planted_rows) == (
            fault in ("null", "missing_key")
        )


def test_seeded_fault_injection_is_independent_of_partitioning(spark, odd):
    source_df = read_feed(spark, odd, "observations")
    faults = (
        NullBursts(0.5, 0.2),
        *STANDARD_FAULTS["observations"][1:2],
        TypeDrift(batch_chance=0.9),
    )

    def corrupt(df, seed):
        return collect_sorted_rows(
            inject_faults(df, DATA_COLUMNS["observations"], "source_file", faults, seed)
        )

    assert (
        corrupt(source_df, 1)
        == corrupt(reorder_rows(source_df), 1)
        != corrupt(source_df, 2)
    )


def test_type_drift_corrupts_one_row_per_affected_batch_and_adds_no_data_column(spark):
    df = spark.range(40_000).select(
        "id", (F.col("id") % 4_000).alias("batch"), F.lit(1.5).alias("VALUE")
    )
    corrupted_df = inject_faults(
        df, ["id", "VALUE"], "batch", [TypeDrift(), FUTURE_DATE], seed=1
    )
    faulty_rows = corrupted_df.where(F.size("faults") > 0).collect()
    assert corrupted_df.columns == [*df.columns, "faults"]
    assert {(row.VALUE, *row.faults) for row in faulty_rows} == {
        ("MISSING_DATA", "type_drift")
    }
    assert (
        len({row.batch for row in faulty_rows})
        == len(faulty_rows)
        == pytest.approx(120, abs=45)
    )
