from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.operators.columns import union_by_name, with_computed_once
from chartlake.operators.repair import fill_unknown, repair_by_schema, repair_value
from chartlake.operators.reports import count_by_tier
from chartlake.operators.routing import (
    clean_rows,
    has_null,
    quarantine_rows,
    routing_counts,
)
from chartlake.operators.rules import (
    violates_any_rule,
    standard_rules,
    filter_violations,
)
from chartlake.operators.schemas import enforce_schema
from chartlake.operators.summary import build_patient_360
from chartlake.plans.quality.checks import flag_violations
from tests.support import collect_sorted_rows, write_tables


def test_clean_and_quarantined_rows_partition_the_input(spark):
    df = spark.createDataFrame(
        [("a", 1.0), (None, 2.0), ("c", float("nan")), ("-999", 4.0)],
        "key string, size double",
    )
    assert collect_sorted_rows(clean_rows(df)) == [("-999", 4.0), ("a", 1.0)]
    assert collect_sorted_rows(quarantine_rows(df).select("key")) == [("c",), (None,)]
    assert clean_rows(df, ["key"]).count() == 3
    assert collect_sorted_rows(routing_counts(df, has_null(df))) == [(4, 2, 2)]


def test_only_exact_sentinels_and_nulls_become_zero(spark):
    df = spark.createDataFrame(
        [("-999",), ("-999.0",), (None,), ("-9990",), ("text",)], "value string"
    )
    assert [row.value for row in repair_value(df).collect()] == [
        "0",
        "0",
        "0",
        "-9990",
        "text",
    ]


def test_repair_by_schema_applies_exactly_one_strategy(spark):
    measurements_df = spark.createDataFrame(
        [(None, None)], "patient string, VALUE string"
    )
    assert collect_sorted_rows(repair_by_schema(measurements_df)) == [(None, "0")]
    demographics_df = spark.createDataFrame(
        [(None, None, None)], "patient string, city string, age int"
    )
    assert collect_sorted_rows(repair_by_schema(demographics_df)) == [
        ("Unknown", "Unknown", None)
    ]
    assert collect_sorted_rows(fill_unknown(demographics_df, ["city"])) == [
        (None, "Unknown", None)
    ]


def test_union_by_name_is_case_insensitive_and_keeps_duplicates(spark):
    dfs = [
        spark.sql("SELECT 1 AS a, 2 AS b"),
        spark.sql("SELECT 3 AS c, 1 AS A"),
        spark.sql("SELECT 1 AS a, 2 AS b"),
    ]
    assert collect_sorted_rows(union_by_name(dfs)) == [
        (1, 2, None),
        (1, 2, None),
        (1, None, 3),
    ]


def test_computed_column_is_not_inlined_into_filters(spark):
    df = with_computed_once(
        spark.range(3), digest=F.sha1(F.col("id").cast("string"))
    ).where(F.col("digest") > "5")
    assert df._jdf.queryExecution().optimizedPlan().toString().count("sha1(") == 1


def test_enforce_schema_orders_columns_adds_missing_ones_and_counts_cast_failures(
    spark,
):
    raw_df = spark.createDataFrame(
        [("x", "1.5", "2024-01-31"), ("y", "high", "NA")],
        "extra string, SIZE string, day string",
    )
    typed_df = enforce_schema(
        raw_df, StructType.fromDDL("day date, size decimal(3, 1), absent bigint")
    )
    assert typed_df.columns == ["day", "size", "absent", "bad_cells"]
    assert collect_sorted_rows(typed_df) == [
        (None, None, None, 1),
        (date(2024, 1, 31), 1.5, None, 0),
    ]


def test_gold_resolves_columns_case_insensitively_and_does_not_count_null_ids(spark):
    patients_df = spark.createDataFrame(
        [("p", "A", "B", "F"), (None, "C", "D", "M")],
        "Patient string, FIRST string, last string, gender string",
    )
    observations_df = spark.createDataFrame(
        [("p", "30"), ("p", "text"), (None, "99")], "PATIENT string, VALUE string"
    )
    gold_df = build_patient_360(
        patients_df, observations_df, spark.createDataFrame([(None,)], "PATIENT string")
    )
    assert collect_sorted_rows(gold_df) == [
        ("p", "A", "B", "F", 30.0, 2, 0),
        (None, "C", "D", "M", 0.0, 0, 0),
    ]
    assert list(map(tuple, count_by_tier(gold_df).collect())) == [
        ("1. Critical High (>25)", 1),
        ("5. Critical Low (<10)", 0),
    ]


def test_rule_evaluating_to_null_is_not_a_violation(spark):
    df = spark.createDataFrame([(None,), (5,)], "size int")
    rules = {"big": F.col("size") > 1, "odd": F.col("size") % 2 == 1}
    assert collect_sorted_rows(filter_violations(df, rules)) == [(5, ["big", "odd"])]
    assert df.where(~violates_any_rule(rules)).count() == 1


def test_future_date_rule_uses_as_of_date(spark):
    rule = standard_rules("patients", as_of=F.lit(date(2020, 1, 1)))["future_date"]
    df = spark.createDataFrame([("2020-01-01",), ("2020-01-02",)], "birthdate string")
    assert collect_sorted_rows(df.where(rule)) == [("2020-01-02",)]


def test_flag_violations_accepts_custom_rules(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, encounters=[{"id": "e", "patient": "p", "facility": "?"}]
    )
    flagged_df = flag_violations(
        spark, data_dir, {"encounters": {"no_site": F.col("facility") == "?"}}
    )
    assert [row.violations for row in flagged_df.collect()] == [
        ["missing_cell", "no_site"]
    ]
