from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from chartlake.functions import cells, names
from chartlake.functions.tiers import risk_tier, round_metric, tier_or_no_data
from chartlake.functions.times import (
    age_in_years,
    month_label,
    quarter_label,
    seconds_between,
    build_batch_filters,
)


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, cell {data_type}")
    return [
        row.result
        for row in df.select("n", function("cell").alias("result"))
        .orderBy("n")
        .collect()
    ]


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            cells.is_missing,
            {
                None: True,
                "": True,
                "NA": True,
                "#N/A N/A": True,
                "Nan": False,
                "Null": False,
                " NA": False,
            },
        ),
        (
            cells.to_number,
            {"7": 7, "+.5": 0.5, "5.": 5, "2.410e+01": 24.1, " 3 ": 3, "-999": -999},
        ),
        (
            cells.to_number,
            dict.fromkeys(
                [
                    "24,1",
                    "<5",
                    "1d",
                    "Infinity",
                    "NaN",
                    "1e999",
                    ".",
                    "\t3",
                    "3\n",
                    "٣",
                    "0x10",
                    None,
                ]
            ),
        ),
        (
            cells.to_reading,
            {"-999": None, "-999.0": None, "-999.00": -999, "-9990": -9990},
        ),
        (
            cells.to_integer,
            {
                "007": 7,
                " -4 ": -4,
                "9223372036854775807": 2**63 - 1,
                "9223372036854775808": None,
                "1.0": None,
            },
        ),
        (
            cells.to_boolean,
            {"TRUE": True, "fAlse": False, " true": None, "yes": None, "1": None},
        ),
        (
            cells.to_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "1899-12-31": None,
                "2024-2-9": None,
            },
        ),
        (
            cells.to_time,
            {
                "2023-03-12T02:30:00Z": datetime(2023, 3, 12, 2, 30),
                **dict.fromkeys(
                    [
                        "2023-02-30T00:00:00Z",
                        "2023-03-07",
                        "2023-03-07T24:00:00Z",
                        "2100-01-01T00:00:00Z",
                    ]
                ),
            },
        ),
        (names.base_name, {"a/b/c.csv": "c.csv", "c.csv": "c.csv", "a/": ""}),
        (
            names.entity_of,
            {
                "patients/x.csv": "other",
                "encounters_of_patients.csv": "patients",
                "1_Patients.csv": "other",
            },
        ),
        (
            lambda col: names.build_tagged_name(names.QUARANTINE_TAG, col),
            {"bronze/1_patients.csv": "DIRTY_1_patients.csv"},
        ),
    ],
)
def test_strings_are_parsed_strictly(spark, function, expected):
    assert evaluate(spark, function, list(expected)) == list(expected.values())


def test_batch_names():
    assert names.batch_name("patients", 17) == "17_patients.csv"
    assert (
        names.batch_name("patients", 17, names.SAMPLE_TAG)
        == "CLEAN_BATCH_17_patients.csv"
    )


def test_tier_bounds_are_inclusive_and_gaps_default_to_lowest_tier(spark):
    means = [25.0, 24.99, 20.0, 19.99, 15.0, 14.99, 10.0, 9.99, 24.995, None]
    assert [label[0] for label in evaluate(spark, risk_tier, means, "double")] == list(
        "1223344555"
    )
    assert evaluate(spark, tier_or_no_data, [None], "double") == ["No data"]


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    means = [1.005, 1.255, 10.075, -1.005, 10.074999999999]
    assert evaluate(spark, round_metric, means, "double") == [
        1.01,
        1.26,
        10.08,
        -1.01,
        10.08,
    ]


def test_time_functions_ignore_daylight_saving(spark):
    timestamps = [datetime(2023, 3, 12, 3), datetime(2023, 12, 31, 23, 59)]
    start = F.lit("2023-03-12 01:00:00").cast("timestamp_ntz")
    assert evaluate(
        spark, lambda col: seconds_between(start, col), timestamps[:1], "timestamp_ntz"
    ) == [7200]
    assert evaluate(spark, month_label, timestamps, "timestamp_ntz") == [
        "2023-03",
        "2023-12",
    ]
    assert evaluate(spark, quarter_label, timestamps, "timestamp_ntz") == [
        "2023-Q1",
        "2023-Q4",
    ]


def test_age_counts_completed_years(spark):
    birthdates = [date(2007, 3, 1), date(2007, 3, 2), date(2004, 2, 29)]
    assert evaluate(
        spark, lambda col: age_in_years(col, date(2025, 3, 1)), birthdates, "date"
    ) == [18, 17, 21]


def test_each_timestamp_matches_exactly_one_batch_filter(spark):
    def build_batch_flags(col):
        return F.array(
            *build_batch_filters(col, [date(2024, 2, 1), date(2024, 1, 1)]).values()
        )

    timestamps = [
        datetime(2023, 12, 31, 23, 59),
        datetime(2024, 1, 1),
        datetime(2024, 2, 1),
    ]
    assert evaluate(spark, build_batch_flags, timestamps, "timestamp_ntz") == [
        [True, False, False],
        [False, True, False],
        [False, False, True],
    ]
