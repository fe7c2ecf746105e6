"""Test physical plan properties that only matter at scale and would otherwise regress unnoticed."""

import re

import pytest

from chartlake.operators.name_matching import find_similar_names
from chartlake.operators.partitions import spread
from chartlake.operators.summary import build_patient_360
from chartlake.plans.bronze.rehearsal import sample_fraction
from chartlake.plans.clinical.utilization import daily_inpatient_census, encounter_skew
from chartlake.plans.gold.risk import bmi_risk_by_age_band, risk_segmentation
from chartlake.plans.quality.checks import flag_violations
from chartlake.sources.feeds import read_entities
from tests.support import get_final_plan, settings


def get_scanned_tables(plan: str) -> set[str]:
    return set(re.findall(r"/(\w+)\.parquet", plan))


@pytest.fixture(autouse=True)
def whole_paths(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.mark.parametrize(
    "job, tables",
    [
        (risk_segmentation, {"patients", "observations"}),
        (encounter_skew, {"patients", "encounters"}),
    ],
)
def test_gold_report_scans_only_required_tables(spark, odd, job, tables):
    assert get_scanned_tables(get_final_plan(job(spark, odd))) == tables


def test_filters_and_projections_are_pushed_down(spark, odd):
    plan = get_final_plan(bmi_risk_by_age_band(spark, odd))
    assert "EqualTo(code,bmi)" in plan
    assert "ReadSchema: struct<patient:string,code:string,value:string>" in plan
    assert "EqualTo(code,inpatient)" in get_final_plan(
        daily_inpatient_census(spark, odd)
    )


@pytest.mark.parametrize("job", [flag_violations, sample_fraction])
def test_row_level_job_does_not_shuffle(spark, odd, job):
    assert "Exchange" not in get_final_plan(job(spark, odd))


def test_gold_uses_three_shuffles_when_broadcast_is_disabled(spark, odd):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_final_plan(build_patient_360(**read_entities(spark, odd))).count(
                "Exchange hashpartitioning"
            )
            == 3
        )


def test_name_signatures_are_never_broadcast(spark):
    names_df = spark.range(50).selectExpr(
        "1 AS block", "'x' AS first", "repeat('a', id) AS last"
    )
    plan = get_final_plan(find_similar_names(names_df, "block"))
    assert (
        "SortMergeJoin [signature" in plan
        and "BroadcastHashJoin [signature" not in plan
    )


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        spread(spark.range(100, numPartitions=1), "id").rdd.getNumPartitions()
        == parallelism
    )
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert spread(partitioned_df, "id") is partitioned_df
