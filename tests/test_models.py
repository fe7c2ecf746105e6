"""Test model accuracy on held-out data and check for data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from chartlake.entities import ENTITIES
from chartlake.functions.cells import NULL_MARKERS
from chartlake.models.segments import with_segments
from chartlake.plans.predictive.operations import (
    detect_anomalous_uploads,
    forecast_utilization,
)
from chartlake.plans.predictive.patients import (
    SEGMENT_VITALS,
    cluster_patient_segments,
    impute_missing_values,
    predict_acute_visit,
)
from chartlake.sources.scratch import materialize_with_counts
from tests.support import (
    assert_same_rows,
    get_generated_data_dir,
    query,
    read_table,
    write_tables,
)

MODELS = [
    cluster_patient_segments,
    predict_acute_visit,
    impute_missing_values,
    forecast_utilization,
    detect_anomalous_uploads,
]


def altered(data_dir, output_dir, cutoff, transform):
    """Copy the tables to `output_dir`, applying `transform` to rows landed at or after `cutoff`."""
    tables = {
        entity: [
            transform(row) if row["landed_at"] >= cutoff else row
            for row in read_table(data_dir, entity)
        ]
        for entity in ENTITIES
    }
    return write_tables(output_dir, **tables)


def test_segments_have_low_inertia_and_use_exact_medians(spark, generated):
    result = cluster_patient_segments(spark, generated).toPandas()
    median_exprs = ", ".join(
        f"median(reading) FILTER (code = '{code}') AS {code}" for code in SEGMENT_VITALS
    )
    expected_sql = f"""SELECT patient, {median_exprs} FROM observation_rows JOIN listed USING (patient)
                   GROUP BY ALL HAVING bmi + resp_rate + pain_score IS NOT NULL"""
    assert_same_rows(
        result.drop(columns="segment").to_numpy().tolist(),
        query(generated, expected_sql),
    )

    vitals = result[list(SEGMENT_VITALS)]
    features = ((vitals - vitals.mean()) / vitals.std(ddof=0)).clip(-3, 3)
    centroids = features.groupby(result.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    total_sum_of_squares = ((features - features.mean()) ** 2).to_numpy().sum()
    assert (
        squared_distances[np.arange(len(result)), result.segment].sum()
        <= 0.5 * total_sum_of_squares
    )


def test_clustering_handles_fewer_distinct_patients_than_segments(spark):
    features_df = spark.createDataFrame(
        [(1.0, 7.0), (1.0, 7.0), (2.0, 7.0), (9.0, 7.0)], "a double, b double"
    )
    segments_df = with_segments(features_df, ["a", "b"], segments=5, seed=1)
    assert (
        segments_df.distinct().count()
        == segments_df.select("segment").distinct().count()
        == 3
    )


@pytest.mark.parametrize("job", [cluster_patient_segments, predict_acute_visit])
def test_model_runs_after_session_collects_observed_metrics(spark, generated, job):
    materialize_with_counts(spark.range(1).selectExpr("true AS counted"), "counted")
    assert job(spark, generated).collect()


def test_acute_risk_ranks_patients_without_data_leakage(spark, generated, tmp_path):
    result = predict_acute_visit(spark, generated).toPandas()
    acute_sql = """SELECT patient FROM encounter_rows
               WHERE code IN ('emergency', 'inpatient') AND started::DATE BETWEEN '2024-07-01' AND '2024-12-31' """
    labels_sql = f"""SELECT DISTINCT patient, coalesce(patient IN ({acute_sql}), false) FROM patient_rows
                 WHERE landed_at < '2024-07-01' AND patient IS NOT NULL"""
    assert_same_rows(
        result[["patient", "actual"]].to_numpy().tolist(), query(generated, labels_sql)
    )

    positives = result.actual.sum()
    negatives = (~result.actual).sum()
    auc = (
        result.probability.rank()[result.actual].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.7
    assert 0.5 <= result.probability.mean() / result.actual.mean() <= 2

    perturbed_dir = altered(
        generated,
        tmp_path,
        datetime(2024, 7, 1),
        lambda row: {
            **row,
            "code": "emergency",
            "value": "1",
            "birthdate": "1930-01-01",
        },
    )
    rerun_rows = (
        predict_acute_visit(spark, perturbed_dir)
        .select("patient", "probability")
        .collect()
    )
    assert dict(rerun_rows) == pytest.approx(
        dict(zip(result.patient, result.probability)), abs=2e-6
    )


def test_imputation_beats_median_baseline_without_data_leakage(
    spark, generated, tmp_path
):
    result = impute_missing_values(spark, generated).toPandas()
    stats_sql = """SELECT code, median(reading), min(reading), max(reading) FROM observation_rows
               WHERE landed_at < '2024-11-01' GROUP BY ALL"""
    eval_pdf = result.merge(
        pd.DataFrame(
            query(generated, stats_sql), columns=["code", "middle", "low", "high"]
        )
    )
    assert eval_pdf.estimate.between(eval_pdf.low, eval_pdf.high).all()
    assert (eval_pdf.actual - eval_pdf.estimate).abs().mean() <= 0.8 * (
        eval_pdf.actual - eval_pdf.middle
    ).abs().mean()

    def perturb_reading(row):
        return {**row, "value": "77"} if (row.get("value") or "").isdigit() else row

    rerun_df = impute_missing_values(
        spark, altered(generated, tmp_path, datetime(2024, 11, 1), perturb_reading)
    )
    assert sorted(rerun_df.toPandas().estimate) == pytest.approx(
        sorted(result.estimate), abs=2e-6
    )


def test_imputation_covers_exactly_the_missing_sentinel_and_held_out_rows(spark, odd):
    trained_codes_sql = "SELECT code FROM observation_rows WHERE reading IS NOT NULL AND landed_at < '2024-11-01'"
    target_filter = "value IS NULL OR sentinel OR (reading IS NOT NULL AND landed_at >= '2024-11-01')"
    result = impute_missing_values(spark, odd)
    assert_same_rows(
        result.drop("estimate").collect(),
        query(
            odd,
            f"SELECT id, patient, code, reading FROM observation_rows WHERE code IN ({trained_codes_sql}) AND ({target_filter})",
        ),
    )
    assert result.where("estimate IS NULL OR isnan(estimate)").count() == 0


def test_forecast_beats_yearly_mean_without_data_leakage(spark, generated, tmp_path):
    result = forecast_utilization(spark, generated).toPandas()
    visits_sql = "SELECT DISTINCT facility, started::DATE AS day, id FROM encounter_rows WHERE facility || id IS NOT NULL"
    history_sql = f"{visits_sql} AND landed_at < '2024-12-01' AND day BETWEEN DATE '2024-12-01' - 364 AND '2024-11-30'"
    baseline = dict(
        query(
            generated,
            f"SELECT facility, count(*) / 364 FROM ({history_sql}) GROUP BY ALL",
        )
    )
    actual = {
        (facility, day): count
        for facility, day, count in query(
            generated,
            f"SELECT facility, day, count(*) FROM ({visits_sql}) GROUP BY ALL",
        )
    }
    days = [date(2024, 12, 1) + timedelta(offset) for offset in range(28)]
    expected = [
        (facility, day, actual.get((facility, day), 0))
        for facility in baseline
        for day in days
    ]
    assert_same_rows(
        result[["facility", "day", "actual"]].to_numpy().tolist(), expected
    )
    assert result.forecast.min() >= 0
    assert ((result.forecast - result.actual) ** 2).sum() < (
        (result.facility.map(baseline) - result.actual) ** 2
    ).sum()

    perturbed_dir = altered(
        generated,
        tmp_path,
        datetime(2024, 12, 1),
        lambda row: {**row, "started_at": "2024-10-01T00:00:00Z"},
    )
    assert sorted(
        forecast_utilization(spark, perturbed_dir).toPandas().forecast
    ) == sorted(result.forecast)


def test_forecast_beats_yearly_mean_by_a_margin_at_high_volume(spark):
    data_dir = get_generated_data_dir("sf0.1")
    result = forecast_utilization(spark, data_dir).toPandas()
    history_filter = "landed_at < '2024-12-01' AND started::DATE BETWEEN DATE '2024-12-01' - 364 AND '2024-11-30'"
    visits_sql = "SELECT DISTINCT facility, started::DATE, id FROM encounter_rows WHERE facility || id IS NOT NULL"
    daily_means = query(
        data_dir,
        f"SELECT facility, count(*) / 364 FROM ({visits_sql} AND {history_filter}) GROUP BY ALL",
    )
    baseline = result.facility.map(dict(daily_means))
    assert result.actual.sum() >= 1500
    assert ((result.forecast - result.actual) ** 2).sum() <= 0.85 * (
        (baseline - result.actual) ** 2
    ).sum()


@pytest.mark.parametrize(
    "sites", [{"new": (13, 50)}, {"new": (13, 50), "old": (900, 5)}]
)
def test_forecast_matches_daily_rate_regardless_of_history_length(
    spark, tmp_path, sites
):
    days_by_site = {
        site: [
            datetime(2024, 12, 1) - timedelta(offset + 1) for offset in range(days_open)
        ]
        for site, (days_open, _) in sites.items()
    }
    visits = [
        {
            "id": str(index),
            "facility": site,
            "started_at": f"{day:%Y-%m-%d}T00:00:00Z",
            "landed_at": day,
        }
        for site, (_, rate) in sites.items()
        for day in days_by_site[site]
        for index in range(rate)
    ]
    result = forecast_utilization(
        spark, write_tables(tmp_path, encounters=visits)
    ).collect()
    assert len(result) == 28 * len(sites)
    assert all(
        row.forecast == pytest.approx(sites[row.facility][1], rel=0.05)
        for row in result
    )


def test_uploads_with_injected_faults_are_flagged_with_the_matching_reason(
    spark, generated, tmp_path
):
    sql = "SELECT source_file FROM observations WHERE source_file NOT LIKE '%CLEAN%' GROUP BY ALL ORDER BY ALL"
    uploads = [name for (name,) in query(generated, sql)]

    # Each fault is synthetic and is injected into a single upload.
    def scale_value(row, factor):
        is_plain_number = (row["value"] or "").replace(".", "", 1).isdigit()
        return (
            {**row, "value": str(float(row["value"]) * factor)}
            if is_plain_number
            else row
        )

    injectors = {
        "missing_units": lambda index, row: [
            {**row, "units": None} if index % 3 == 0 else row
        ],
        "sentinels": lambda index, row: [
            {**row, "value": "-999"} if index % 4 == 0 else row
        ],
        "wild_values": lambda index, row: [
            scale_value(row, 10) if index % 4 == 0 else row
        ],
        "value_shift": lambda index, row: [scale_value(row, 1.3)],
        "size": lambda index, row: [row] * 5,
    }
    fault_by_upload = dict(zip(uploads[20::15], injectors))
    # The feed already has bursts of missing values, so use only its complete rows as the baseline.
    complete_rows = [
        row
        for row in read_table(generated, "observations")
        if not {None, *NULL_MARKERS} & set(row.values())
    ]
    observations = [
        output_row
        for index, row in enumerate(complete_rows)
        for output_row in (
            injectors[fault_by_upload[row["source_file"]]](index, row)
            if row["source_file"] in fault_by_upload
            else [row]
        )
    ]
    scored_df = detect_anomalous_uploads(
        spark, write_tables(tmp_path, observations=observations)
    )
    reasons_by_upload = {
        row.source_file: row.reasons
        for row in scored_df.where("is_anomalous").collect()
    }
    assert set(reasons_by_upload) == set(fault_by_upload)
    assert all(
        reason in reasons_by_upload[upload]
        for upload, reason in fault_by_upload.items()
    )


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_models_handle_minimal_input(spark, tmp_path, model):
    timestamp = "2024-11-30T10:00:00Z"
    data_dir = write_tables(
        tmp_path,
        patients=[{"patient": "p"}, {}],
        observations=[
            {"patient": "p", "code": code, "value": value}
            for code in SEGMENT_VITALS
            for value in ("5", None)
        ],
        encounters=[
            {"id": "e", "patient": "p", "facility": "f", "started_at": timestamp},
            {},
        ],
    )
    result = (
        model(spark, data_dir)
        .toPandas()
        .drop(columns=["id", "actual"], errors="ignore")
    )
    assert len(result) > 0 and not result.isna().any(axis=None)
