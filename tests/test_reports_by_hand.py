"""Test reports on small synthetic inputs with hand-computed expected results."""

from datetime import datetime, timedelta

from chartlake.plans.bronze.routing import quarantine_age_report
from chartlake.plans.bronze.uploads import resent_files_report
from chartlake.plans.clinical.utilization import care_episodes
from chartlake.plans.gold.summaries import gold_person_360
from chartlake.plans.gold.visits import gold_visit_summary
from chartlake.plans.quality.checks import conflicting_readings
from tests.support import collect_sorted_rows, write_tables

START = datetime(2024, 3, 1)
PATIENT_DEFAULTS = {
    "birthdate": "1980-01-01",
    "first": "Ana",
    "last": "Reyes",
    "gender": "F",
    "city": "Aby",
}


def at(hours):
    return START + timedelta(hours=hours)


def text(hours):
    return at(hours).strftime("%Y-%m-%dT%H:%M:%SZ")


def test_quarantine_age_ends_at_earliest_successful_finish_of_runs_started_after_landing(
    spark, tmp_path
):
    files = [("a_patients", 0), ("b_patients", 5), ("c_patients", 20), ("d_devices", 0)]
    runs = [
        (0, 9, "succeeded"),
        (1, 2, "failed"),
        (3, 4, "succeeded"),
        (5, 13, "succeeded"),
        (21, 20.5, "succeeded"),
    ]
    data_dir = write_tables(
        tmp_path,
        bronze_files=[
            {"file_key": key, "landed_at": at(hour), "content": "a,b\n1,\n2,\n3,4"}
            for key, hour in files
        ],
        recovery_runs=[
            {
                "started_at": at(start),
                "finished_at": at(end),
                "status": status,
                "entities": ["patients", "other"],
            }
            for start, end, status in runs
        ],
    )
    assert collect_sorted_rows(quarantine_age_report(spark, data_dir)) == [
        ("other", 0, 1, 2, at(0), None, None, None, None),
        ("patients", 2, 1, 2, at(20), 6.0, 6.0, 7.8, 8.0),
    ]


def test_visit_summary_uses_point_in_time_patient_record_and_corrected_readings(
    spark, tmp_path
):
    patient_record = {
        **PATIENT_DEFAULTS,
        "patient": "p",
        "record_no": "r",
        "member_no": "m",
    }
    start_times = {"early": text(-5), "moved": text(10), "undated": "soon"}
    readings = [("o1", "10", 0), ("o1", "20", 1), ("o2", "25.01", 0), ("o3", "-999", 0)]
    data_dir = write_tables(
        tmp_path,
        patients=[
            {**patient_record, "landed_at": at(0)},
            {**patient_record, "city": "Bly", "landed_at": at(10)},
        ],
        encounters=[
            {"id": visit_id, "patient": "p", "started_at": start}
            for visit_id, start in start_times.items()
        ]
        * 2,
        observations=[
            {"id": key, "encounter": "moved", "value": value, "landed_at": at(hour)}
            for key, value, hour in readings
        ],
    )
    visits_df = gold_visit_summary(spark, data_dir).select(
        "encounter_id", "city", "total_observations", "avg_vital_value"
    )
    assert collect_sorted_rows(visits_df) == [
        ("early", "Aby", 0, None),
        ("moved", "Bly", 3, 22.51),
        ("undated", None, 0, None),
    ]


def test_adjacent_and_nested_visits_merge_into_one_episode(spark, tmp_path):
    intervals = [
        (0, 5, "emergency"),
        (0, 5, "emergency"),
        (1, 2, "wellness"),
        (5, 9, "inpatient"),
    ]
    intervals += [(10, 11, "urgent"), (8, 7, "urgent")]
    visits = [
        {
            "patient": "p",
            "started_at": text(start),
            "stopped_at": text(end),
            "code": code,
        }
        for start, end, code in intervals
    ]
    episodes_df = care_episodes(spark, write_tables(tmp_path, encounters=visits))
    assert sorted(collect_sorted_rows(episodes_df)) == [
        ("p", at(0), at(9), 3, 2),
        ("p", at(10), at(11), 1, 0),
    ]


def test_differing_readings_at_same_timestamp_are_classified_as_corrections_or_conflicts(
    spark, tmp_path
):
    readings = [
        ("a", 0, "20"),
        ("a", 0, "22"),
        ("b", 1, "20"),
        ("c", 1, "30"),
        ("d", 2, "5"),
        ("e", 2, "5.0"),
        ("f", 2, "-999"),
    ]
    common_fields = {"patient": "p", "code": "bmi", "units": "u"}
    rows = [
        {**common_fields, "id": key, "observed_at": text(hour), "value": value}
        for key, hour, value in readings
    ]
    conflicts_df = conflicting_readings(
        spark, write_tables(tmp_path, observations=rows)
    ).drop(*common_fields)
    assert sorted(collect_sorted_rows(conflicts_df)) == [
        (at(0), 2, 20.0, 22.0, True),
        (at(1), 2, 20.0, 30.0, False),
    ]


def test_resent_file_references_earliest_file_with_same_entity_and_content(
    spark, tmp_path
):
    files = [
        ("z_patients", "a\n1"),
        ("b_patients", "a\n1"),
        ("c_encounters", "a\n1"),
        ("d_patients", ""),
        ("e_patients", ""),
    ]
    bronze_files = [
        {"file_key": key, "content": content, "landed_at": at(hour)}
        for hour, (key, content) in enumerate(files)
    ]
    resent_df = resent_files_report(
        spark, write_tables(tmp_path, bronze_files=bronze_files)
    )
    assert collect_sorted_rows(resent_df.select("file_key", "entity", "first_key")) == [
        ("b_patients", "patients", "z_patients")
    ]


def test_person_360_averages_across_linked_patient_keys(spark, tmp_path):
    record_numbers = {"a": "shared", "b": "shared", "c": "own"}
    readings = [
        ("o1", "a", "10"),
        ("o1", "a", "10"),
        ("o2", "b", "30"),
        ("o3", "b", "-999"),
    ]
    data_dir = write_tables(
        tmp_path,
        patients=[
            {**PATIENT_DEFAULTS, "patient": key, "record_no": record_no}
            for key, record_no in record_numbers.items()
        ],
        observations=[
            {"id": key, "patient": patient, "value": value}
            for key, patient, value in readings
        ],
        encounters=[{"id": "e", "patient": "b"}],
    )
    people_df = gold_person_360(spark, data_dir).drop("health_category")
    assert collect_sorted_rows(people_df) == [
        ("a", 2, 20.0, 3, 1),
        ("c", 1, None, 0, 0),
    ]
