"""Concurrent withdrawal, recovery and compaction give the same Silver data in any order. All uploads are synthetic."""

import pytest

from chartlake.stages.compaction import compact_silver
from chartlake.stages.recovery import recover_quarantine
from chartlake.stages.retention import expire
from chartlake.stages.routing import route_files
from chartlake.stages.silver import silver_rows
from chartlake.stages.withdrawal import withdraw, read_withdrawal_log
from tests.support import (
    crash_on_reaching,
    just_before,
    collect_sorted_rows,
    make_string_df,
)

# Every row is missing its city, so it is quarantined first. All three uploads contain the row `shared`.
UPLOADS = {
    "a_patients": "patient,city\nshared,\nshared,\na,\n",
    "b_patients": "patient,city\nshared,\nb,\n",
    "c_patients": "patient,city\nshared,\n",
}
PATIENTS_WITHOUT_A = ["b", "shared", "shared"]


def route_test_uploads(lake, batch, uploads):
    route_files(
        make_string_df(lake.spark, "file_key content", *uploads.items()), lake, batch
    )


def withdraw_single_upload(lake, file_key):
    withdraw(lake, make_string_df(lake.spark, "file_key", [file_key]), file_key)


def collect_patient_keys(lake):
    return [
        key
        for (key,) in collect_sorted_rows(
            silver_rows(lake, "patients", "one").select("patient")
        )
    ]


@pytest.mark.parametrize("overtaken", ["withdrawal", "compaction"])
def test_deleted_rows_stay_deleted_after_concurrent_compaction(lake, overtaken):
    route_test_uploads(lake, "one", UPLOADS)
    route_test_uploads(lake, "two", {"d_patients": "patient,city\nd,\n"})
    recover_quarantine(lake)
    if overtaken == "withdrawal":
        with just_before("deletes/recovered/", lambda: compact_silver(lake)):
            withdraw_single_upload(lake, "a_patients")
    else:
        with just_before(
            "patients/recovered/_merged/",
            lambda: withdraw_single_upload(lake, "a_patients"),
        ):
            compact_silver(lake)
    expire(lake)
    assert collect_patient_keys(lake) == PATIENTS_WITHOUT_A

    compact_silver(lake, purge=True)
    expire(lake)
    withdraw_single_upload(lake, "b_patients")
    assert collect_patient_keys(lake) == ["shared"]


@pytest.mark.parametrize(
    "commit, counts",
    [("logs/recovery/", (0, 3)), ("patients/recovered/", (0, 3)), ("archive/", (3, 0))],
)
def test_recovery_does_not_restore_concurrently_withdrawn_rows(lake, commit, counts):
    route_test_uploads(lake, "one", UPLOADS)
    with just_before(commit, lambda: withdraw_single_upload(lake, "a_patients")):
        recover_quarantine(lake)
    assert (
        collect_patient_keys(lake) == PATIENTS_WITHOUT_A
        and lake.quarantine("patients").batches() == []
    )
    assert collect_sorted_rows(
        read_withdrawal_log(lake).select("recovered_rows", "waiting_rows")
    ) == [counts]


def test_withdrawal_deletes_concurrently_recovered_rows(lake):
    route_test_uploads(lake, "one", UPLOADS)
    with just_before("deletes/quarantine/", lambda: recover_quarantine(lake)):
        withdraw_single_upload(lake, "a_patients")
    assert collect_patient_keys(lake) == PATIENTS_WITHOUT_A


def test_crashed_recovery_keeps_batch_queued_until_concurrently_withdrawn_rows_are_deleted(
    lake,
):
    route_test_uploads(lake, "one", UPLOADS)
    with crash_on_reaching("deletes/recovered/"), just_before(
        "logs/recovery/", lambda: withdraw_single_upload(lake, "a_patients")
    ):
        recover_quarantine(lake)
    assert lake.quarantine("patients").batches() == ["one"]
    recover_quarantine(lake)
    assert (
        collect_patient_keys(lake) == PATIENTS_WITHOUT_A
        and lake.quarantine("patients").batches() == []
    )
