"""Withdrawal removes only the withdrawn uploads' rows from every store and from Gold. All uploads are synthetic."""

from pathlib import Path

from chartlake.entities import ENTITIES
from chartlake.operators.reports import count_by_tier
from chartlake.operators.summary import GOLD_COLUMNS
from chartlake.plans.gold.withdrawals import withdraw_uploads
from chartlake.stages.compaction import compact_silver
from chartlake.stages.gold import (
    gold_tier_state,
    read_live_gold,
    rebuild_gold,
    refresh_gold,
)
from chartlake.stages.recovery import recover_quarantine
from chartlake.stages.retention import expire
from chartlake.stages.routing import route_files
from chartlake.stages.silver import silver_rows
from chartlake.stages.withdrawal import withdraw, read_withdrawal_log
from tests.support import (
    assert_matches_spec,
    crash_on_reaching,
    data_files,
    get_final_plan,
    query,
    collect_sorted_rows,
    run_with_injected_failures,
    make_string_df,
)

# Each trial upload with a "good" counterpart shares one clean row and one quarantined row with it.
UPLOADS = {
    "good_patients": "patient,first\np,Ann\nq,\nuntouched,Eve\n",
    "trial_patients": "patient,first\np,Ann\nq,\nq,\nonly,Bo\n",
    "trial_keyless_patients": "first\nCy\n",
    "good_observations": "patient,value\np,21.5\nq,\nq,24\n",
    "trial_observations": "patient,value\np,21.5\np,1e300\nq,\n",
}
TRIAL_UPLOADS = [name for name in UPLOADS if name.startswith("trial")]


def load(lake, batch, uploads, recover=True):
    route_files(
        make_string_df(lake.spark, "file_key content", *uploads.items()), lake, batch
    )
    if recover:
        recover_quarantine(lake)


def make_file_keys_df(spark, *file_keys):
    return make_string_df(spark, "file_key", *zip(file_keys))


def collect_patient_keys(lake):
    return [
        key
        for (key,) in collect_sorted_rows(
            silver_rows(lake, "patients").select("patient")
        )
    ]


def test_withdrawal_removes_only_requested_uploads_despite_repeated_crashes(
    spark, lake
):
    load(lake, "one", UPLOADS)
    refresh_gold(
        lake, "one", *(silver_rows(lake, entity, "one") for entity in ENTITIES)
    )
    files_before = data_files(Path(lake.root.path))
    file_keys_df = make_file_keys_df(
        spark, *TRIAL_UPLOADS[::-1], *TRIAL_UPLOADS, "never loaded", None
    )
    assert (
        run_with_injected_failures(
            lambda: withdraw(lake, file_keys_df, "trials"), commits_per_run=2
        )
        >= 3
    )

    gold_df = read_live_gold(lake)
    assert collect_sorted_rows(
        gold_df.select(
            "patient_id",
            "first_name",
            "avg_vital_value",
            "total_observations",
            "change",
        )
    ) == [
        ("p", "Ann", 21.5, 1, "inserted"),
        ("q", "Unknown", 12.0, 2, "inserted"),
        ("untouched", "Eve", 0.0, 0, "unchanged"),
    ]
    assert collect_sorted_rows(gold_df.select(*GOLD_COLUMNS)) == collect_sorted_rows(
        rebuild_gold(lake, allow_empty=True)
    )
    assert collect_sorted_rows(
        gold_tier_state(lake).tier_counts.read()
    ) == collect_sorted_rows(count_by_tier(gold_df))
    assert collect_sorted_rows(
        read_withdrawal_log(lake).drop("withdrawal", "entity")
    ) == [
        ("trial_keyless_patients", 1, 0, 0),
        ("trial_observations", 2, 1, 0),
        ("trial_patients", 2, 2, 0),
    ]
    assert files_before.items() <= data_files(Path(lake.root.path)).items()
    assert [
        get_store("patients").read().count()
        for get_store in (lake.clean, lake.recovered)
    ] == [2, 1]
    stored_df = spark.read.parquet((lake.recovered("patients").folder / "one").path)
    assert stored_df.columns == lake.recovered("patients").schema.names


def test_repeated_withdrawal_keeps_identical_rows_of_other_uploads_and_allows_reupload(
    spark, lake
):
    load(
        lake,
        "one & a+b",
        {"a_patients": "patient,city\np,\nc,X\n", "b_patients": "patient,city\np,\n"},
    )
    for withdrawal_name in ("first", "second"):
        withdraw(lake, make_file_keys_df(spark, "a_patients"), withdrawal_name)
    assert collect_patient_keys(lake) == ["p"] and collect_sorted_rows(
        read_withdrawal_log(lake).select("withdrawal")
    ) == [("first",)]
    load(lake, "two", {"a_patients": "patient,city\nr,\nd,X\n"})
    assert collect_patient_keys(lake) == ["d", "p", "r"]


def test_withdrawal_finds_rows_after_compaction_and_expiry_and_in_quarantine(
    spark, lake
):
    content = "patient,city\np,\nc,X\n"
    for batch in ("one", "two"):
        load(
            lake,
            batch,
            {f"{batch}_a_patients": content, f"{batch}_b_patients": content},
        )
    withdraw(lake, make_file_keys_df(spark, "one_a_patients"), "before")
    compact_silver(lake)
    expire(lake)
    load(lake, "three", {"three_patients": content}, recover=False)
    withdraw(
        lake, make_file_keys_df(spark, "two_a_patients", "three_patients"), "after"
    )
    recover_quarantine(lake)
    assert collect_patient_keys(lake) == ["c", "c", "p", "p"]
    assert (
        read_withdrawal_log(lake).where("waiting_rows = 1").first().file_key
        == "three_patients"
    )


def test_purge_rewrites_large_batches_and_removes_anti_join_from_reads(spark, lake):
    csv_template = "patient,city\n{0},\n{0},X\n"
    load(
        lake,
        "one",
        {
            "a_patients": csv_template.format("gone"),
            "b_patients": csv_template.format("kept"),
        },
    )
    load(lake, "two", {"c_patients": csv_template.format("other")})
    withdraw(lake, make_file_keys_df(spark, "a_patients"), "trial")
    assert not any(
        report.batches for report in compact_silver(lake, target_bytes=50).values()
    )
    assert "LeftAnti" in get_final_plan(silver_rows(lake, "patients"))

    compact_silver(lake, target_bytes=50, purge=True)
    expire(lake)
    assert collect_patient_keys(lake) == ["kept", "kept", "other", "other"]
    assert "LeftAnti" not in get_final_plan(silver_rows(lake, "patients"))
    silver_dir = Path(lake.root.path, "silver")
    assert {path.parts[2] for path in data_files(silver_dir)} == {"_merged", "two"}
    assert not any(
        b"gone" in (silver_dir / path).read_bytes() for path in data_files(silver_dir)
    )


def test_recovery_interrupted_after_logging_keeps_identical_rows_of_other_uploads(
    spark, lake
):
    with crash_on_reaching("patients/recovered/"):
        load(
            lake,
            "one",
            {"a_patients": "patient,city\np,\n", "b_patients": "patient,city\np,\n"},
        )
    withdraw(lake, make_file_keys_df(spark, "a_patients"), "trial")
    recover_quarantine(lake)
    assert collect_patient_keys(lake) == ["p"]


def test_withdrawal_job_accepts_explicit_upload_list(spark, generated):
    source_files = query(
        generated,
        "SELECT DISTINCT source_file FROM entity_rows WHERE contains(source_file, 'CLEAN_BATCH_')",
    )
    result_df = withdraw_uploads(
        spark, generated, uploads=[name for (name,) in source_files], containing=""
    )
    assert source_files
    assert_matches_spec(withdraw_uploads, result_df, generated)
