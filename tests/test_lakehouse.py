"""Test the pipeline end to end on a small lake, including crash recovery at every step. All patients are synthetic."""

import logging
from pathlib import Path

import pytest

from chartlake.entities import ENTITIES, EXTRA_FIELDS
from chartlake.lakehouse import run_lakehouse, run_stages
from chartlake.operators.routing import QUARANTINE, SILVER
from chartlake.operators.rules import violates_any_rule, standard_rules
from chartlake.plans.bronze.routing import recover_quarantine_files
from chartlake.plans.gold.summaries import lakehouse_from_tables
from chartlake.sources.feeds import read_feed
from chartlake.sources.folders import Folder
from chartlake.sources.scans import scan_csv
from chartlake.stages.gold import rebuild_gold
from chartlake.stages.landing import land_batches
from chartlake.stages.reconciliation import reconcile
from chartlake.stages.recovery import (
    append_repaired,
    recover_quarantine,
    retire_recovered,
)
from chartlake.stages.routing import (
    route_files,
    route_table,
    read_routing_log,
    count_stored_rows_per_file,
)
from chartlake.stages.silver import NoSilverData, build_silver, load_silver
from chartlake.stages.uploads import route_uploads
from tests.support import (
    assert_matches_spec,
    data_files,
    query,
    collect_sorted_rows,
    write_tables,
)

FILES = {
    "patients": """patient,birthdate,first,last,gender
p1,1980-01-15,Ana,Reyes,F
p2,1975-06-02,Ben,Okafor,M
p3,2099-12-31,Cam,Ito,F
p4,1990-09-09,,Novak,M
p5,1962-03-30,Eli,Haddad,NA
p6,2001-11-21,Fay,Lund,F
,1955-05-05,Gil,Marsh,M
p7,1948-07-07,Hal,Quinn,M
p1,1980-01-15,Ana,Reyes,F
""",
    "observations": """ID,DATE,PATIENT,CODE,VALUE,UNITS
o1,2024-01-01,p1,bmi,24,u
o2,2024-01-02,p1,bmi,26,u
o3,2024-01-01,p2,bmi,24.99,u
o4,2024-01-02,p2,bmi,MISSING_DATA,u
o5,2024-01-01,p3,bmi,30,u
o6,2024-01-02,p3,bmi,,u
o7,2024-01-01,p4,bmi,20,u
o8,2024-01-02,p4,bmi,-999,
o9,2024-01-01,p5,bmi,21,u
o10,2024-01-02,p5,bmi,-999,u
o11,2024-01-01,,bmi,50,u
o12,2024-01-01,p9,bmi,40,u
o13,2024-01-01,p7,smoking,"Said ""never"", twice",u
""",
    "encounters": """ID,DATE,PATIENT,CODE,DESCRIPTION
e1,2024-01-01,p1,O,checkup
e2,2024-01-02,p1,O,
e3,2024-01-01,p2,F,urgent
e4,2024-01-01,,O,checkup
e5,2024-01-01,p9,O,checkup
""",
}
EXPECTED_GOLD = [
    ("Unknown", "Gil", "Marsh", "M", 0.0, 0, 1),
    ("p1", "Ana", "Reyes", "F", 25.0, 2, 2),
    ("p1", "Ana", "Reyes", "F", 25.0, 2, 2),
    ("p2", "Ben", "Okafor", "M", 24.99, 2, 1),
    ("p3", "Cam", "Ito", "F", 15.0, 2, 0),
    ("p4", "Unknown", "Novak", "M", 10.0, 2, 0),
    ("p5", "Eli", "Haddad", "Unknown", -489.0, 2, 0),
    ("p6", "Fay", "Lund", "F", 0.0, 0, 0),
    ("p7", "Hal", "Quinn", "M", 0.0, 1, 0),
]


def upload(lake, files, epoch=1):
    upload_dir = Path(lake.bronze_uploads().path)
    upload_dir.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (upload_dir / f"{epoch}_{name}.csv").write_text(text)


def make_files_df(spark, **contents):
    return spark.createDataFrame(
        list(contents.items()), "file_key string, content string"
    )


def test_uploads_load_into_gold_and_rerun_is_idempotent(spark, lake, caplog):
    upload(
        lake,
        {**FILES, "devices [1]": "serial,model\n1,\n", "patients_cut": 'patient\n"p8'},
    )
    bronze_files = data_files(Path(lake.bronze_uploads().path))
    with caplog.at_level(logging.WARNING):
        run = run_lakehouse(spark, lake.root.path)

    assert (
        collect_sorted_rows(run.gold)
        == collect_sorted_rows(spark.sql("SELECT * FROM patient_360_summary"))
        == EXPECTED_GOLD
    )
    assert [(label[0], count) for label, count in run.tier_counts.collect()] == list(
        zip("12345", (2, 1, 1, 1, 4))
    )
    assert sorted(row.problem for row in run.unusable_files.collect()) == [
        "bad_record",
        "unknown_entity",
    ]
    assert "bad_record" in caplog.text
    assert [
        entity for entity in (*ENTITIES, "other") if lake.quarantine(entity).batches()
    ] == ["other"]
    assert data_files(Path(lake.bronze_uploads().path)) == bronze_files

    files_before = data_files(Path(lake.root.path))
    assert (
        collect_sorted_rows(run_lakehouse(spark, lake.root.path).gold) == EXPECTED_GOLD
    )
    assert data_files(Path(lake.root.path)) == files_before


def test_large_uploads_produce_same_gold_and_malformed_files_are_reported(spark, lake):
    uploads = {
        "patients [a]*": FILES["patients"].replace("\n", "\r\n"),
        "observations": FILES["observations"].replace("twice", "on two\r\nlines"),
        "encounters": "\ufeff"
        + FILES["encounters"].replace("DESCRIPTION", "_side")
        + "  \n",
        "patients_wide": "patient,first\np8,Ida,one too many\n",
        "patients_unclosed": 'patient,first\np8,"Ida\np9,Jo\n',
        "patients_twice": "patient,PATIENT\np8,p8\n",
        "patients_blank": "\n" * 30,
        "devices": "serial\n1\n",
    }
    upload(lake, uploads)
    route_uploads(lake, block_bytes=20)
    run = run_lakehouse(spark, lake.root.path)

    assert collect_sorted_rows(run.gold) == EXPECTED_GOLD
    problems = sorted(row.problem for row in run.unusable_files.collect())
    assert problems == [
        "bad_header",
        "bad_record",
        "bad_record",
        "no_header",
        "unknown_entity",
    ]
    assert read_routing_log(lake).count() == len(uploads)
    assert all(
        len(lake.clean(entity).read().inputFiles()) > 1
        for entity in ("patients", "observations")
    )
    assert (
        load_silver(lake, "observations")
        .where("value LIKE '%on two\\r\\nlines'")
        .count()
        == 1
    )


def test_landed_batches_load_into_gold(spark, lake, tmp_path):
    for entity, text in FILES.items():
        (tmp_path / f"{entity}.csv").write_text(text)
    land_batches(
        {
            entity: scan_csv(spark, str(tmp_path / f"{entity}.csv"))
            for entity in ENTITIES
        },
        lake,
        17,
    )
    assert (
        collect_sorted_rows(run_lakehouse(spark, lake.root.path).gold) == EXPECTED_GOLD
    )
    counts_df = read_routing_log(lake).select(
        "file_key", "clean_rows", "quarantined_rows"
    )
    assert collect_sorted_rows(counts_df) == [
        ("17_encounters.csv", 3, 2),
        ("17_observations.csv", 10, 3),
        ("17_patients.csv", 6, 3),
    ]


def test_repeated_crashes_do_not_lose_or_duplicate_rows(spark, lake, monkeypatch):
    original_move_to = Folder.move_to
    remaining_moves = []

    def move_or_crash(folder, target):
        if not remaining_moves:
            raise OSError("made-up crash")
        remaining_moves.pop()
        original_move_to(folder, target)

    monkeypatch.setattr(Folder, "move_to", move_or_crash)
    upload(lake, {"patients": FILES["patients"], "observations": FILES["observations"]})
    for crash_count in range(30):
        remaining_moves[:] = range(3)
        try:
            run_stages(lake)
            break
        except Exception as error:
            assert "made-up crash" in str(error)
            if crash_count == 0:
                upload(lake, {"encounters": FILES["encounters"]}, epoch=2)
    assert 4 <= crash_count < 29
    assert collect_sorted_rows(rebuild_gold(lake)) == EXPECTED_GOLD


def test_lakehouse_from_tables_resumes_after_crash_at_any_step(
    spark, odd, lake, monkeypatch
):
    original_move_to = Folder.move_to
    remaining_moves = []

    def move_or_crash(folder, target):
        try:
            remaining_moves.pop()
        except IndexError:
            raise OSError("made-up crash") from None
        original_move_to(folder, target)

    monkeypatch.setattr(Folder, "move_to", move_or_crash)
    for crash_count in range(30):
        remaining_moves[:] = range(2)
        try:
            result_df = lakehouse_from_tables(spark, odd, lake.root.path)
            break
        except OSError as error:
            assert "made-up crash" in str(error)
    assert 8 <= crash_count < 29
    assert_matches_spec(lakehouse_from_tables, result_df, odd)


def test_run_fails_when_entity_has_no_silver_data(spark, lake):
    upload(
        lake,
        {
            "patients": FILES["patients"],
            "observations": FILES["observations"],
            "encounters": "id,patient\n",
        },
    )
    with pytest.raises(NoSilverData, match="encounters"):
        run_lakehouse(spark, lake.root.path)
    assert lake.gold("patient_360_summary").read() is None


def test_routing_skips_empty_outputs_and_silver_loads_from_single_branch(spark, lake):
    route_files(
        make_files_df(
            spark,
            patients="patient\np\n",
            encounters="id,patient\ne,\n",
            observations="id\n",
        ),
        lake,
        "one",
    )
    assert collect_sorted_rows(count_stored_rows_per_file(lake, SILVER)) == [
        ("patients", "patients", 1)
    ]
    assert collect_sorted_rows(count_stored_rows_per_file(lake, QUARANTINE)) == [
        ("encounters", "encounters", 1)
    ]
    assert not any(
        store.folder.exists()
        for store in (
            lake.quarantine("patients"),
            lake.clean("encounters"),
            lake.clean("observations"),
        )
    )

    recover_quarantine(lake)
    assert collect_sorted_rows(lake.recovered("encounters").read()) == [
        ("e", None, None, "Unknown", None, None, None, None)
    ]
    assert collect_sorted_rows(
        load_silver(lake, "patients").select("patient", "_branch")
    ) == [("p", "original_clean")]
    assert collect_sorted_rows(
        load_silver(lake, "encounters").select("patient", "_branch")
    ) == [("Unknown", "recovered")]


def test_extra_columns_are_preserved_without_widening_silver_schema(
    spark, lake, tmp_path
):
    extra_column_files = {
        f"{n}_patients": f"patient,a{n},b{n}\nq{n},x,\nr{n},y,z\n" for n in range(100)
    }
    wide_files = {
        "wide_observations": f"patient,value,{','.join(f'c{n}' for n in range(1_000))}\np1,-999,kept\n"
    }
    bronze_files = [
        {"file_key": key, "content": text}
        for key, text in {**FILES, **extra_column_files, **wide_files}.items()
    ]
    data_dir = write_tables(tmp_path / "raw", bronze_files=bronze_files)

    assert_matches_spec(
        recover_quarantine_files,
        recover_quarantine_files(spark, data_dir, lake.root.path),
        data_dir,
    )
    silver_df = load_silver(lake, "patients")
    assert len(silver_df.columns) == 10
    actual = {}
    for row in silver_df.where("patient RLIKE '^[qr]'").collect():
        extra_fields = row[EXTRA_FIELDS]
        actual[row.patient] = (
            extra_fields[f"a{row.patient[1:]}"],
            extra_fields[f"b{row.patient[1:]}"],
        )
    assert actual == {f"q{n}": ("x", "Unknown") for n in range(100)} | {
        f"r{n}": ("y", "z") for n in range(100)
    }
    assert rebuild_gold(lake).where("patient_id = 'p1'").first().total_observations == 3


def test_columns_resolve_by_name_regardless_of_other_files_in_batch(spark, lake):
    narrow_csv = "patient,Consent\np,yes\nq,\n"
    wide_csv = (
        ",".join(f"c{n}" for n in range(12_000))
        + "\n"
        + ",".join(map(str, range(12_000)))
    )
    route_files(make_files_df(spark, patients=narrow_csv), lake, "alone")
    route_files(
        make_files_df(spark, patients=narrow_csv, wide_patients=wide_csv),
        lake,
        "together",
    )
    recover_quarantine(lake)
    silver_df = load_silver(lake, "patients", "CONSENT", "c11999").select(
        "patient", "consent", "c11999"
    )
    assert collect_sorted_rows(silver_df) == [
        *[("p", "yes", None)] * 2,
        *[("q", "Unknown", None)] * 2,
        (None, None, "11999"),
    ]


def test_planning_silver_scan_does_not_open_files(spark, lake, monkeypatch):
    route_files(make_files_df(spark, patients="patient\np\n"), lake, "one")
    monkeypatch.delattr(Folder, "first_bytes")
    assert load_silver(lake, "patients").count() == 1


def test_corrupt_silver_branch_raises(spark, lake):
    route_files(make_files_df(spark, patients="patient\np\n"), lake, "one")
    corrupt_dir = Path(lake.recovered("patients").folder.path) / "one"
    corrupt_dir.mkdir(parents=True)
    (corrupt_dir / "part-0.parquet").write_text("deliberately not Parquet")
    with pytest.raises(Exception, match="CANNOT_READ_FILE_FOOTER|FAILED_READ_FILE"):
        load_silver(lake, "patients").collect()


def test_only_recovered_batches_are_archived(spark, lake):
    route_files(make_files_df(spark, patients="patient,city\nearly,\n"), lake, "one")
    append_repaired(lake)
    route_files(make_files_df(spark, patients="city,patient\n,late\n"), lake, "two")
    retire_recovered(lake)
    assert (
        lake.quarantine("patients").batches(),
        lake.archive("patients").batches(),
    ) == (["two"], ["one"])
    for _ in range(2):
        recover_quarantine(lake)
    assert collect_sorted_rows(
        lake.recovered("patients").read().select("patient", "city")
    ) == [
        ("early", "Unknown"),
        ("late", "Unknown"),
    ]


def test_quality_rules_can_replace_missing_value_check(spark, lake, odd):
    observations_df = read_feed(spark, odd, "observations").drop(
        "source_file", "landed_at"
    )
    route_table(
        observations_df,
        lake,
        "observations",
        "one",
        violates_any_rule(standard_rules("observations")),
    )
    ((expected,),) = query(
        odd,
        "SELECT count(*) FROM observation_rows WHERE NOT quarantined AND reading IS NOT NULL",
    )
    assert lake.clean("observations").read().count() == expected


def test_reconciliation_detects_mismatch_between_layers(spark, lake, odd):
    bronze_dfs = {entity: read_feed(spark, odd, entity) for entity in ENTITIES}
    build_silver(bronze_dfs, lake, "one")
    rebuild_gold(lake)
    lake.recovered("encounters").append(
        lake.recovered("encounters").read(), "stored twice"
    )
    assert dict(reconcile(bronze_dfs, lake).select("entity", "balanced").collect()) == {
        "patients": True,
        "observations": True,
        "encounters": False,
    }
