import re
from datetime import date, datetime
from pathlib import Path

import pytest

from chartlake.__main__ import main, parse_job_option
from chartlake.jobs import discover_jobs
from chartlake.plans.gold.risk import demographic_report
from chartlake.stages.uploads import route_uploads
from tests.support import assert_matches_spec, write_tables


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_jobs())
    assert all(len(line.split()) > 3 for line in lines)


def test_run_writes_to_lake_and_output_paths(spark, odd, lake, tmp_path):
    main(
        [
            "run",
            "demographic_report",
            odd,
            "--lake",
            lake.root.path,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_spec(
        demographic_report, spark.read.parquet(str(tmp_path / "out")), odd
    )
    assert_matches_spec(demographic_report, lake.gold("demographic_report").read(), odd)


def test_run_rejects_lake_option_for_read_only_job(odd, tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "risk_segmentation", odd, "--lake", str(tmp_path)])


def test_job_options_are_parsed_by_type():
    jobs = discover_jobs()
    assert parse_job_option(jobs["top_utilizers"], "top", "3") == 3
    cutoffs = parse_job_option(
        jobs["upsert_patients"], "cutoffs", "2024-03-01,2024-04-01"
    )
    assert cutoffs == [date(2024, 3, 1), date(2024, 4, 1)]
    assert parse_job_option(jobs["upsert_patients"], "cutoffs", "") == []
    for name, value in (("data_dir", "elsewhere"), ("extra_rules", "any")):
        with pytest.raises(ValueError, match=name):
            parse_job_option(jobs["flag_violations"], name, value)


def test_later_delivery_is_upserted_under_new_batch_name(spark, lake, tmp_path):
    for day, city in ((1, "Old Town"), (2, "New Town")):
        rows = [{"patient": "p", "city": city, "landed_at": datetime(2025, 1, day)}]
        args = [
            "run",
            "upsert_patients",
            write_tables(tmp_path / f"raw-{day}", patients=rows),
            "--set",
            "cutoffs=",
        ]
        main(
            [
                *args,
                "--lake",
                lake.root.path,
                "--batch",
                f"day-{day}",
                "--output",
                str(tmp_path / f"out-{day}"),
            ]
        )
        assert spark.read.parquet(str(tmp_path / f"out-{day}")).first().city == city


def test_lake_maintenance_commands_end_to_end(spark, lake, tmp_path, capsys):
    root = lake.root.path
    uploads_dir = Path(lake.bronze_uploads().path)
    with pytest.raises(FileNotFoundError):
        main(["audit", root])
    uploads_dir.mkdir(parents=True)
    for name in ("kept", "trial"):
        (uploads_dir / f"{name}_patients.csv").write_text(f"patient\n{name}\n")
        route_uploads(lake)
    (tmp_path / "list.txt").write_text("uploads-0000000002/trial_patients.csv\n")
    main(["compact", root])
    main(["withdraw", root, "trials", str(tmp_path / "list.txt")])
    main(["expire", root])
    main(["lakehouse", root, "--allow-empty"])
    assert [row.patient_id for row in spark.table("patient_360_summary").collect()] == [
        "kept"
    ]
    main(["audit", root])
    assert re.search(
        r"silver/patients/original_clean *\|freed *\|2 ", capsys.readouterr().out
    )
