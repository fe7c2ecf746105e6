"""Test that expiry deletes only superseded or recovered data and that a later run can audit every file."""

import os
import shutil
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import chartlake
from chartlake.entities import ENTITIES
from chartlake.operators.summary import SUMMARY_TABLE, add_figures
from chartlake.plans.gold.upkeep import audit_lake_storage
from chartlake.sources.feeds import read_feed
from chartlake.sources.lake import Lake
from chartlake.stages import audit, retention
from chartlake.stages.gold import rebuild_gold
from chartlake.stages.recovery import recover_quarantine
from chartlake.stages.retention import expire, is_expired
from chartlake.stages.routing import route_table
from chartlake.stages.silver import build_silver
from tests.support import data_files, collect_sorted_rows, make_string_df


def test_expire_deletes_only_superseded_versions_and_recovered_batches(
    spark, odd, lake, tmp_path
):
    tables = {entity: read_feed(spark, odd, entity) for entity in ENTITIES}
    for load_id in ("one", "two", "three"):
        build_silver(tables, lake, load_id)
        gold_rows = collect_sorted_rows(rebuild_gold(lake))
    route_table(tables["patients"].drop("landed_at"), lake, "patients", "waiting")
    root = Path(lake.root.path)
    table = lake.gold(SUMMARY_TABLE)
    shutil.copytree(root, tmp_path / "earlier run")
    sizes_before = {path: (root / path).stat().st_size for path in data_files(root)}
    load_ids = table.loads()

    expiry_stats = expire(lake, keep=2)
    deleted_paths = sizes_before.keys() - data_files(root).keys()
    oldest_version_dir = Path(table.version(load_ids[0]).path).relative_to(root)
    assert deleted_paths == {
        path
        for path in sizes_before
        if path.parts[0] == "archive" or path.parent == oldest_version_dir
    }
    assert expiry_stats == (
        len(deleted_paths),
        sum(sizes_before[path] for path in deleted_paths),
        0,
        0,
    )
    assert table.loads() == load_ids and collect_sorted_rows(table.read()) == gold_rows
    assert [is_expired(table.version(load_id)) for load_id in load_ids] == [
        True,
        False,
        False,
    ]
    assert expire(lake, keep=2) == (0, 0, 0, 0)

    files_after = data_files(root)
    build_silver({"observations": tables["observations"]}, lake, "one")
    assert data_files(root) == files_after

    # Files that this application did not write are reported but not deleted.
    copied_lake_stats = expire(Lake.open(spark, str(tmp_path / "earlier run")), keep=2)
    assert (
        copied_lake_stats == (0, 0, *expiry_stats[:2])
        and data_files(tmp_path / "earlier run").keys() == sizes_before.keys()
    )
    with pytest.raises(ValueError):
        expire(lake, keep=0)


def test_expire_bounds_merged_table_segments_and_preserves_load_history(spark, lake):
    table = lake.merged("totals", ["patient"], add_figures)
    for index in range(9):
        table.add(
            spark.sql(f"SELECT 'p{index % 2}' AS patient, 1L AS visits"),
            f"load-{index}",
        )
    assert expire(lake, tables=[table]).files > 0
    table.add(spark.sql("SELECT 'p0' AS patient, 1L AS visits"), "load-0")
    assert (
        collect_sorted_rows(table.read()) == [("p0", 5), ("p1", 4)]
        and len(table.loads()) == 9
    )
    assert len({path.parent for path in data_files(Path(table.folder.path))}) <= 4


def delete_largest_part_file(folder):
    max(Path(folder.path).glob("part-*"), key=lambda file: file.stat().st_size).unlink()


def test_expire_retains_data_whose_replacement_is_corrupted(spark, lake, caplog):
    snapshot_table = lake.table("whole")
    merged_table = lake.merged("keyed", ["id"], None)
    store = lake.store("batches")
    for load_id in ("one", "two", "three"):
        for write in (
            snapshot_table.replace,
            merged_table.add,
            store.append,
            lake.table("sound").replace,
        ):
            write(spark.range(3, numPartitions=1), load_id)
        route_table(
            make_string_df(spark, "patient city", [load_id, None]),
            lake,
            "patients",
            load_id,
        )
    store.compact()
    recover_quarantine(lake)
    corrupted_folders = [
        *snapshot_table.successors(),
        *merged_table.successors(),
        *store.successors(),
        lake.recovered("patients").folder / "two",
    ]
    for folder in corrupted_folders:
        delete_largest_part_file(folder)

    files_before = data_files(Path(lake.root.path))
    expire(lake)
    assert {
        str(path.parent)
        for path in files_before.keys() - data_files(Path(lake.root.path)).keys()
    } == {
        "archive/patients/one",
        "archive/patients/three",
        "sound/0000000001-one",
        "sound/0000000002-two",
    }
    assert len(corrupted_folders) == 4 and all(
        f"{folder.path} differs" in caplog.text for folder in corrupted_folders
    )


def test_gold_with_missing_file_is_rebuilt_even_if_silver_is_unchanged(spark, lake):
    route_table(make_string_df(spark, "patient", ["p"], ["q"]), lake, "patients", "one")
    gold_rows = collect_sorted_rows(rebuild_gold(lake, allow_empty=True))
    table = lake.gold(SUMMARY_TABLE)
    delete_largest_part_file(table.current())
    for _ in range(2):
        assert (
            collect_sorted_rows(rebuild_gold(lake, allow_empty=True)) == gold_rows
            and len(table.loads()) == 2
        )


def get_file_sizes(root):
    return {
        str(path.relative_to(root)): path.stat().st_size
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def test_audit_in_separate_process_reports_every_file_from_earlier_runs(
    spark, odd, lake, tmp_path, monkeypatch
):
    root = lake.root.path
    recorded_sizes = {}
    original_remove = retention.remove_own_files

    def record_and_remove(folder, sparing):
        relative_dir = Path(folder.path).relative_to(root)
        recorded_sizes.update(
            {
                f"{relative_dir}/{name}": size
                for name, size in get_file_sizes(folder.path).items()
            }
        )
        return original_remove(folder, sparing)

    monkeypatch.setattr(retention, "remove_own_files", record_and_remove)
    audit_lake_storage(spark, odd, root)
    commands = [
        [
            "run",
            "expire_replaced_data",
            odd,
            "--lake",
            root,
            "--set",
            "keep=1",
            "--output",
            str(tmp_path / "loads"),
        ],
        ["audit", root, "--output", str(tmp_path / "audit")],
    ]
    script = f"from chartlake.__main__ import main\nfor command in {commands!r}: main(command)"
    extra_env = {"PYTHONPATH": str(Path(chartlake.__file__).parents[1])}
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=os.environ | extra_env,
        check=True,
        timeout=900,
    )

    files = pq.read_table(tmp_path / "audit").to_pylist()
    sizes_on_disk = get_file_sizes(root)
    deleted_sizes = {
        path: size
        for path, size in recorded_sizes.items()
        if path not in sizes_on_disk and Path(path).name.startswith("part")
    }
    assert {
        file["path"]: file["bytes"] for file in files if file["status"] == audit.FREED
    } == deleted_sizes
    assert {
        file["path"]: file["bytes"] for file in files if file["status"] != audit.FREED
    } == sizes_on_disk
    assert len(files) == len(deleted_sizes) + len(sizes_on_disk)

    dataset_statuses = {
        (file["dataset"], file["status"]) for file in files if file["is_data"]
    }
    assert {status for _, status in dataset_statuses} == {
        audit.NEEDED,
        audit.FREED,
        audit.STILL_STORED,
    }
    assert {
        ("state/patient_figures", audit.STILL_STORED),
        ("checkpoints/tier-counts", audit.NEEDED),
    } <= dataset_statuses
    loads = pq.read_table(tmp_path / "loads").sort_by("load").to_pydict()
    assert loads["gold_kept"] == [False, True, False, True]
    assert [row_count is None for row_count in loads["gold_rows"]] == [
        True,
        True,
        True,
        False,
    ]


def test_audit_detects_missing_modified_untracked_and_staged_files(spark, lake):
    store = lake.store("some/store")
    for batch in ("lost", "altered", "joined"):
        store.append(spark.range(3, numPartitions=1), batch)
    store.write_staged(spark.range(1, numPartitions=1))
    lake.table("by id").replace(
        spark.sql("SELECT 'a:b' AS id, 1 AS n"), partition_by=["id"]
    )
    folder = Path(store.folder.path)
    next((folder / "lost").glob("part-*")).unlink()
    next((folder / "altered").glob("part-*")).write_text("deliberately damaged")
    (folder / "joined" / "stray.parquet").write_text("put here by hand")

    audit_df = audit.audit_storage(lake).where("is_data")
    assert collect_sorted_rows(
        audit_df.where("version IS NOT NULL").select("dataset", "version", "status")
    ) == [
        ("by id", "0000000001-rebuild", audit.NEEDED),
        ("some/store", "altered", audit.ALTERED),
        ("some/store", "joined", audit.NEEDED),
        ("some/store", "joined", audit.UNRECORDED),
        ("some/store", "lost", audit.MISSING),
    ]
    assert collect_sorted_rows(audit_df.where("version IS NULL").select("status")) == [
        (audit.STAGED,)
    ]
