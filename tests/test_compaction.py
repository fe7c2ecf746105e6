"""Test that compaction changes only a store's file layout and is transparent to readers and writers."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartlake.entities import DATA_COLUMNS
from chartlake.sources.feeds import read_feed
from chartlake.sources.folders import Folder
from chartlake.stages.compaction import compact_silver
from chartlake.stages.gold import silver_version
from chartlake.stages.recovery import read_recovery_log
from chartlake.stages.retention import expire
from chartlake.stages.silver import build_silver_per_upload, load_silver, silver_rows
from tests.support import (
    data_files,
    collect_sorted_rows,
    run_with_injected_failures,
    make_string_df,
    write_tables,
)


def test_compaction_reduces_input_files_and_ignores_replayed_batches(spark, lake):
    store = lake.recovered("patients")
    for i in range(1000):
        (batch_dir := Path(store.folder.path, f"batch-{i}")).mkdir(parents=True)
        pq.write_table(pa.table({"patient": [f"p{i}"]}), batch_dir / "part-0.parquet")
    version = silver_version(lake)
    assert (
        compact_silver(lake) == {store.path: (1000, 1000, 1)}
        and silver_version(lake) == version
    )

    # Once a lifecycle rule deletes a batch's folder, the index is the only record of that batch name.
    shutil.rmtree(Path(store.folder.path, "batch-7"))
    for batch in ("batch-7", "batch-8", "newer"):
        store.append(make_string_df(spark, "patient", ["again"]), batch)
    silver_df = load_silver(lake, "patients")
    assert (
        len(silver_df.inputFiles()) == 2
        and silver_df.count() == len(store.batches()) == 1001
    )
    selected_df = silver_rows(lake, "patients", "batch-7", "newer", "absent")
    assert collect_sorted_rows(selected_df.select("patient")) == [("again",), ("p7",)]


def test_compaction_skips_large_files_and_recompacts_small_outputs(spark, lake):
    store = lake.store("numbers")
    target_bytes = 60_000

    def append_batch(batch, n_rows):
        store.append(
            spark.range(n_rows, numPartitions=1).select(
                F.xxhash64("id", F.lit(batch)).alias("n")
            ),
            batch,
        )

    append_batch("large", 10_000)
    for batch in "ab":
        append_batch(batch, 10)
    assert store.compact(target_bytes) == (2, 3, 2) and store.compact(target_bytes) == (
        0,
        2,
        2,
    )
    for batch in "cdefgh":
        append_batch(batch, 2000)
    expected = collect_sorted_rows(store.read())
    assert store.compact(target_bytes) == (6, 8, 3) and store.compact(target_bytes) == (
        0,
        3,
        3,
    )

    assert expire(lake).files == 9 and collect_sorted_rows(store.read()) == expected
    file_sizes = {
        path: Path(store.folder.path, path).stat().st_size
        for path in data_files(Path(store.folder.path))
    }
    assert sorted(path.parts[0] for path in file_sizes) == [
        "_merged",
        "_merged",
        "large",
    ]
    assert all(
        target_bytes / 2 < size < 2 * target_bytes for size in file_sizes.values()
    )


def test_reads_are_consistent_before_during_and_after_compaction(
    spark, lake, monkeypatch
):
    store = lake.clean("other")
    original_move = Folder.move_to
    for i, text in enumerate(['"quoted",\r\n and broken', " padded ", "é"]):
        store.append(
            make_string_df(spark, " ".join(store.schema.names), [text, None, "upload"]),
            f"batch {i}%",
        )
    snapshot_df = store.read()
    expected = collect_sorted_rows(snapshot_df)

    def read_and_crash(folder, target):
        assert collect_sorted_rows(store.read()) == expected
        raise OSError("made-up crash")

    def append_then_move(folder, target):
        monkeypatch.setattr(Folder, "move_to", original_move)
        store.append(snapshot_df, "meanwhile")
        original_move(folder, target)

    monkeypatch.setattr(Folder, "move_to", read_and_crash)
    with pytest.raises(OSError, match="made-up crash"):
        store.compact()
    assert collect_sorted_rows(store.read()) == expected
    monkeypatch.setattr(Folder, "move_to", append_then_move)
    assert store.compact().batches == 3 and collect_sorted_rows(snapshot_df) == expected
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(
        snapshot_df.union(snapshot_df)
    )
    assert collect_sorted_rows(store.read("batch 1%")) == [(" padded ", None, "upload")]


def test_uploads_with_arbitrary_names_are_stored_exactly_once_across_crashes_and_replays(
    spark, lake, tmp_path
):
    file_names = ["", "_hidden", "a/b", "a_b", "é" * 300]
    complete_record = dict.fromkeys(DATA_COLUMNS["patients"], "x")
    rows = [
        {**record, "source_file": name}
        for name in file_names
        for record in (complete_record, {"patient": "p"})
    ]
    raw_dfs = {
        "patients": read_feed(
            spark, write_tables(tmp_path / "raw", patients=rows), "patients"
        )
    }
    assert (
        run_with_injected_failures(
            lambda: build_silver_per_upload(raw_dfs, lake), commits_per_run=4
        )
        == 6
    )
    compact_silver(lake)
    expire(lake)
    files_before = data_files(Path(lake.root.path, "silver"))
    build_silver_per_upload(raw_dfs, lake)

    assert (
        data_files(Path(lake.root.path, "silver")) == files_before
        and len(files_before) == 2
    )
    assert collect_sorted_rows(
        load_silver(lake, "patients").groupBy("city").count()
    ) == [("Unknown", 5), ("x", 5)]
    assert (
        len(lake.clean("patients").batches())
        == read_recovery_log(lake).where("recovered_rows = 1").count()
        == 5
    )
