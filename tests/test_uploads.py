"""Every upload gets exactly one outcome and parses identically at any block size. All files are synthetic."""

import os
from collections import Counter
from itertools import product
from pathlib import Path

import pytest

from chartlake.lakehouse import run_lakehouse
from chartlake.operators.routing import QUARANTINE, SILVER
from chartlake.sources.folders import Folder
from chartlake.sources.lake import Lake
from chartlake.sources.uploads import list_files, write_files
from chartlake.stages.recovery import recover_quarantine
from chartlake.stages.routing import route_files, routed_rows, read_routing_log
from chartlake.stages.silver import load_silver
from chartlake.stages.uploads import (
    route_uploads,
    read_upload_log,
    read_upload_outcomes,
)
from chartlake.streaming.files import watch_uploads
from tests.support import data_files, get_final_plan, read_table, collect_sorted_rows


def put(lake, **files):
    for name, content in files.items():
        path = Path(lake.bronze_uploads().path, name)
        previous_mtime_ns = path.stat().st_mtime_ns if path.exists() else 0
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
        os.utime(path, ns=(previous_mtime_ns + 10**9, previous_mtime_ns + 10**9))


def test_empty_nested_hidden_and_special_character_files_are_logged(spark, lake):
    files = {
        "empty_patients.csv": "",
        "_3_patients.csv": "patient\np1\n",
        "a/b/.patients [1] %20é.gz": "patient\np2\n",
    }
    write_files(
        spark.createDataFrame(list(files.items()), "path string, content string"),
        lake.bronze_uploads(),
    )
    assert route_uploads(lake) is not None
    assert dict(read_upload_log(lake).select("path", "problem").collect()) == dict(
        zip(files, ("no_header", None, None))
    )
    assert collect_sorted_rows(load_silver(lake, "patients").select("patient")) == [
        ("p1",),
        ("p2",),
    ]

    files_before = data_files(Path(lake.root.path))
    assert (
        route_uploads(lake) is None and data_files(Path(lake.root.path)) == files_before
    )


def test_reupload_replaces_only_destinations_it_has_rows_for(spark, lake):
    original_csv = "patient,city\nold,A\nbad,\n"
    put(
        lake,
        same_patients=original_csv,
        clean_patients=original_csv,
        broken_patients=original_csv,
    )
    route_uploads(lake)
    put(
        lake,
        same_patients=original_csv,
        clean_patients="patient\nnew\n",
        broken_patients='"',
    )
    route_uploads(lake)
    remaining_df = (
        read_upload_outcomes(lake)
        .orderBy("path", "batch")
        .select("path", "silver_rows_left", "quarantine_rows_left")
    )
    assert [(path[0], *counts) for path, *counts in remaining_df.collect()] == [
        *(("b", 1, 1), ("b", 0, 0)),
        *(("c", 0, 1), ("c", 1, 0)),
        *(("s", 0, 0), ("s", 1, 1)),
    ]
    recover_quarantine(lake)
    assert sorted(row.patient for row in load_silver(lake, "patients").collect()) == [
        "bad"
    ] * 3 + ["new", "old", "old"]


@pytest.mark.parametrize("recover_between", [False, True])
def test_two_batches_produce_same_silver_regardless_of_recovery_timing(
    spark, lake, recover_between
):
    original_csv = "patient,city\nold,A\nbad,\nbad,\n"
    put(lake, **{f"in/_{index}_patients.csv": original_csv for index in range(1, 5)})
    route_uploads(lake)
    if recover_between:
        recover_quarantine(lake)
    second_batch = {
        1: "patient,city\nnew,B\n",
        2: "city,patient\n,worse\n",
        3: "",
        5: "patient\nadded\n",
    }
    put(
        lake,
        **{
            f"in/_{index}_patients.csv": content
            for index, content in second_batch.items()
        },
    )
    route_uploads(lake)
    recover_quarantine(lake)

    outcomes_df = read_upload_outcomes(lake).orderBy("path", "batch")
    assert outcomes_df.select(
        "status", "clean_rows", "quarantined_rows", "silver_rows_left"
    ).collect() == [
        *(("routed", 1, 2, 0), ("routed", 1, 0, 1)),
        *(("routed", 1, 2, 1), ("routed", 0, 1, 0)),
        *(("routed", 1, 2, 1), ("failed", 0, 0, 0)),
        ("routed", 1, 2, 1),
        ("routed", 1, 0, 1),
    ]
    patient_counts = Counter(
        row.patient for row in load_silver(lake, "patients").collect()
    )
    assert patient_counts == {"old": 3, "new": 1, "added": 1, "bad": 6, "worse": 1}


def test_identical_reupload_leaves_gold_unchanged_and_correction_replaces_recovered_rows(
    spark, lake
):
    put(lake, patients="patient\np\n")
    for values, expected_mean in (
        ("30,NA", 15.0),
        ("30,NA", 15.0),
        ("30,NA", 15.0),
        ("30,NA,NA", 10.0),
    ):
        put(
            lake,
            observations="patient,value\n"
            + "".join(f"p,{value}\n" for value in values.split(",")),
        )
        gold_df = run_lakehouse(spark, lake.root.path, allow_empty=True).gold
        assert collect_sorted_rows(gold_df) == [
            ("p", None, None, None, expected_mean, values.count(",") + 1, 0)
        ]


def test_directory_tree_is_listed_breadth_first_on_executors(spark, lake):
    names = [
        f"{top_dir}/{'deep/' * (index % 4)}_{index}"
        for top_dir in ("a", ".b", "c d")
        for index in range(40)
    ]
    put(lake, **dict.fromkeys([*names, "top"], "x"), empty="")
    Path(lake.bronze_uploads().path, "no files/either").mkdir(parents=True)
    listing_df = list_files(lake.bronze_uploads())
    assert dict(listing_df.select("path", "size").collect()) == {
        **dict.fromkeys([*names, "top"], 1),
        "empty": 0,
    }
    assert (
        len({path.rpartition("/")[0] for path in listing_df.inputFiles()})
        == 5
        < len(listing_df.inputFiles())
    )
    assert (
        "LocalTableScan" not in get_final_plan(listing_df)
        and list_files(lake.root / "absent").isEmpty()
    )


def test_run_interrupted_before_marking_replaced_rows_is_completed_on_retry(
    spark, lake, monkeypatch
):
    put(lake, patients="patient\nold\n")
    route_uploads(lake)
    put(lake, patients="patient\nnew\n")
    original_move_to = Folder.move_to

    def crash_on_replaced_log_commit(folder, target):
        if "logs/replaced" in target.path:
            raise OSError("made-up crash")
        original_move_to(folder, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Folder, "move_to", crash_on_replaced_log_commit)
        route_uploads(lake)
    assert route_uploads(lake) is None
    assert collect_sorted_rows(load_silver(lake, "patients").select("patient")) == [
        ("new",)
    ]


@pytest.mark.parametrize("block_bytes", [1, 7, 10**6])
def test_routing_log_and_rows_are_independent_of_block_size(
    spark, odd, lake, tmp_path, block_bytes
):
    bodies = [
        "".join(chars)
        for length in range(4)
        for chars in product('a,"\n\r ', repeat=length)
    ]
    contents = [
        prefix + body for prefix in ("", "\ufeff", "patient,Y\r\n") for body in bodies
    ]
    contents += [
        ",\npatient,first\np1,A\n",
        "patient\np1\n\t\np2\n",
        '\ufeff"pat\nient",é\n"é\n""😀",x',
        "\ufeff\n\na\nb",
    ]
    contents += [file["content"] for file in read_table(odd, "bronze_files")][:25]
    put(
        lake, **{f"{index}_patients": content for index, content in enumerate(contents)}
    )
    batch = route_uploads(lake, block_bytes)

    unsplit_lake = Lake.open(spark, str(tmp_path / "whole"))
    files = [
        (f"{batch}/{index}_patients", content) for index, content in enumerate(contents)
    ]
    route_files(
        spark.createDataFrame(files, "file_key string, content string"),
        unsplit_lake,
        "whole",
    )
    assert collect_sorted_rows(read_routing_log(lake)) == collect_sorted_rows(
        read_routing_log(unsplit_lake)
    )
    for side in (SILVER, QUARANTINE):
        assert collect_sorted_rows(
            routed_rows(lake, side, "patients")
        ) == collect_sorted_rows(routed_rows(unsplit_lake, side, "patients"))


def test_running_watcher_routes_and_recovers_new_uploads(spark, lake):
    stream = watch_uploads(lake, "200 milliseconds", then=recover_quarantine)
    try:
        put(lake, patients="patient\np1\nNA\n")
        for _ in range(600):
            if lake.archive("patients").batches() or stream.awaitTermination(0.2):
                break
    finally:
        stream.stop()
    assert collect_sorted_rows(load_silver(lake, "patients").select("patient")) == [
        ("Unknown",),
        ("p1",),
    ]
