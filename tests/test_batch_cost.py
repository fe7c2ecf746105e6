"""Test that the cost of an incremental load scales with batch size, not lake size. All data is synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from chartlake.entities import ENTITIES
from chartlake.operators.joins import MAX_IN_FILTER_KEYS
from chartlake.operators.reports import count_by_tier
from chartlake.operators.summary import GOLD_COLUMNS, add_figures, build_patient_360
from chartlake.sources import tables
from chartlake.sources.feeds import read_feed
from chartlake.sources.tables import BucketedTable, IndexedTable
from chartlake.stages import gold
from chartlake.stages.arrivals import route_arrivals, waiting_arrivals
from chartlake.stages.compaction import compact_silver
from chartlake.stages.gold import (
    gold_tier_state,
    read_live_gold,
    live_gold_table,
    refresh_gold,
)
from chartlake.stages.recovery import recover_quarantine
from chartlake.stages.routing import (
    route_and_count,
    route_files,
    read_routing_log,
    get_routing_table,
)
from chartlake.stages.silver import silver_rows
from chartlake.stages.withdrawal import withdraw
from tests.support import (
    crash_on_reaching,
    get_final_plan,
    query,
    collect_sorted_rows,
    count_rows_read,
    run_with_injected_failures,
    settings,
    make_string_df,
)

FILE_CONTENT = "patient\np\n"


def route_test_arrivals(lake, batch, *rows):
    route_arrivals(make_string_df(lake.spark, "file_key content", *rows), lake, batch)


def make_silver_dfs(spark, patients=(), values=(), encounters=()):
    patients_df = make_string_df(
        spark, "patient first last gender", *((key, "A", "B", "X") for key in patients)
    )
    return (
        patients_df,
        make_string_df(spark, "patient value", *values),
        make_string_df(spark, "patient", *zip(encounters)),
    )


def test_arrival_event_read_cost_does_not_grow_with_batch_count(spark, lake, tmp_path):
    def measure_event_cost(key):
        route_test_arrivals(lake, f"{key}-landed", (key, FILE_CONTENT))
        return count_rows_read(
            spark,
            tmp_path,
            lambda: route_test_arrivals(lake, f"{key}-announced", (key, None)),
        )

    baseline_cost = measure_event_cost("50_first_patients")
    keys = [f"{i}_old_patients" for i in range(2000)]
    route_test_arrivals(lake, "notices", *((key, None) for key in keys))
    route_test_arrivals(lake, "files", *((key, FILE_CONTENT) for key in keys))
    log_df = spark.createDataFrame(
        get_routing_table(lake).read().limit(100).toArrow()
    ).coalesce(1)
    for batch in range(100):
        get_routing_table(lake).add(
            log_df.withColumn("file_key", F.concat("file_key", F.lit(batch))),
            f"old-{batch}",
        )

    assert measure_event_cost("50_last_patients") <= baseline_cost + 5 < 50
    assert (
        read_routing_log(lake).count() == 12_002
        and waiting_arrivals(lake).read().isEmpty()
    )
    assert (
        sum(
            spark.read.parquet(path).count()
            for path in waiting_arrivals(lake).read().inputFiles()
        )
        <= 2
    )


def test_withdrawal_reads_only_its_batch_and_matching_pages_of_compacted_silver(
    spark, lake, tmp_path
):
    def load_batch(batch, **files):
        route_files(
            make_string_df(spark, "file_key content", *files.items()), lake, batch
        )
        recover_quarantine(lake)
        refresh_gold(
            lake, batch, *(silver_rows(lake, entity, batch) for entity in ENTITIES)
        )

    history_csv = "patient,value\n" + "".join(
        f"p{i % 200},{i % 2 * 30 or ''}\n" for i in range(20_000)
    )
    load_batch("one", listed_patients="patient\np7\n", old_observations=history_csv)
    load_batch("two", newer_observations=history_csv)
    compact_silver(lake)
    load_batch("three", trial_observations="patient,value\np7,\np7,1000\n")

    rows_read = count_rows_read(
        spark,
        tmp_path,
        lambda: withdraw(
            lake, make_string_df(spark, "file_key", ["trial_observations"]), "t"
        ),
    )
    assert collect_sorted_rows(
        read_live_gold(lake).select("avg_vital_value", "total_observations")
    ) == [(30.0, 200)]
    assert rows_read < 2000


def test_bloom_filter_skips_missing_key_and_statistics_prune_scan_for_existing_key(
    spark, lake, tmp_path
):
    table = IndexedTable(lake.root, "log", ["key"])
    table.add(
        spark.range(0, 200_000, 2, 1).select(
            F.format_string("%06d", "id").alias("key")
        ),
        "even",
    )

    def measure_lookup_cost(key):
        return count_rows_read(
            spark,
            tmp_path,
            table.read_matching(make_string_df(spark, "key", [key])).collect,
        )

    assert measure_lookup_cost("100001") == 0 < measure_lookup_cost("100002") <= 512


def test_key_lookup_prunes_buckets_and_does_not_shuffle_stored_rows(spark, lake):
    table = BucketedTable(
        lake.root / "the clinic's 100%", "totals", ["patient"], add_figures
    )
    for batch, size in (("all", 5000), ("few", 10)):
        table.add(
            spark.range(size).selectExpr("concat('p', id) AS patient", "1L AS visits"),
            batch,
        )
    single_key_df = table.read_matching(make_string_df(spark, "patient", ["p7"]))
    assert collect_sorted_rows(single_key_df) == [
        ("p7", 2)
    ] and "SelectedBucketsCount: 1 out of" in get_final_plan(single_key_df)
    assert "Exchange" not in get_final_plan(single_key_df) + get_final_plan(
        table.read()
    )

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
        },
    ):
        multi_key_df = table.read_matching(
            spark.range(2 * MAX_IN_FILTER_KEYS).selectExpr("concat('p', id) AS patient")
        )
        stored_side_plan = get_final_plan(multi_key_df).partition("FileScan")[0]
    assert (
        "SortMergeJoin" in stored_side_plan
        and "Exchange" not in stored_side_plan
        and multi_key_df.count() == 2 * MAX_IN_FILTER_KEYS
    )
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if re.fullmatch("chartlake_.{32}", entry.name)
    ]


def test_bucket_count_grows_with_table_size(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_BUCKET", 10)
    table = BucketedTable(lake.root, "totals", ["patient"], add_figures)
    n_rows = 20 * spark._sc.defaultParallelism
    for i, size in enumerate((n_rows, n_rows, 1, 1)):
        table.add(
            spark.range(size).selectExpr("concat('p', id) AS patient", "1L AS visits"),
            f"load-{i}",
        )
    single_key_df = table.read_matching(make_string_df(spark, "patient", ["p0"]))
    assert collect_sorted_rows(single_key_df) == [
        ("p0", 4)
    ] and f"1 out of {n_rows // 5}" in get_final_plan(single_key_df)
    assert collect_sorted_rows(table.before("load-2").read_matching(single_key_df)) == [
        ("p0", 2)
    ]


def test_single_key_load_reads_fraction_of_gold_and_updates_tier_counts(
    spark, lake, tmp_path
):
    keys = [f"p{i}" for i in range(20_000)]
    refresh_gold(
        lake, "all", *make_silver_dfs(spark, keys, [(key, "12") for key in keys])
    )
    rows_read = count_rows_read(
        spark,
        tmp_path,
        lambda: refresh_gold(
            lake, "one", *make_silver_dfs(spark, values=[("p7", "40")])
        ),
    )
    # Expect to read one bucket of the aggregates table and one bucket of Gold.
    assert rows_read < 2.2 * len(keys) / spark.sparkContext.defaultParallelism
    counts_df = gold_tier_state(lake).tier_counts.read()
    assert collect_sorted_rows(counts_df) == [
        ("1. Critical High (>25)", 1),
        ("4. Low (10-14)", 19_999),
    ]


def test_tier_counts_match_full_recompute_after_crash_at_each_commit(spark, lake):
    loads = [
        (["a", "a", "b", None], [("a", "30"), ("c", "17"), (None, "99")], ["b"]),
        (["c", "a"], [("a", "10"), ("b", "text")], []),
        ([], [("a", "-40"), ("b", "11")], ["c"]),
    ]
    for i, load in enumerate(loads):
        assert (
            run_with_injected_failures(
                lambda: refresh_gold(lake, f"load-{i}", *make_silver_dfs(spark, *load))
            )
            == 2
        )
        assert collect_sorted_rows(
            gold_tier_state(lake).tier_counts.read()
        ) == collect_sorted_rows(count_by_tier(read_live_gold(lake)))
    combined_dfs = make_silver_dfs(spark, *(sum(parts, []) for parts in zip(*loads)))
    assert collect_sorted_rows(
        read_live_gold(lake).select(*GOLD_COLUMNS)
    ) == collect_sorted_rows(build_patient_360(*combined_dfs))


def test_unfinished_load_blocks_later_loads(spark, lake):
    first_dfs = make_silver_dfs(spark, ["a"], [("a", "30")])
    second_dfs = make_silver_dfs(spark, values=[("a", "10")])
    with crash_on_reaching(f"{gold.LIVE_SUMMARY_TABLE}/"):
        refresh_gold(lake, "first", *first_dfs)
    with pytest.raises(gold.UnfinishedLoadError, match="run the load first again"):
        refresh_gold(lake, "second", *second_dfs)
    refresh_gold(lake, "first", *first_dfs)
    assert refresh_gold(lake, "second", *second_dfs).first().avg_vital_value == 20.0


def test_hot_key_rows_are_salted_across_buckets_and_all_updated(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(gold, "ROWS_PER_SLOT", 100)
    refresh_gold(lake, "first", *make_silver_dfs(spark, ["hot"] * 3000))
    refresh_gold(lake, "more", *make_silver_dfs(spark, ["hot"] * 950 + ["other"]))
    gold_df = refresh_gold(
        lake, "value", *make_silver_dfs(spark, values=[("hot", "21")])
    )
    changes_df = gold_df.groupBy("avg_vital_value", "change").count()
    assert collect_sorted_rows(changes_df) == [
        (0.0, "unchanged", 1),
        (21.0, "updated", 3950),
    ]
    assert (
        live_gold_table(lake)
        .read()
        .groupBy("slot")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 150
    )


def test_route_and_count_scans_once_and_is_idempotent(spark, odd, lake, tmp_path):
    encounters_df = read_feed(spark, odd, "encounters").drop("source_file", "landed_at")
    count_dfs = []
    expected = query(
        odd,
        "SELECT count(*), count_if(NOT quarantined), count_if(quarantined) FROM encounter_rows",
    )
    for _ in range(2):
        rows_read = count_rows_read(
            spark,
            tmp_path,
            lambda: count_dfs.append(
                route_and_count(encounters_df, lake, "encounters", "one")
            ),
        )
        assert (
            collect_sorted_rows(count_dfs[-1]) == expected
            and rows_read == expected[0][0]
        )
    stored_counts = (
        get_store("encounters").read().count()
        for get_store in (lake.clean, lake.quarantine)
    )
    assert tuple(stored_counts) == expected[0][1:]
    assert collect_sorted_rows(
        route_and_count(encounters_df.limit(0), lake, "encounters", "none")
    ) == [(0, 0, 0)]
