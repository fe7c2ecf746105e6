"""Test that table loads are idempotent and independent of load order."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chartlake.entities import DATA_COLUMNS, ENTITIES, EXTRA_FIELDS
from chartlake.plans.bronze.headers import union_evolving_files
from chartlake.plans.bronze.landing import ingest_json_payloads
from chartlake.plans.silver.mending import recover_patient_keys
from chartlake.plans.silver.tables import compact_silver_by_month
from chartlake.plans.silver.versions import upsert_observations, upsert_patients
from chartlake.sources.feeds import read_as_silver, read_entity
from chartlake.sources.lake import BatchNameConflictError
from chartlake.stages.gold import refresh_gold
from chartlake.stages.upserts import merge_observations, merge_patients
from tests.support import (
    assert_matches_spec,
    data_files,
    query,
    collect_sorted_rows,
    write_tables,
)


@pytest.mark.parametrize(
    "merge, job, entity, key",
    [
        (merge_patients, upsert_patients, "patients", "patient"),
        (merge_observations, upsert_observations, "observations", "id"),
    ],
)
def test_merges_are_idempotent_and_order_independent(
    spark, odd, lake, merge, job, entity, key
):
    feed_df = read_entity(spark, odd, entity)
    is_late = F.col("landed_at") >= F.lit("2024-01-05").cast("timestamp_ntz")
    for batch_name, condition in (
        ("late", is_late),
        ("early", ~is_late),
        ("late", is_late),
    ):
        merge(feed_df.where(condition), lake, batch_name)
    assert (
        lake.store(f"rejected/{entity}_without_key").read().count()
        == feed_df.where(F.col(key).isNull()).count()
        > 0
    )
    assert_matches_spec(
        job, merge(feed_df.where(~is_late), lake, "early under a new name"), odd
    )


def test_gold_refresh_is_idempotent(spark, odd, lake):
    silver_dfs = [read_as_silver(spark, odd, entity) for entity in ENTITIES]
    first_result = collect_sorted_rows(refresh_gold(lake, "load", *silver_dfs))
    assert collect_sorted_rows(refresh_gold(lake, "load", *silver_dfs)) == first_result


def test_union_preserves_columns_from_all_batches(spark, odd, lake):
    union_evolving_files(spark, odd, lake.root.path)
    source_columns = {
        name
        for (name,) in query(
            odd, "SELECT name FROM file_cells WHERE entity = 'patients'"
        )
    }
    dataset = lake.store("bronze/patient_files")
    assert len(dataset.batches()) == 2
    extra_columns = {
        name for row in dataset.read().collect() for name in row[EXTRA_FIELDS] or ()
    }
    assert extra_columns == source_columns - set(DATA_COLUMNS["patients"])


def test_single_key_upsert_writes_only_that_key_without_rewriting_files(
    spark, generated, lake
):
    root = Path(lake.root.path)
    observations_df = read_entity(spark, generated, "observations")
    silver_dfs = [read_as_silver(spark, generated, entity) for entity in ENTITIES]
    merge_observations(observations_df, lake, "all")
    refresh_gold(lake, "all", *silver_dfs)
    files_before = data_files(root)

    original_df = (
        observations_df.join(silver_dfs[0].select("patient"), "patient", "left_semi")
        .dropna()
        .orderBy("id")
        .limit(1)
    )
    corrected_df = original_df.withColumns(
        {"value": F.lit("7"), "landed_at": F.lit("2030-01-01").cast("timestamp_ntz")}
    )
    current_df = merge_observations(corrected_df, lake, "one")
    gold_df = refresh_gold(
        lake, "one", silver_dfs[0].limit(0), corrected_df, silver_dfs[2].limit(0)
    )

    files_after = data_files(root)
    assert files_before.items() <= files_after.items()
    assert (
        sum(
            spark.read.parquet(str(root / path)).count()
            for path in files_after.keys() - files_before.keys()
        )
        < 10
    )
    assert [
        row.value
        for row in current_df.where(F.col("id") == original_df.first().id).collect()
    ] == ["7"]
    assert {
        row.patient_id for row in gold_df.where("change != 'unchanged'").collect()
    } == {original_df.first().patient}


def test_different_data_requires_new_batch_name(spark, lake, tmp_path):
    first_dir, second_dir = (
        write_tables(tmp_path / key, patients=[{"patient": key}]) for key in ("a", "bb")
    )
    for _ in range(2):
        assert upsert_patients(spark, first_dir, lake.root.path).count() == 1
    with pytest.raises(BatchNameConflictError):
        upsert_patients(spark, second_dir, lake.root.path)
    assert (
        upsert_patients(spark, second_dir, lake.root.path, batch="second").count() == 2
    )


def test_rejected_payloads_and_rekeyed_observations_are_stored_separately(
    spark, odd, lake
):
    payloads_df = ingest_json_payloads(spark, odd, lake.root.path)
    assert collect_sorted_rows(
        lake.store("rejected/payloads").read()
    ) == collect_sorted_rows(payloads_df.where("status = 'rejected'"))
    recovered_df = recover_patient_keys(spark, odd, lake.root.path).where(
        "outcome = 'recovered'"
    )
    rekeyed_df = lake.table("silver/observations/rekeyed").read()
    assert collect_sorted_rows(
        rekeyed_df.select("id", "patient")
    ) == collect_sorted_rows(recovered_df.select("id", "recovered_patient"))


def test_compaction_writes_one_file_per_small_month_partition(spark, odd, lake):
    months = compact_silver_by_month(spark, odd, lake.root.path).collect()
    compacted_files = data_files(
        Path(lake.table("silver/observations/by_month").current().path)
    )
    assert sorted(path.parent.name for path in compacted_files) == sorted(
        f"month={row.month}" for row in months
    )


@pytest.mark.parametrize("name", ["", "_hidden", ".hidden", "2024/01", "12:30"])
def test_rejects_batch_names_that_readers_cannot_discover(spark, lake, name):
    for write in (
        lake.store("rows").append,
        lake.table("whole").replace,
        lake.merged("keyed", ["id"], None).add,
    ):
        with pytest.raises(ValueError, match="cannot name a batch"):
            write(spark.range(1), name)
    assert not lake.root.exists()


def test_glob_characters_in_batch_names_are_treated_literally(spark, lake):
    store = lake.store("rows")
    table = lake.table("whole")
    for row_count, name in enumerate(["trial1", "trial*", "trial[1]"], 1):
        store.append(spark.range(row_count), name)
        replaced_df = table.replace(spark.range(row_count), name)
        assert (
            store.read(name).count()
            == replaced_df.count()
            == table.read().count()
            == row_count
        )
