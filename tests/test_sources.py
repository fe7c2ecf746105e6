from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartlake.sources.catalog import register_table
from chartlake.sources.scans import scan_csv, scan_csv_inferred, scan_parquet
from chartlake.sources.scratch import (
    CHECKPOINT_SETTING,
    iterate_until_converged,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from chartlake.sources.stores import CSV, append_split
from chartlake.stages.landing import land_batch, land_batches
from tests.support import collect_sorted_rows


def test_csv_batch_round_trips_special_characters(spark, lake):
    # Synthetic values: every sequence of up to three characters that may need special handling in CSV.
    values = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product('a",\n\r\\ \t\0#\ufeff😀', repeat=size)
    ]
    df = spark.createDataFrame(
        [(value, value[::-1]) for value in values] + [(None, None)],
        "`a.b` string, `c, d` string",
    )
    store = lake.store("texts", CSV)
    store.append(df, "one")
    assert store.read().columns == ["a.b", "c, d"]
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(df)


def test_csv_scan_unions_files_by_column_name_and_records_source_file(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b,c\n1,2,3\n")
    (tmp_path / "two.csv").write_text('x,A\n4,"say ""hi"""\n')
    (tmp_path / "none.csv").write_text("")
    df = scan_csv(
        spark,
        *(str(tmp_path / name) for name in ("one.csv", "two.csv", "none.csv")),
        lineage="origin",
    )
    result = df.select("a", "b", "c", "x", F.substring_index("origin", "/", -1))
    assert collect_sorted_rows(result) == [
        ("1", "2", "3", None, "one.csv"),
        ('say "hi"', None, None, "4", "two.csv"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_csv_scan_detects_line_ending(spark, tmp_path, line_end):
    (tmp_path / "one.csv").write_bytes(
        line_end.join(["\ufeffa,b", "1,2", '3,"x\r\ny\n"', ""]).encode()
    )
    df = scan_csv(spark, str(tmp_path / "one.csv"))
    assert (df.columns, collect_sorted_rows(df)) == (
        ["a", "b"],
        [("1", "2"), ("3", "x\r\ny\n")],
    )


def test_long_csv_header_is_not_truncated(spark, tmp_path):
    column_names = [f"{'é' * 50}{index}" for index in range(100)]
    (tmp_path / "wide.csv").write_text(
        ",".join(column_names) + "\n1\n", encoding="utf-8"
    )
    assert scan_csv(spark, str(tmp_path / "wide.csv")).columns == column_names


def test_schema_inference_picks_narrowest_types(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "whole,real,flag,mixed,none\n1,1,true,1,NA\nNULL,2.5,FALSE,x,\n"
    )
    df = scan_csv_inferred(spark, str(tmp_path / "one.csv"))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert collect_sorted_rows(df) == [
        (1, 1.0, True, "1", None),
        (None, 2.5, False, "x", None),
    ]


def test_scan_returns_none_for_missing_or_empty_path_and_raises_on_corrupt_file(
    spark, tmp_path
):
    for scan in (scan_csv, scan_parquet):
        assert scan(spark, str(tmp_path / "absent")) is None
        assert scan(spark, str(tmp_path)) is None
    (tmp_path / "part-0.parquet").write_text("deliberately not Parquet")
    with pytest.raises(Exception, match="CANNOT_READ_FILE_FOOTER|FAILED_READ_FILE"):
        scan_parquet(spark, str(tmp_path))


def test_store_merges_schemas_and_appends_idempotently(spark, lake):
    store = lake.store("rows")
    assert store.read() is None and store.read_as("k int").count() == 0
    store.append(spark.sql("SELECT 1 AS k"), "first")
    store.append(spark.sql("SELECT 2 AS k, 3 AS z"), "second")
    store.append(spark.sql("SELECT 9 AS k"), "first")
    assert collect_sorted_rows(store.read()) == [(1, None), (2, 3)]


def test_append_split_skips_empty_outputs_and_resumes_partial_write(spark, lake):
    stores = {route: lake.store(route) for route in ("even", "odd", "never")}
    route_col = F.when(F.col("id") % 2 == 0, "even").otherwise("odd")
    stores["even"].append(spark.range(0, 4, 2), "batch")
    append_split(spark.range(4), route_col, stores, "batch")
    assert (
        collect_sorted_rows(stores["even"].read()),
        collect_sorted_rows(stores["odd"].read()),
    ) == ([(0,), (2,)], [(1,), (3,)])
    assert not stores["never"].folder.exists()


def test_failed_replace_keeps_previous_version(spark, lake):
    table = lake.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(5).where(F.assert_true(F.col("id") < 4).isNull()))
    assert table.read().count() == 2
    assert table.replace(spark.range(3)).count() == table.read().count() == 3


def test_update_is_idempotent_per_load_id(spark, lake):
    table = lake.table("numbers")
    for load_id in ("a-1", "b", "a-1"):
        table.update(
            load_id,
            lambda current_df: (
                spark.range(1)
                if current_df is None
                else current_df.union(spark.range(1))
            ),
        )
    assert (table.loads(), table.read().count()) == (["a-1", "b"], 2)


@pytest.mark.parametrize("database", [None, "default"])
def test_reregistering_table_updates_catalog_definition(spark, lake, database):
    table = lake.table("numbers")
    name = f"numbers_in_{database}"
    for query in ("SELECT 1 AS a", "SELECT 2 AS a, 3 AS b"):
        table.replace(spark.sql(query))
        register_table(table, name, database)
    assert collect_sorted_rows(spark.sql(f"SELECT a, b FROM {name}")) == [(2, 3)]


def test_landing_skips_missing_or_empty_tables_and_never_overwrites(spark, lake):
    df = spark.sql("SELECT 'NA' AS patient")
    landed_batches = land_batches(
        {"patients": df, "observations": df.limit(0), "encounters": None}, lake, 17
    )
    assert landed_batches == {
        "patients": "17_patients.csv"
    } and lake.bronze_batches().batches() == ["17_patients.csv"]
    with pytest.raises(FileExistsError):
        land_batch(spark.sql("SELECT 'other' AS patient"), lake, "patients", 17)
    assert collect_sorted_rows(lake.bronze_batches().read()) == [("NA",)]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = Path(get_checkpoint_folder(spark).path.removeprefix("file:"))
    (file_uri,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert checkpoint_dir in Path(file_uri.removeprefix("file://")).parents


def test_scratch_scope_deletes_only_its_own_temporary_tables(spark, lake):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_df = materialize(spark.range(2))
        lake.store("kept").append(scoped_df, "one")
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in scoped_df.inputFiles()
    )
    assert (unscoped_df.count(), lake.store("kept").read().count()) == (1, 2)


def test_iteration_retains_only_final_checkpoint(spark):
    checkpoint_files = []

    def has_converged(df):
        checkpoint_files.extend(
            Path(file.removeprefix("file://")) for file in df.inputFiles()
        )
        return df.first().id == 2

    assert (
        iterate_until_converged(
            spark.range(1, numPartitions=1),
            lambda df: df.selectExpr("id + 1 AS id"),
            has_converged,
        ).count()
        == 1
    )
    assert [file.exists() for file in checkpoint_files] == [False, False, True]


def test_version_with_unexpected_row_count_is_not_committed(spark, lake):
    with pytest.raises(RuntimeError, match="2 rows instead of 3"):
        lake.table("numbers").replace(spark.range(2), expected_rows=3)
    assert lake.table("numbers").read() is None


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
