"""Per-task memory use and input size do not grow with table size. All rows are synthetic."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartlake.entities import DATA_COLUMNS, SOURCE_FILE
from chartlake.jobs import discover_jobs
from chartlake.operators.routing import SILVER
from chartlake.plans.silver.tables import drop_duplicate_rows
from chartlake.session import MAX_FILE_WRITERS_SETTING
from chartlake.sources.folders import Folder
from chartlake.sources.manifests import is_intact
from chartlake.sources.stores import Dataset
from chartlake.sources.uploads import BLOCK_BYTES, list_files, read_blocks, write_files
from chartlake.stages.compaction import compact_silver
from chartlake.stages.removal import remove_uploads
from chartlake.stages.routing import route_and_count, route_files, route_table
from tests.support import (
    data_files,
    collect_sorted_rows,
    count_rows_read,
    settings,
    make_string_df,
    collect_task_metrics,
    write_tables,
)


def observations(spark, n_rows, n_partitions):
    """Generate fully populated rows of about 200 bytes each, spread over 1,000 patients and 10 uploads."""
    column_exprs = {name: F.lit(name * 5) for name in DATA_COLUMNS["observations"]}
    column_exprs |= {
        "id": F.col("id").cast("string"),
        "patient": F.format_string("p%d", F.col("id") % 1000),
    }
    column_exprs[SOURCE_FILE] = F.format_string("upload-%d", F.col("id") % 10)
    return spark.range(n_rows, numPartitions=n_partitions).withColumns(column_exprs)


def checksum(df):
    return collect_sorted_rows(df.agg(F.count("*"), F.sum(F.hash(*df.columns))))


def max_task_bytes_read(tasks):
    shuffle_bytes = (task["Shuffle Read Metrics"]["Local Bytes Read"] for task in tasks)
    return max(*shuffle_bytes, *(task["Input Metrics"]["Bytes Read"] for task in tasks))


def test_single_file_compaction_distributes_reads_across_tasks(spark, lake, tmp_path):
    route_table(observations(spark, 200_000, 8), lake, "observations", "all")
    store = lake.clean("observations")
    checksum_before = checksum(store.read())
    total_bytes = sum(size for _, size in store.folder.data_files())

    tasks = collect_task_metrics(spark, tmp_path, lambda: compact_silver(lake))
    assert max_task_bytes_read(tasks) < 0.6 * total_bytes
    assert (
        checksum(store.read()) == checksum_before
        and len(store.read().inputFiles()) == 1
    )
    assert store.compact(key="patient") == (0, 1, 1) and not data_files(
        Path(lake.root.path, "_staging")
    )
    assert (
        200
        <= count_rows_read(
            spark, tmp_path, store.read().where("patient = 'p7'").collect
        )
        <= 2048
    )


def test_deduplication_does_not_buffer_input_splits(spark, lake, tmp_path):
    df = observations(spark, 60_000, 1).withColumn(
        "id", F.least(F.col("id").cast("long"), F.lit(50_000))
    )
    df = df.withColumns({"id": F.col("id").cast("string"), "patient": F.lit("p")})
    df.withColumn("landed_at", F.expr("TIMESTAMP_NTZ '2024-01-01'")).write.parquet(
        f"{tmp_path}/observations.parquet"
    )

    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        tasks = collect_task_metrics(
            spark,
            tmp_path,
            lambda: drop_duplicate_rows(spark, str(tmp_path), lake.root.path),
        )
    scan_tasks = [task for task in tasks if task["Input Metrics"]["Records Read"]]
    assert scan_tasks and all(task["Peak Execution Memory"] == 0 for task in scan_tasks)
    deduplicated_df = lake.table("silver/observations/deduplicated").read()
    assert sorted(collect_sorted_rows(deduplicated_df.groupBy("copies").count())) == [
        (1, 50_000),
        (10_000, 1),
    ]


def test_skewed_duplicates_are_counted_across_multiple_tasks(spark, lake, tmp_path):
    observations(spark, 80_000, 8).select("code").write.parquet(
        f"{tmp_path}/observations.parquet"
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with settings(spark, small_partition_conf):
        tasks = collect_task_metrics(
            spark,
            tmp_path,
            lambda: drop_duplicate_rows(spark, str(tmp_path), lake.root.path),
        )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        <= 40_000
    )
    assert collect_sorted_rows(
        lake.table("silver/observations/deduplicated").read().select("copies")
    ) == [(80_000,)]


def test_routing_with_default_conf_buffers_no_rows_and_leaves_conf_unchanged(
    spark, lake, tmp_path
):
    df = observations(spark, 1000, 1).withColumn(
        "units", F.when(F.col("id").cast("long") % 4 > 0, "kg")
    )
    counts = []
    with settings(spark, {MAX_FILE_WRITERS_SETTING: "0"}):
        tasks = collect_task_metrics(
            spark,
            tmp_path,
            lambda: counts.append(route_and_count(df, lake, "observations", "a")),
        )
        assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == "0"
    assert max(task["Peak Execution Memory"] for task in tasks) == 0
    assert collect_sorted_rows(counts[0].select("clean_rows", "quarantined_rows")) == [
        (750, 250)
    ]
    assert [
        get_store("observations").read().count()
        for get_store in (lake.clean, lake.quarantine)
    ] == [750, 250]


def test_small_batches_add_no_tasks_and_few_jvm_calls(spark, lake, tmp_path):
    store = lake.recovered("patients")
    gateway_client = spark.sparkContext._gateway._gateway_client
    staging = store.staging_folder()
    staged = {f"batch-{index}": staging / str(index) for index in range(300)}
    for batch, folder in staged.items():
        Path(folder.path).mkdir()
        pq.write_table(pa.table({"patient": [batch]}), f"{folder.path}/part-0.parquet")

    with patch.object(
        gateway_client, "send_command", wraps=gateway_client.send_command
    ) as send_command_spy:
        store.commit(staged)
    assert send_command_spy.call_count < 5 * len(staged) and all(
        is_intact(store.folder / batch) for batch in staged
    )
    assert (
        len(collect_task_metrics(spark, tmp_path, store.located))
        <= spark.sparkContext.defaultParallelism
    )
    assert (
        store.located().sparkSession is spark
        and store.located().where("patient = _batch").count() == 300
    )


def test_folder_behaves_the_same_on_local_and_hadoop_filesystems(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.share.link./in", tmp_path.as_uri()
    )
    roots = Folder(spark, "viewfs://share/in"), Folder(spark, f"file:{tmp_path}")
    for write_root, subdir in zip(roots, ("a 100%", "b")):
        for name in ("data", "_hidden", "inner/data"):
            (write_root / "staged" / name).write_lines(["é"])
        (write_root / "staged").move_to(write_root / "lake" / subdir)
        with pytest.raises(FileExistsError):
            (write_root / "lake" / subdir / "inner").move_to(
                write_root / "lake" / subdir
            )
        for folder in (root / "lake" / subdir for root in roots):
            assert folder.names(hidden=True) == [
                "_hidden",
                "data",
                "inner",
            ] and folder.names() == ["data", "inner"]
            assert (
                dict(folder.data_files()) == {"data": 3, "inner/data": 3}
                and (folder / "data").read_text() == "é\n"
            )
            assert (
                not (folder / "absent").exists() and (folder / "absent").names() == []
            )


def test_uploads_are_parsed_and_partitioned_by_entity_without_sorting(
    spark, lake, tmp_path
):
    contents = {
        name: f"patient,value\n{name},{'1' * 400_000}\n"
        for name in (*DATA_COLUMNS, "devices")
    }
    write_files(
        make_string_df(spark, "path content", *contents.items()).coalesce(1),
        lake.bronze_uploads(),
    )
    listing_df = list_files(lake.bronze_uploads()).withColumn("file_key", F.col("path"))
    blocks_df = read_blocks(listing_df, lake.bronze_uploads(), BLOCK_BYTES, 1)
    files_df = blocks_df.select("file_key", F.col("text").alias("content"))
    assert dict(collect_sorted_rows(files_df)) == contents

    with settings(spark, {MAX_FILE_WRITERS_SETTING: "0"}):
        tasks = collect_task_metrics(
            spark, tmp_path, lambda: route_files(files_df, lake, "all")
        )
    parse_task = next(
        task for task in tasks if task["Output Metrics"]["Records Written"]
    )
    assert (
        parse_task["Output Metrics"]["Records Written"],
        parse_task["Peak Execution Memory"],
    ) == (4, 0)


def test_upload_purge_distributes_reads_across_tasks(spark, lake, tmp_path):
    df = observations(spark, 200_000, 8)
    route_table(df, lake, "observations", "all")
    remove_uploads(
        lake,
        make_string_df(spark, "batch file_key side", ["all", "upload-3", SILVER]),
        "trial",
    )
    store = replace(lake.clean("observations"), deletes=None)
    total_bytes = sum(size for _, size in store.folder.data_files())

    assert (
        max_task_bytes_read(
            collect_task_metrics(
                spark, tmp_path, lambda: compact_silver(lake, purge=True)
            )
        )
        < 0.6 * total_bytes
    )
    columns = DATA_COLUMNS["observations"]
    assert checksum(store.read().select(*columns)) == checksum(
        df.where("id % 10 != 3").select(*columns)
    )


ROUTING_JOBS = [
    "expire_replaced_data",
    "reconcile_layers",
    "silver_observations",
    "gold_patient_360",
    "lakehouse_with_payloads",
]


@pytest.mark.parametrize("name", ROUTING_JOBS)
def test_routing_job_enables_concurrent_file_writers_with_default_conf(
    spark, tmp_path, name
):
    tables = {
        entity: [dict.fromkeys(columns, "1")]
        for entity, columns in DATA_COLUMNS.items()
    }
    original_write_staged = Dataset.write_staged
    writer_limits = []

    def spy_write_staged(store, df, file_format="parquet", partition_by=()):
        if "_side" in partition_by:
            writer_limits.append(
                int(df.sparkSession.conf.get(MAX_FILE_WRITERS_SETTING))
            )
        return original_write_staged(store, df, file_format, partition_by)

    with settings(spark, {MAX_FILE_WRITERS_SETTING: "0"}), patch.object(
        Dataset, "write_staged", spy_write_staged
    ):
        assert discover_jobs()[name](
            spark, write_tables(tmp_path / "raw", **tables), str(tmp_path / "lake")
        ).count()
    assert min(writer_limits) > 2
