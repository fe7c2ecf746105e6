from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import materialize_stages, materialize


def list_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_stages_deletes_intermediate_tables_but_keeps_input(
    spark, tmp_path
):
    spark.range(10).write.parquet(str(tmp_path / "given"))
    stage_inputs, temp_files = [], []

    def double_ids(df):
        stage_inputs.append(list_input_files(df))
        temp_files.extend(
            list_input_files(
                doubled_df := materialize(df.withColumn("id", 2 * F.col("id")))
            )
        )
        return doubled_df

    result = materialize_stages(
        spark.read.parquet(str(tmp_path / "given")), [double_ids] * 3
    )
    assert sorted(row.id for row in result.collect()) == list(range(0, 80, 8))
    assert [{file.exists() for file in files} for files in stage_inputs] == [
        {True},
        {False},
        {False},
    ]
    assert temp_files and not any(file.exists() for file in temp_files)


def test_failed_stage_cleans_up_temporary_tables(spark):
    temp_files = []

    def failing_stage(df):
        temp_files.extend(list_input_files(materialize(df)))
        raise ZeroDivisionError

    with pytest.raises(ZeroDivisionError):
        materialize_stages(spark.range(3), [failing_stage])
    assert temp_files and not any(file.exists() for file in temp_files)


def test_lookup_join_preserves_columns_that_collide_with_its_temporary_column(spark):
    df = spark.createDataFrame([(1, "row")], "key int, _KEY_HASH string")
    lookup_df = spark.createDataFrame([(1, "table")], "key int, _key_hash_ string")
    assert lookup_join(df, lookup_df, "key").first().asDict() == {
        "key": 1,
        "_KEY_HASH": "row",
        "_key_hash_": "table",
    }
