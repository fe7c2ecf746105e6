"""Upserts and change history for records that are delivered more than once."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from chartlake.entities import OBSERVATIONS, PATIENTS
from chartlake.functions.times import DEFAULT_CUTOFFS, build_batch_filters
from chartlake.operators.history import build_patient_history
from chartlake.sources.feeds import open_lake_for_batch, read_entity
from chartlake.sources.lake import Lake
from chartlake.stages.upserts import merge_observations, merge_patients


def upsert_patients(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Incrementally upsert one current record per patient, keeping the latest non-null value of each field."""
    load_filters = build_batch_filters("landed_at", cutoffs, batch)
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, PATIENTS)
    return _merge_loads(
        merge_patients, read_entity(spark, data_dir, PATIENTS), lake, load_filters
    )


def upsert_observations(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Incrementally upsert observations, keeping the latest version of each id."""
    load_filters = build_batch_filters("landed_at", cutoffs, batch)
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, OBSERVATIONS)
    return _merge_loads(
        merge_observations,
        read_entity(spark, data_dir, OBSERVATIONS),
        lake,
        load_filters,
    )


def patient_change_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write each patient's name, gender and city as numbered SCD Type 2 versions with contiguous validity periods."""
    history_df = build_patient_history(read_entity(spark, data_dir, PATIENTS))
    return (
        Lake.open(spark, lake_root)
        .table(f"silver/{PATIENTS}/history")
        .replace(history_df)
    )


def _merge_loads(
    merge_fn: Callable[[DataFrame, Lake, str], DataFrame],
    df: DataFrame,
    lake: Lake,
    load_filters: Mapping[str, Column],
) -> DataFrame:
    for load_name, load_filter in load_filters.items():
        current_df = merge_fn(df.where(load_filter), lake, load_name)
    return current_df
