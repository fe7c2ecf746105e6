"""Exact and approximate profiling of the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.entities import DATA_COLUMNS, ENCOUNTERS, OBSERVATIONS
from chartlake.operators.columns import union_with_label
from chartlake.operators.profiling import (
    exact_profile,
    find_heavy_hitters,
    approx_profile,
)
from chartlake.sources.feeds import read_entities, read_entity


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, missing count, distinct count, min and max of every data column."""
    tables = read_entities(spark, data_dir)
    return union_with_label(
        {
            entity: exact_profile(df, DATA_COLUMNS[entity])
            for entity, df in tables.items()
        }
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null and approximate distinct counts of every data column. Cheap enough to run daily."""
    tables = read_entities(spark, data_dir)
    return union_with_label(
        {
            entity: approx_profile(df, DATA_COLUMNS[entity])
            for entity, df in tables.items()
        }
    )


def approx_heavy_patients(
    spark: SparkSession, data_dir: str, min_share: float = 0.003
) -> DataFrame:
    """Find heavy-hitter patient keys in observations or encounters, such as the catch-all record for walk-ins."""
    tables = {
        entity: read_entity(spark, data_dir, entity)
        for entity in (OBSERVATIONS, ENCOUNTERS)
    }
    return union_with_label(
        {
            entity: find_heavy_hitters(df, "patient", min_share)
            for entity, df in tables.items()
        }
    )
