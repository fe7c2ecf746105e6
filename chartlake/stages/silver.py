"""Build and load Silver, which has a clean CSV branch and a recovered Parquet branch per entity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.entities import DATA_COLUMNS, SOURCE_FILE
from chartlake.functions.cells import to_time
from chartlake.functions.times import month_label
from chartlake.operators.columns import create_empty_df, union_with_label
from chartlake.operators.joins import filter_by_keys
from chartlake.operators.layout import with_cell_map, extract_other_cells
from chartlake.session import parallel_map
from chartlake.sources.lake import CLEAN_BRANCH, RECOVERED_BRANCH, Lake
from chartlake.sources.stores import BatchStore
from chartlake.stages.recovery import recover_quarantine
from chartlake.stages.routing import route_each_upload, route_table

BRANCH_COLUMN = "_branch"


class NoSilverData(ValueError):
    """Raised when neither Silver branch of an entity has any batches."""


def build_silver(tables: Mapping[str, DataFrame], lake: Lake, batch: str) -> None:
    """Route each entity's raw rows and recover the quarantined ones.

    Rows that have a `_source_file` can later be withdrawn by that name. An empty table is stored
    as an empty batch. This distinguishes an empty feed from one that was never delivered, for which
    `load_silver` raises.
    """

    def build_entity(entity: str) -> None:
        lineage_cols = [name for name in tables[entity].columns if name == SOURCE_FILE]
        route_table(
            tables[entity].select(*DATA_COLUMNS[entity], *lineage_cols),
            lake,
            entity,
            batch,
        )
        recover_quarantine(lake, [entity])
        if not _has_silver(lake, entity):
            lake.recovered(entity).append(
                create_empty_df(lake.spark, lake.recovered(entity).schema), batch
            )

    parallel_map(lake.spark, build_entity, tables)


def build_silver_per_upload(tables: Mapping[str, DataFrame], lake: Lake) -> None:
    """Like `build_silver`, but with one batch per `source_file`. Uploads already stored are skipped."""

    def build_entity(entity: str) -> None:
        raw_df = tables[entity].select(
            *DATA_COLUMNS[entity], F.col("source_file").alias(SOURCE_FILE)
        )
        route_each_upload(raw_df, lake, entity)
        recover_quarantine(lake, [entity])

    parallel_map(lake.spark, build_entity, tables)


def get_silver_stores(lake: Lake, entity: str) -> dict[str, BatchStore]:
    """Return an entity's clean and recovered stores, keyed by branch name."""
    return {CLEAN_BRANCH: lake.clean(entity), RECOVERED_BRANCH: lake.recovered(entity)}


def load_silver(lake: Lake, entity: str, *other_columns: str) -> DataFrame:
    """Return the union of both branches, with each row's branch in `_branch`.

    The result has the declared columns, any extra source columns in the `_other_cells` map, and the
    `other_columns` extracted from that map. One branch may be absent, but an unreadable one raises.
    """
    if not _has_silver(lake, entity):
        raise NoSilverData(f"no Silver data for {entity} under {lake.root.path}")
    return extract_other_cells(silver_rows(lake, entity), other_columns)


def silver_rows(lake: Lake, entity: str, *batches: str) -> DataFrame:
    """Like `load_silver` for the given batches (default: all), but return an empty DataFrame if there is no data."""
    schema = lake.recovered(entity).schema
    branch_dfs = {}
    for branch, store in get_silver_stores(lake, entity).items():
        stored_batches = store.among(batches)
        if (stored_batches or not batches) and (
            df := store.read(*stored_batches)
        ) is not None:
            branch_dfs[branch] = (
                with_cell_map(df) if branch == CLEAN_BRANCH else df
            ).select(schema.names)
    return union_with_label(
        branch_dfs or {RECOVERED_BRANCH: create_empty_df(lake.spark, schema)},
        BRANCH_COLUMN,
    )


def read_silver_for_patients(
    patients_df: DataFrame, lake: Lake, entity: str, *batches: str
) -> DataFrame:
    """Return `silver_rows` for the given `patient` keys. In compacted files, a small key set reads only its pages."""
    return filter_by_keys(silver_rows(lake, entity, *batches), patients_df, "patient")


def compact_by_month(lake: Lake, entity: str, time_col: str) -> DataFrame:
    """Replace the entity's `by_month` table with both branches, partitioned by the month of `time_col`.

    Rebalancing writes a small partition as one file and splits a large one into evenly sized files. The
    new version is published only if its row count matches the source.
    """
    month = F.coalesce(month_label(to_time(time_col)), F.lit("unknown"))
    silver_df = (
        load_silver(lake, entity)
        .withColumnRenamed(BRANCH_COLUMN, "branch")
        .withColumn("month", month)
    )
    rebalanced_df = silver_df.hint("rebalance", "month")
    table = lake.table(f"silver/{entity}/by_month")
    return table.replace(
        rebalanced_df, partition_by=["month"], expected_rows=silver_df.count()
    )


def _has_silver(lake: Lake, entity: str) -> bool:
    return any(store.batches() for store in get_silver_stores(lake, entity).values())
