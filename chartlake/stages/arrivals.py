"""Incrementally match landed files with their arrival notifications.

Whichever of the two arrives first is added to a pending state table and removed when the other
arrives. Each batch looks up only its own keys in that table and in the routing log. Both are sorted
by key and have Bloom filters, so lookups skip historical data and cost scales with the batch size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.operators.columns import create_empty_df, union_by_name
from chartlake.operators.joins import filter_by_keys
from chartlake.operators.partitions import spread
from chartlake.operators.versions import make_signed_combiner
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import (
    cached,
    materialize,
    materialize_with_counts,
    scratch_scope,
)
from chartlake.sources.tables import IndexedTable
from chartlake.stages.retention import expire_old_state
from chartlake.stages.routing import is_routed, route_files, read_routing_log

FILES_SCHEMA = "file_key string, content string"

_PENDING_SCHEMA = "file_key string, held_in string, balance bigint"


def waiting_arrivals(lake: Lake) -> IndexedTable:
    """Return the state table of keys with only a notification or only a file; `held_in` is the file's Bronze batch."""
    return IndexedTable(
        lake.root,
        "state/waiting_arrivals",
        ["file_key"],
        make_signed_combiner("balance"),
    )


def build_arrivals(notifications_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return a (`file_key`, `content`) row per file, plus a row with null content per key in a notification."""
    keys_df = notifications_df.select(
        F.explode("records.object_key").alias("file_key")
    ).dropna()
    return union_by_name([files_df.select("file_key", "content"), keys_df])


def summarize_backlog(lake: Lake) -> DataFrame:
    """Return one row counting routed files and records, files awaiting a notification, and keys awaiting a file."""
    pending_df = waiting_arrivals(lake).read() or create_empty_df(
        lake.spark, _PENDING_SCHEMA
    )
    return union_by_name([read_routing_log(lake), pending_df]).agg(
        F.count("status").alias("routed_files"),
        F.zeroifnull(F.sum("total_rows")).alias("routed_rows"),
        F.count("held_in").alias("waiting_files"),
        (F.count("balance") - F.count("held_in")).alias("waiting_notices"),
    )


@scratch_scope()
def route_arrivals(arrivals: DataFrame, lake: Lake, batch: str) -> None:
    """Route files that have both landed and received a notification, given new rows from `build_arrivals`.

    Duplicate notifications never route a file twice, and an interrupted batch is safe to retry.
    """
    if is_routed(lake, batch):
        return
    pending_table = waiting_arrivals(lake)
    buffer_store = lake.store(
        "bronze/unannounced", schema=StructType.fromDDL(FILES_SCHEMA)
    )
    was_pending = F.col("balance").isNotNull()
    is_buffered = F.col("held_in").isNotNull()
    is_ready = F.when(is_buffered, F.col("has_notice")).otherwise(
        F.col("has_file") & (F.col("has_notice") | was_pending)
    )
    is_newly_pending = ~is_ready & ~was_pending
    is_resolved = is_ready & was_pending

    with cached(spread(arrivals, "file_key")) as arrivals_df:
        keys_df = _find_unrouted_keys(arrivals_df, lake)
        previous_state_df = pending_table.before(batch).read_matching(
            keys_df
        ) or create_empty_df(lake.spark, _PENDING_SCHEMA)
        keys_df, (n_changes, n_to_buffer, n_released) = materialize_with_counts(
            keys_df.join(previous_state_df, "file_key", "left"),
            is_newly_pending | is_resolved,
            is_newly_pending & F.col("has_file"),
            is_ready & is_buffered,
        )

        def filter_landed_files(condition: Column) -> DataFrame:
            return arrivals_df.dropna(subset="content").join(
                keys_df.where(condition), "file_key", "left_semi"
            )

        if n_to_buffer:
            buffer_store.append(
                filter_landed_files(is_newly_pending).sortWithinPartitions("file_key"),
                batch,
            )
        if n_changes:
            buffer_batch = (
                F.when(is_newly_pending & F.col("has_file"), batch)
                .otherwise(F.col("held_in"))
                .alias("held_in")
            )
            balance = (
                F.when(is_newly_pending, 1)
                .when(is_resolved, -1)
                .cast("long")
                .alias("balance")
            )
            pending_table.add(
                keys_df.select("file_key", buffer_batch, balance).dropna(
                    subset="balance"
                ),
                batch,
            )
        ready_df = filter_landed_files(is_ready & ~is_buffered)
        if n_released:
            released_keys_df = keys_df.where(is_ready & is_buffered)
            source_batches = [
                name
                for (name,) in released_keys_df.select("held_in").distinct().collect()
            ]
            ready_df = ready_df.unionByName(
                filter_by_keys(
                    buffer_store.read(*source_batches), released_keys_df, "file_key"
                )
            )
        route_files(ready_df, lake, batch)
    expire_old_state(pending_table)


def _find_unrouted_keys(arrivals: DataFrame, lake: Lake) -> DataFrame:
    is_file = F.col("content").isNotNull()
    arrival_flags = (
        F.bool_or(is_file).alias("has_file"),
        F.bool_or(~is_file).alias("has_notice"),
    )
    keys_df = materialize(arrivals.groupBy("file_key").agg(*arrival_flags))
    return keys_df.join(read_routing_log(lake, of=keys_df), "file_key", "left_anti")
