"""Helpers for running `foreachBatch` streams that write to the lake."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.functions.times import build_batch_filters
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialize, scratch_scope
from chartlake.sources.stores import BatchStore
from chartlake.sources.tables import SnapshotTable

MAX_ROWS_PER_STEP = 2_000_000_000


class OutOfOrder(ValueError):
    """Raised when an ordered stream receives rows that landed before its watermark."""


def start_stream(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    batch_handler: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that calls `batch_handler(batch_df, batch_name)` for each micro-batch.

    Spark replays an interrupted micro-batch with the same rows and name, and writes to the lake's
    stores are idempotent per batch name, which gives exactly-once semantics. If `every` is a trigger
    interval such as "1 minute", the stream keeps running; otherwise it processes all available input and stops.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, f"{name}-{batch_id:010d}")

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", lake.checkpoint(name)
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.foreachBatch(on_batch).trigger(**trigger).start()


def process_in_landing_order(
    batch_handler: Callable[[DataFrame, str], object], max_rows: int = MAX_ROWS_PER_STEP
) -> Callable[[DataFrame, str], None]:
    """Wrap a batch handler to process each micro-batch in separately committed steps of whole `landed_at` days.

    A backlog's rows may be distributed arbitrarily across its files, so it must be read as one
    micro-batch. Each step holds at most `max_rows` rows or a single day, and only a failed step is retried.
    """

    def process_in_steps(batch_df: DataFrame, batch_name: str) -> None:
        materialized_df = materialize(batch_df)
        cutoffs = []
        step_row_count = 0
        for day, count in sorted(
            materialized_df.groupBy(F.col("landed_at").cast("date")).count().collect()
        ):
            if step_row_count and step_row_count + count > max_rows:
                cutoffs.append(day)
                step_row_count = 0
            step_row_count += count
        for step_name, date_filter in build_batch_filters(
            "landed_at", cutoffs, "step"
        ).items():
            with scratch_scope():
                batch_handler(
                    materialized_df.where(date_filter), f"{step_name}-{batch_name}"
                )

    return process_in_steps


def advance_watermark(
    progress_table: SnapshotTable, batch_df: DataFrame, batch_name: str, n_feeds: int
) -> Column:
    """Update the latest `landed_at` per `entity` from a batch and return the watermark, the minimum across feeds.

    The watermark is null until every feed has sent a row. A row older than the previous watermark raises `OutOfOrder`.
    """

    def compute_watermark(progress_df: DataFrame) -> Column:
        return progress_df.agg(
            F.when(F.count("*") == n_feeds, F.min("landed_at"))
        ).scalar()

    def merge_progress(existing_df: DataFrame | None) -> DataFrame:
        landing_times_df = batch_df.select("entity", "landed_at")
        if existing_df is not None:
            if not landing_times_df.where(
                F.col("landed_at") < compute_watermark(existing_df)
            ).isEmpty():
                raise OutOfOrder(
                    f"{batch_name} holds rows that landed before those of earlier batches"
                )
            landing_times_df = landing_times_df.union(existing_df)
        return landing_times_df.groupBy("entity").agg(
            F.max("landed_at").alias("landed_at")
        )

    return compute_watermark(progress_table.update(batch_name, merge_progress))


def make_stateful_sink(store: BatchStore) -> Callable[[DataFrame, str], None]:
    """Return a batch handler that appends the output of a stateful stream to `store`.

    Spark only updates state when the rows are computed, so a replayed batch is written to the `noop` sink.
    """

    def append_batch(batch_df: DataFrame, batch_name: str) -> None:
        if store.has(batch_name):
            batch_df.write.format("noop").mode("append").save()
        else:
            store.append(batch_df, batch_name)

    return append_batch
