"""Row-level streams that route and deduplicate a feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.entities import DATA_COLUMNS, SOURCE_FILE
from chartlake.operators.columns import nullify_missing
from chartlake.sources.lake import Lake
from chartlake.sources.stores import BatchStore
from chartlake.stages.routing import route_and_count
from chartlake.streaming.runner import start_stream, make_stateful_sink


def route_rows(
    stream_df: DataFrame, lake: Lake, entity: str, every: str | None = None
) -> StreamingQuery:
    """Route a raw feed to Silver and Quarantine, and log each batch's counts in `logs/<entity>_batches`."""
    batch_log = lake.log(f"{entity}_batches")

    def route_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not batch_log.has(batch_name):
            batch_log.append(
                route_and_count(batch_df, lake, entity, batch_name).select(
                    F.lit(batch_name).alias("batch"), "*"
                ),
                batch_name,
            )

    raw_df = stream_df.select(
        *DATA_COLUMNS[entity], F.col("source_file").alias(SOURCE_FILE)
    )
    return start_stream(raw_df, lake, f"route-{entity}", route_batch, every)


def get_deduplicated_store(lake: Lake, entity: str) -> BatchStore:
    """Return the output store of `deduplicate_feed`."""
    return lake.store(f"silver/{entity}/distinct")


def deduplicate_feed(
    stream_df: DataFrame, lake: Lake, entity: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate a feed on its data columns across its entire history, storing only the first occurrence.

    `dropDuplicates` would shuffle every copy of a heavily duplicated row to one task. An aggregation
    combines duplicates before the shuffle and keeps the same state: a row updated by a batch is new if
    no other batch contained it. State grows with the number of distinct rows, so use the RocksDB state store.
    """
    columns = DATA_COLUMNS[entity]
    timestamped_df = nullify_missing(stream_df.select(*columns)).withColumn(
        "batch_time", F.current_timestamp()
    )
    is_first_seen = F.min("batch_time") == F.max("batch_time")
    new_rows_df = (
        timestamped_df.groupBy(*columns)
        .agg(is_first_seen.alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )
    return start_stream(
        new_rows_df,
        lake,
        f"distinct-{entity}",
        make_stateful_sink(get_deduplicated_store(lake, entity)),
        every,
        "update",
    )
