"""File-based streams for Bronze uploads, file arrival notifications and quarantined batches."""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.entities import ENTITIES
from chartlake.operators.partitions import spread
from chartlake.session import parallel_map
from chartlake.sources.lake import Lake
from chartlake.sources.scans import file_stream_reader
from chartlake.stages.arrivals import FILES_SCHEMA, build_arrivals, route_arrivals
from chartlake.stages.recovery import recover_batches
from chartlake.stages.routing import route_files
from chartlake.stages.uploads import route_uploads
from chartlake.streaming.runner import start_stream

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_MAX_FILES_PER_DRAIN = 10_000


def route_packs(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Start a stream that routes the files of each new pack in `bronze/packs` exactly once."""

    def route_batch(files_df: DataFrame, batch_name: str) -> None:
        route_files(spread(files_df, "file_key"), lake, batch_name)

    packs_df = file_stream_reader(lake.spark, FILES_SCHEMA).parquet(
        (lake.bronze_packs().folder / "*").path
    )
    return start_stream(packs_df, lake, "packs", route_batch, every)


def watch_uploads(
    lake: Lake, every: str, then: Callable[[Lake], object] = lambda lake: None
) -> StreamingQuery:
    """Run `route_uploads` at a trigger interval such as "1 minute".

    The stream only acts as a timer; progress is tracked in the lake. Recovery can run in the
    `then` callback or concurrently with this stream.
    """

    def poll_uploads(*_: object) -> None:
        route_uploads(lake)
        then(lake)

    timer_df = (
        lake.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_stream(timer_df, lake, "watch-uploads", poll_uploads, every)


def route_new_files(lake: Lake) -> None:
    """Route the packs and uploads that have landed since the last run, then stop."""
    if lake.bronze_packs().folder.exists():
        route_packs(lake).awaitTermination()
    if lake.bronze_uploads().exists():
        route_uploads(lake)


def route_notified_files(
    notifications_df: DataFrame,
    files_df: DataFrame,
    lake: Lake,
    every: str | None = None,
    then: Callable[[str], object] = lambda batch_name: None,
) -> StreamingQuery:
    """Route each streamed file once both the file and its notification have arrived, in either order.

    The `then` callback receives the name of each routed batch and is called again if the batch is retried.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        route_arrivals(batch_df, lake, batch_name)
        then(batch_name)

    return start_stream(
        build_arrivals(notifications_df, files_df),
        lake,
        "notices",
        process_batch,
        every,
    )


def drain_quarantine(
    lake: Lake, entities: Sequence[str] = ENTITIES, every: str | None = None
) -> StreamingQuery:
    """Start a stream that recovers and archives each newly quarantined batch, regardless of its file headers.

    The stream reads only the paths of new files. Each batch is recovered under its original name, as
    in `recover_quarantine`, so the two can alternate on the same queue without duplicating rows.
    """

    def recover_new_batches(files_df: DataFrame, _: str) -> None:
        parent_dirs = F.slice(F.split("path", "/"), -3, 2).alias("folders")
        batches_by_entity = {entity: set() for entity in entities}
        for ((entity, batch_name),) in (
            files_df.select(parent_dirs).distinct().collect()
        ):
            batches_by_entity[entity] |= {batch_name, unquote(batch_name)}
        parallel_map(
            lake.spark,
            lambda entity: recover_batches(
                lake, entity, sorted(batches_by_entity[entity])
            ),
            entities,
        )

    quarantine_glob = lake.quarantine(f"{{{','.join(entities)}}}").folder / "*"
    reader = file_stream_reader(lake.spark, _BINARY_FILE_SCHEMA, None).option(
        "maxFilesPerTrigger", _MAX_FILES_PER_DRAIN
    )
    paths_df = reader.load(quarantine_glob.path, "binaryFile").select("path")
    return start_stream(
        paths_df, lake, f"drain-{'-'.join(entities)}", recover_new_batches, every
    )
