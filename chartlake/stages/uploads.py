"""Route the upload folder and log an outcome for every upload, including re-uploads to an existing path.

A run first logs the uploads it will process, and ends by logging which earlier uploads they
replaced. An interrupted run is resumed from its logged list before a new one starts.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup_join
from chartlake.operators.pieces import split_on_record_boundaries
from chartlake.operators.routing import QUARANTINE, SILVER
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import (
    materialize,
    materialize_with_counts,
    scratch_scope,
)
from chartlake.sources.uploads import (
    BLOCK_BYTES,
    LISTING_SCHEMA,
    list_files,
    read_blocks,
)
from chartlake.stages.removal import remove_uploads
from chartlake.stages.routing import (
    route_files,
    read_routing_log,
    count_stored_rows_per_file,
)

_LOG, _REPLACED_LOG = "uploads", "replaced"
_LOG_SCHEMA = f"file_key string, batch string, {LISTING_SCHEMA}"
_BYTES_PER_TASK = 128 * 2**20


@scratch_scope()
def route_uploads(lake: Lake, block_bytes: int = BLOCK_BYTES) -> str | None:
    """Route new or modified files (by size or mtime) in `bronze/uploads` and return their batch name, if any.

    An upload's `file_key` is its batch plus its path. Its clean rows, if any, replace the clean rows of earlier
    uploads to that path. Its bad rows likewise replace the earlier bad rows, whether recovered or not.
    `block_bytes` only controls how a large file is split across tasks and never affects the result.
    """
    upload_log = lake.log(_LOG)
    batches = upload_log.batches()
    if batches and not lake.log(_REPLACED_LOG).has(batches[-1]):
        _route_batch(lake, batches[-1], block_bytes)

    batch = f"uploads-{len(batches) + 1:010d}"
    unprocessed_df = list_files(lake.bronze_uploads()).join(
        upload_log.read_as(_LOG_SCHEMA), ["path", "size", "modified"], "left_anti"
    )
    new_df = materialize(
        unprocessed_df.withColumns(
            {"file_key": F.concat(F.lit(f"{batch}/"), "path"), "batch": F.lit(batch)}
        )
    )
    if new_df.isEmpty():
        return None
    upload_log.append(new_df, batch)
    _route_batch(lake, batch, block_bytes)
    return batch


def read_upload_log(lake: Lake) -> DataFrame:
    """Return the routing log for all uploads, with each upload's `batch`, `path`, `size` and modification time."""
    return lake.log(_LOG).read_as(_LOG_SCHEMA).join(read_routing_log(lake), "file_key")


def read_upload_outcomes(lake: Lake) -> DataFrame:
    """Return the upload log with each upload's remaining rows in Silver and Quarantine, counted from the stores."""
    outcomes_df = read_upload_log(lake)
    for side in (SILVER, QUARANTINE):
        counts_df = count_stored_rows_per_file(lake, side).select(
            "file_key", F.col("rows").alias(f"{side}_rows_left")
        )
        outcomes_df = outcomes_df.join(counts_df, "file_key", "left").fillna(
            {f"{side}_rows_left": 0}
        )
    return outcomes_df


def _route_batch(lake: Lake, batch: str, block_bytes: int) -> None:
    listing_df = lake.log(_LOG).read(batch)
    folder = lake.bronze_uploads()
    total_bytes, max_file_bytes = listing_df.agg(F.sum("size"), F.max("size")).first()
    n_tasks = max(
        lake.spark.sparkContext.defaultParallelism, ceil(total_bytes / _BYTES_PER_TASK)
    )
    is_single_block = F.col("size") <= block_bytes

    small_files_df = read_blocks(
        listing_df.where(is_single_block), folder, block_bytes, n_tasks
    )
    files_df = small_files_df.select("file_key", F.col("text").alias("content"))
    if max_file_bytes > block_bytes:
        blocks_df = materialize(
            read_blocks(
                listing_df.where(~is_single_block), folder, block_bytes, n_tasks
            )
        )
        files_df = files_df.unionByName(split_on_record_boundaries(blocks_df))
    route_files(files_df, lake, batch)

    counts_by_side = F.create_map(
        F.lit(SILVER), "clean_rows", F.lit(QUARANTINE), "quarantined_rows"
    )
    sides_df = read_upload_log(lake).select(
        "file_key", "path", "batch", F.explode(counts_by_side).alias("side", "rows")
    )
    non_empty_df = sides_df.where("rows > 0")
    current_df = non_empty_df.where(F.col("batch") == batch).select("path", "side")
    earlier_df = lookup_join(
        non_empty_df.where(F.col("batch") < batch),
        current_df,
        ["path", "side"],
        "left_semi",
    )
    previous_df = earlier_df.groupBy("path", "side").agg(
        F.max(F.struct("batch", "file_key")).alias("upload")
    )
    replaced_df, (n_replaced,) = materialize_with_counts(
        previous_df.select("upload.*", "side"), F.lit(True)
    )
    if n_replaced:
        remove_uploads(lake, replaced_df, batch)
    lake.log(_REPLACED_LOG).append(replaced_df, batch)
