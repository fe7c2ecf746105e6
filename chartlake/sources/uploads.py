"""List, read and write a folder of uploaded files without skipping any of them.

Spark's file sources ignore empty files and names that start with `_` or `.`, and do not detect
overwritten paths. This module therefore uses PyArrow file systems for all listing and I/O.
"""

import re
from collections.abc import Iterator
from functools import cache, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.sources.folders import Folder
from chartlake.sources.scratch import materialize_with_counts

BLOCK_BYTES = 16 * 2**20

LISTING_SCHEMA = "path string, size long, modified long"
_BLOCK_SCHEMA = "file_key string, position long, text binary"
_BYTES_PER_ARROW_BATCH = 2**20


def list_files(folder: Folder) -> DataFrame:
    """List files recursively, returning each one's relative `path`, `size` and `modified` time in nanoseconds.

    The listing runs breadth-first on the executors, with each directory handled by a single task.
    The driver collects only the number of directories at the next level.
    """
    filesystem, root = _located(folder)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            file_infos = filesystem.get_file_info(
                fs.FileSelector(f"{root}/{parent}".rstrip("/"), allow_not_found=True)
            )
            entries = [
                entry
                for entry in file_infos
                if entry.is_file or entry.type == fs.FileType.Directory
            ]
            yield pa.record_batch(
                {
                    "path": pa.array(
                        [
                            f"{parent}/{entry.base_name}".lstrip("/")
                            for entry in entries
                        ],
                        pa.string(),
                    ),
                    "size": pa.array([entry.size for entry in entries], pa.int64()),
                    "modified": pa.array(
                        [entry.mtime_ns for entry in entries], pa.int64()
                    ),
                    "is_folder": pa.array(
                        [not entry.is_file for entry in entries], pa.bool_()
                    ),
                }
            )

    parallelism = folder.spark.sparkContext.defaultParallelism
    level_dfs = []
    parents_df = folder.spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    while True:
        children_df = parents_df.mapInArrow(
            list_children, f"{LISTING_SCHEMA}, is_folder boolean"
        )
        level_df, (n_folders,) = materialize_with_counts(children_df, "is_folder")
        level_dfs.append(level_df.where(~F.col("is_folder")).drop("is_folder"))
        if not n_folders:
            return reduce(DataFrame.union, level_dfs)
        parents_df = (
            level_df.where("is_folder")
            .select("path")
            .repartition(min(n_folders, parallelism), "path")
        )


def read_blocks(
    listing_df: DataFrame, folder: Folder, block_bytes: int, n_tasks: int
) -> DataFrame:
    """Read the listed files as line-aligned blocks of raw `text`, with their `file_key` and `position`.

    A file of up to `block_bytes` is a single block. Files overwritten or deleted since the listing read as empty.
    """
    filesystem, root = _located(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
            """Return the first line start at or after `offset`, or `limit` if there is none."""
            for chunk_start in range(offset - 1, limit, 2**16):
                if line_end := re.search(
                    rb"[\r\n]",
                    file.read_at(min(2**16, limit - chunk_start), chunk_start),
                ):
                    return chunk_start + line_end.end()
            return limit

        def read_block(path: str, size: int, modified: int, position: int) -> bytes:
            info = filesystem.get_file_info(f"{root}/{path}")
            if not size or (info.size, info.mtime_ns) != (size, modified):
                return b""
            with filesystem.open_input_file(info.path) as file:
                limit = min(position + block_bytes, size)
                start = position and find_line_start(file, position, limit)
                return (
                    file.read_at(find_line_start(file, limit, size) - start, start)
                    if start < limit
                    else b""
                )

        for batch in batches:
            block_keys = batch.select(["file_key", "position"])
            texts = []
            n_bytes = 0
            for end, row in enumerate(batch.drop_columns("file_key").to_pylist(), 1):
                texts.append(read_block(**row))
                n_bytes += len(texts[-1])
                if n_bytes >= _BYTES_PER_ARROW_BATCH or end == len(batch):
                    yield block_keys[end - len(texts) : end].append_column(
                        "text", pa.array(texts, pa.binary())
                    )
                    texts, n_bytes = [], 0

    positions = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(block_bytes)
    )
    splits_df = listing_df.select(
        "file_key", "path", "size", "modified", F.explode(positions).alias("position")
    )
    blocks_df = splits_df.repartition(n_tasks, "file_key", "position").mapInArrow(
        read_partition, _BLOCK_SCHEMA
    )
    return blocks_df.withColumn("text", F.col("text").cast("string"))


def write_files(files_df: DataFrame, folder: Folder) -> None:
    """Write each row's `content` to a separate file at its relative `path`, as an upload client would."""
    filesystem, root = _located(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ensure_dir = cache(filesystem.create_dir)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if ".." in path.split("/"):
                    raise ValueError(f"{path} leads out of the folder")
                ensure_dir(f"{root}/{path}".rpartition("/")[0])
                with filesystem.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as file:
                    file.write(content.as_py())
            yield batch.select(["path"])

    written_df = files_df.select("path", F.col("content").cast("binary")).mapInArrow(
        write_partition, "path string"
    )
    written_df.write.save(format="noop", mode="append")


def _located(folder: Folder) -> tuple[fs.FileSystem, str]:
    hadoop_fs, path = folder.hadoop
    return fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", hadoop_fs.makeQualified(path).toUri().toASCIIString())
    )
