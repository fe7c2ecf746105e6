"""Append-only stores of named batches, and the base class for all datasets in the lake.

Spark writes to a staging folder, which is then renamed into place. Readers never see a partial
write, a failed job leaves existing data untouched, and stored data is never overwritten.
Each dataset supports one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil
from typing import ClassVar, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.operators.columns import create_empty_df, union_by_name
from chartlake.session import (
    parallel_map_chunked,
    bind_to_session,
    get_listing_session,
    with_concurrent_writers,
)
from chartlake.sources.folders import Folder, validate_folder_name
from chartlake.sources.scans import (
    CSV_WRITE_OPTIONS,
    point_lookup_write_options,
    scan_csv,
    scan_with_schema,
    scan_parquet,
)
from chartlake.sources.scratch import (
    move_published,
    publish,
    scratch_scope,
    create_temp_folder,
)

logger = logging.getLogger(__name__)

CSV = "csv"
PARQUET = "parquet"
TARGET_FILE_BYTES = 256 * 2**20

# Metadata columns for a row's batch and current file.
BATCH, FILE = "_batch", "_file"

# Metadata columns for a row's position: its original file and, for Parquet, its row index. Compaction preserves both.
ORIGIN, ROW = "_origin", "_row"

_SPLIT_COLUMN = "_side"
_DATASET_REGISTRY_PATH = "logs/datasets"
_MERGES, _MERGE_INDEX = "_merged", "_INDEX"

# Estimated bytes of Parquet output per input byte, by file format.
_PARQUET_SIZE_RATIO = {PARQUET: 1.0, CSV: 0.3}

# Compactions with a larger estimated Parquet size are parallelized, even if they produce few files.
_SINGLE_TASK_MAX_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Dataset:
    """Base class for a dataset stored at `path` under the lake's root."""

    kind: ClassVar[str]

    root: Folder
    path: str

    @classmethod
    def enrolled(cls, root: Folder) -> list["Dataset"]:
        """Return the datasets of this kind that are registered in the lake."""
        markers = (root / _DATASET_REGISTRY_PATH / cls.kind).names(hidden=True)
        return [
            cls(root, unquote(marker[1:]))
            for marker in markers
            if marker.startswith("_")
        ]

    @property
    def folder(self) -> Folder:
        return self.root / self.path

    def enrol(self) -> None:
        """Register this dataset as having superseded files, so that expiration in any later run can find it."""
        (
            self.root
            / _DATASET_REGISTRY_PATH
            / self.kind
            / f"_{quote(self.path, safe='')}"
        ).touch()

    def staging_folder(self) -> Folder:
        """Create an empty staging folder that can be renamed into place."""
        return create_temp_folder(self.root / "_staging")

    def write_staged(
        self,
        df: DataFrame,
        file_format: str = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> Folder:
        folder = self.staging_folder()
        options = CSV_WRITE_OPTIONS if file_format == CSV else {}
        df.write.save(folder.path, file_format, "append", list(partition_by), **options)
        return folder


class CompactedFileSet(NamedTuple):
    """Compacted Parquet files that contain `batches` and supersede the earlier file sets in `replaces`.

    `settled` lists the fully applied delete batches: no live file in the store contains a row they match.
    """

    folder: Folder
    batches: set[str]
    replaces: set[str]
    settled: set[str]


class CompactionResult(NamedTuple):
    """The number of batches compacted, and the store's data file counts before and after compaction."""

    batches: int
    files_before: int
    files_after: int


@dataclass(frozen=True)
class BatchStore(Dataset):
    """An append-only dataset of named batches. Each name is written once, which makes retries idempotent.

    If `schema` is set, all batches share it; otherwise each batch has its own. Deletes are applied on read:
    a row is filtered out if a record in `deletes` matches both its `batch` and the SQL condition `deleted_when`.
    """

    kind = "batches"

    file_format: str = PARQUET
    schema: StructType | None = None
    deletes: "BatchStore | None" = None
    deleted_when: str = "false"

    def batches(self) -> list[str]:
        return sorted(
            set(self.folder.names()).union(
                *(file_set.batches for file_set in self._merges())
            )
        )

    def has(self, batch: str) -> bool:
        return (self.folder / batch).exists() or any(
            batch in file_set.batches for file_set in self._merges()
        )

    def among(self, batches: Sequence[str]) -> list[str]:
        """Return the given batch names that exist in the store. Checking a single name avoids listing all batches."""
        is_stored = self.has if len(batches) <= 1 else set(self.batches()).__contains__
        return list(filter(is_stored, batches))

    def append(self, df: DataFrame, batch: str) -> None:
        """Write a DataFrame as a new batch, unless a batch with that name already exists."""
        validate_folder_name(batch)
        if self.has(batch):
            logger.info("%s already holds %s", self.folder.path, batch)
        else:
            publish(self.write_staged(df, self.file_format), self.folder / batch)

    def stage(self, df: DataFrame, batches: Sequence[str]) -> dict[str, Folder]:
        """Stage the rows whose `_batch` is in `batches` in one job. Return a folder per batch to pass to `commit`."""
        filtered_df = df.where(F.col(BATCH).isin(batches))
        if len(batches) <= 1:
            return {
                batch: self.write_staged(filtered_df.drop(BATCH), self.file_format)
                for batch in batches
            }
        partitions = _list_partitions(
            self.write_staged(filtered_df, self.file_format, [BATCH]), BATCH
        )
        return {
            batch: partitions.get(batch) or self.staging_folder() for batch in batches
        }

    def commit(self, staged_batches: Mapping[str, Folder]) -> None:
        parallel_map_chunked(
            self.root.spark,
            lambda batch: publish(staged_batches[batch], self.folder / batch),
            staged_batches,
        )

    def read(self, *batches: str) -> DataFrame | None:
        """Read the given batches (all by default), unioned by column name. Return None if there are none."""
        if not self._merges() and not self._pending_deletes([]):
            return self._scan(
                [self.folder / batch for batch in batches or self.folder.names()],
                self.root.spark,
            )
        df = self.located(*batches)
        return None if df is None else df.drop(BATCH, FILE, ORIGIN, ROW)

    def read_as(self, schema: StructType | str) -> DataFrame:
        """Read all batches with exactly the columns in `schema`. Return an empty DataFrame if there are none."""
        empty_df = create_empty_df(self.root.spark, schema)
        can_apply_schema = self.schema is None and self.file_format == PARQUET
        stored_df = (
            replace(self, schema=empty_df.schema) if can_apply_schema else self
        ).read()
        if stored_df is None:
            return empty_df
        has_all_columns = set(empty_df.columns) <= set(stored_df.columns)
        return (
            stored_df if has_all_columns else union_by_name([empty_df, stored_df])
        ).select(empty_df.columns)

    def located(self, *batches: str) -> DataFrame | None:
        """Like `read`, but include the `_batch`, `_file`, `_origin` and `_row` columns. CSV stores need a schema."""
        file_sets = self._merges()
        requested_batches = set(batches or self.folder.names())
        pending_deletes = self._pending_deletes(file_sets)
        uncompacted_batches = sorted(
            requested_batches.difference(*(file_set.batches for file_set in file_sets))
        )
        if batches:
            file_sets = [
                file_set
                for file_set in file_sets
                if file_set.batches & requested_batches
            ]
        df = self._located(uncompacted_batches, file_sets, pending_deletes)
        has_other_batches = batches and any(
            file_set.batches - requested_batches for file_set in file_sets
        )
        return df.where(F.col(BATCH).isin(*batches)) if has_other_batches else df

    def retire(self, batch: str, archive: "BatchStore") -> None:
        """Move a batch to the archive, adding a unique suffix if its name is already in use there."""
        archive_name = f"{batch}-{uuid.uuid4().hex}" if archive.has(batch) else batch
        move_published(self.folder / batch, archive.folder / archive_name)

    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        purge: bool = False,
        key: str | None = None,
    ) -> CompactionResult:
        """Rewrite batches and file sets whose files average at most half of `target_bytes` into files of about that size.

        Deleted rows are dropped. With `purge`, any folder containing deleted rows is also rewritten, regardless of size.
        With `key`, each new file consists of runs sorted by that column and has a Bloom filter on it.

        A single rename commits the new files along with the index of the batches they contain. The old files
        remain until they expire, so compaction is safe to interrupt and does not affect readers or appends.
        Row positions are preserved, so deletes committed in the meantime also apply to the new files.
        """
        file_sets = self._merges()
        pending_deletes = self._pending_deletes(file_sets)
        uncompacted_batches = sorted(
            set(self.folder.names()).difference(
                *(file_set.batches for file_set in file_sets)
            )
        )
        batches_by_folder = {
            self.folder / batch: {batch} for batch in uncompacted_batches
        } | {file_set.folder: file_set.batches for file_set in file_sets}
        size_lists = parallel_map_chunked(
            self.root.spark,
            lambda folder: [size for _, size in folder.data_files()],
            batches_by_folder,
        )
        sizes_by_folder = dict(zip(batches_by_folder, size_lists))
        n_files = sum(map(len, size_lists))

        delete_batch_rows = (
            self.deletes.read(*pending_deletes).select("batch").distinct().collect()
            if pending_deletes
            else []
        )
        batches_with_deletes = {batch for (batch,) in delete_batch_rows}
        folders_with_deletes = {
            folder
            for folder, batches in batches_by_folder.items()
            if batches & batches_with_deletes
        }
        small_file_folders = {
            folder
            for folder, sizes in sizes_by_folder.items()
            if 2 * sum(sizes) <= target_bytes * len(sizes)
        }
        input_folders = (
            small_file_folders | folders_with_deletes if purge else small_file_folders
        )
        applied_deletes = set(
            pending_deletes if folders_with_deletes <= input_folders else []
        ).union(*(file_set.settled for file_set in file_sets))
        uncompacted_batches = [
            batch
            for batch in uncompacted_batches
            if self.folder / batch in input_folders
        ]
        file_sets = [
            file_set for file_set in file_sets if file_set.folder in input_folders
        ]
        n_input_files = sum(len(sizes_by_folder[folder]) for folder in input_folders)
        if (
            len(input_folders) < 2
            and (file_sets or n_input_files < 2)
            and not input_folders & folders_with_deletes
        ):
            return CompactionResult(0, n_files, n_files)

        estimated_bytes = _PARQUET_SIZE_RATIO[self.file_format] * sum(
            sum(sizes_by_folder[self.folder / batch]) for batch in uncompacted_batches
        )
        estimated_bytes += sum(
            sum(sizes_by_folder[file_set.folder]) for file_set in file_sets
        )
        staging_dir = self._write_merged(
            self._located(uncompacted_batches, file_sets, pending_deletes).drop(FILE),
            estimated_bytes,
            target_bytes,
            key,
        )
        index = {
            "batches": sorted(
                set(uncompacted_batches).union(
                    *(file_set.batches for file_set in file_sets)
                )
            ),
            "replaces": sorted(
                name
                for file_set in file_sets
                for name in (file_set.folder.name, *file_set.replaces)
            ),
            "settled": sorted(applied_deletes),
        }
        (staging_dir / _MERGE_INDEX).write_lines([json.dumps(index)])
        target = (
            self.folder
            / _MERGES
            / f"{int(max((self.folder / _MERGES).names(), default=0)) + 1:010d}"
        )
        self.enrol()
        publish(staging_dir, target)
        return CompactionResult(
            len(uncompacted_batches),
            n_files,
            n_files - n_input_files + len(list(target.data_files())),
        )

    def superseded(self, keep: int = 1) -> list[Folder]:
        """Return the folders superseded by compaction, ignoring the latest `keep` - 1 compactions."""
        file_sets = self._merges(skip=keep - 1)
        existing_batches = set(self.folder.names())
        batch_folders = [
            self.folder / batch
            for file_set in file_sets
            for batch in sorted(file_set.batches & existing_batches)
        ]
        return batch_folders + [
            self.folder / _MERGES / name
            for file_set in file_sets
            for name in sorted(file_set.replaces)
        ]

    def successors(self) -> list[Folder]:
        """Return the compacted folders that now contain the rows of the superseded folders."""
        return [file_set.folder for file_set in self._merges()]

    def holders(self) -> dict[str, Folder]:
        """Map each batch to the folder that currently contains its rows: its own or a compacted file set's."""
        batch_folders = {batch: self.folder / batch for batch in self.folder.names()}
        return batch_folders | {
            batch: file_set.folder
            for file_set in self._merges()
            for batch in file_set.batches
        }

    def _write_merged(
        self, df: DataFrame, estimated_bytes: float, target_bytes: int, key: str | None
    ) -> Folder:
        """Stage a DataFrame of about `estimated_bytes` of Parquet as files of about `target_bytes` each.

        Each file is written by one task, which would have to parse, filter and sort many times the file's size.
        For large inputs, a first pass does that work on all cores and writes small runs partitioned by key.
        The final tasks only concatenate the runs, whose actual size determines the number of files.
        """
        staging_dir = self.staging_folder()
        options = {} if key is None else point_lookup_write_options(key)

        def sort_by_key(input_df: DataFrame) -> DataFrame:
            return input_df if key is None else input_df.sortWithinPartitions(key)

        def coalesce_to_target_size(
            input_df: DataFrame, total_bytes: float
        ) -> DataFrame:
            return input_df.coalesce(max(1, ceil(total_bytes / target_bytes)))

        with scratch_scope():
            if estimated_bytes <= _SINGLE_TASK_MAX_BYTES:
                output_df = sort_by_key(coalesce_to_target_size(df, estimated_bytes))
            else:
                runs_dir = self.staging_folder()
                rebalanced_df = df if key is None else df.hint("rebalance", key)
                sort_by_key(rebalanced_df).write.options(**options).parquet(
                    runs_dir.path, mode="append"
                )
                runs_df = scan_with_schema(
                    self.root.spark, [runs_dir.path], PARQUET, df.schema
                )
                output_df = coalesce_to_target_size(
                    runs_df, sum(size for _, size in runs_dir.data_files())
                )
            output_df.write.options(**options).parquet(staging_dir.path, mode="append")
        return staging_dir

    def _merges(self, skip: int = 0) -> list[CompactedFileSet]:
        """Return the compacted file sets that have not been superseded, ignoring the latest `skip` compactions."""
        file_sets = []
        for name in (self.folder / _MERGES).names()[::-1][skip:]:
            if not any(name in file_set.replaces for file_set in file_sets):
                index = json.loads(
                    (self.folder / _MERGES / name / _MERGE_INDEX).read_text()
                )
                file_sets.append(
                    CompactedFileSet(
                        self.folder / _MERGES / name,
                        **{field: set(names) for field, names in index.items()},
                    )
                )
        return file_sets

    def _pending_deletes(self, file_sets: Sequence[CompactedFileSet]) -> list[str]:
        delete_batches = [] if self.deletes is None else self.deletes.batches()
        return sorted(
            set(delete_batches).difference(
                *(file_set.settled for file_set in file_sets)
            )
        )

    def _scan(self, folders: Sequence[Folder], spark: SparkSession) -> DataFrame | None:
        paths = [folder.path for folder in folders]
        if paths and self.schema is not None:
            return scan_with_schema(spark, paths, self.file_format, self.schema)
        return (scan_csv if self.file_format == CSV else scan_parquet)(spark, *paths)

    def _located(
        self,
        uncompacted_batches: Sequence[str],
        file_sets: Sequence[CompactedFileSet],
        pending_deletes: Sequence[str],
    ) -> DataFrame | None:
        dfs = (
            [self._placed([self.folder / batch for batch in uncompacted_batches])]
            if uncompacted_batches
            else []
        )
        if file_sets:
            compacted_schema = self.schema and self.schema[:].add(BATCH, "string").add(
                ORIGIN, "string"
            ).add(ROW, "long")
            compacted_store = replace(
                self, file_format=PARQUET, schema=compacted_schema
            )
            dfs.append(
                compacted_store._placed([file_set.folder for file_set in file_sets])
            )
        if not dfs:
            return None
        if not pending_deletes:
            return union_by_name(dfs)
        is_deleted = F.expr(f"{BATCH} = batch AND {self.deleted_when}")
        return union_by_name(dfs).join(
            self.deletes.read(*pending_deletes), is_deleted, "left_anti"
        )

    def _placed(self, folders: Sequence[Folder]) -> DataFrame:
        """Read the folders with metadata columns. Files are identified as `<folder>/<name>` so the lake can be moved."""
        spark = self.root.spark
        relative_path = F.substring_index("_metadata.file_path", "/", -2)
        df = self._scan(folders, get_listing_session(spark, len(folders)))
        if ORIGIN in df.columns:
            return bind_to_session(df.withColumn(FILE, relative_path), spark)
        batch_name = F.url_decode(
            F.replace(
                F.substring_index(relative_path, "/", 1), F.lit("+"), F.lit("%2B")
            )
        )
        row_index = (
            F.col("_metadata.row_index")
            if self.file_format == PARQUET
            else F.lit(None).cast("long")
        )
        return bind_to_session(
            df.withColumns(
                {
                    BATCH: batch_name,
                    FILE: relative_path,
                    ORIGIN: relative_path,
                    ROW: row_index,
                }
            ),
            spark,
        )


def append_split(
    df: DataFrame,
    route: Column,
    stores: Mapping[str, BatchStore],
    batch: str,
    drop: Sequence[str] = (),
) -> bool:
    """Append each row to the store named by `route` in a single pass. Return whether the input had to be read.

    All stores must use the same file format, and routes with no rows are not written. A retry only adds the
    batch to stores that lack it. `drop` lists columns needed only by `route`. Tasks do not sort or buffer rows.
    """
    validate_folder_name(batch)
    pending_stores = {
        name: store for name, store in stores.items() if not store.has(batch)
    }
    if not pending_stores:
        logger.info("every side already holds %s", batch)
        return False
    first_store = next(iter(pending_stores.values()))
    routed_df = with_concurrent_writers(
        df.withColumn(_SPLIT_COLUMN, route).drop(*drop), max(len(stores), 2)
    )
    partitions = _list_partitions(
        first_store.write_staged(routed_df, first_store.file_format, [_SPLIT_COLUMN]),
        _SPLIT_COLUMN,
    )
    for name, store in pending_stores.items():
        if name in partitions:
            publish(partitions[name], store.folder / batch)
    return True


def append_split_batches(
    df: DataFrame,
    route: Column,
    stores: Mapping[str, BatchStore],
    drop: Sequence[str] = (),
) -> None:
    """Like `append_split`, but write multiple batches in one job, taking each row's batch name from `_batch`.

    Rebalancing writes a small batch as one file and splits a large batch across tasks.
    """
    first_store = next(iter(stores.values()))
    routed_df = df.withColumn(_SPLIT_COLUMN, route).drop(*drop).hint("rebalance", BATCH)
    for name, folder in _list_partitions(
        first_store.write_staged(
            routed_df, first_store.file_format, [_SPLIT_COLUMN, BATCH]
        ),
        _SPLIT_COLUMN,
    ).items():
        existing_batches = set(stores[name].batches())
        stores[name].commit(
            {
                batch: partition
                for batch, partition in _list_partitions(folder, BATCH).items()
                if batch not in existing_batches
            }
        )


def _list_partitions(output_dir: Folder, column: str) -> dict[str, Folder]:
    """Map each value of the partition column to its folder in a partitioned write."""
    partition_names = (
        name for name in output_dir.names(hidden=True) if name.startswith(f"{column}=")
    )
    return {
        unquote(name.partition("=")[2]): output_dir / name for name in partition_names
    }
