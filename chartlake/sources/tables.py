"""Parquet tables updated on each load, either by full replacement or by merging on a key.

Keyed tables can be optimized for point lookups, using either Spark bucketing or Parquet
statistics and Bloom filters.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from math import ceil
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.operators.joins import merge_by_key, filter_by_keys
from chartlake.sources.buckets import scan_buckets, write_buckets
from chartlake.sources.folders import Folder, validate_folder_name
from chartlake.sources.scans import (
    as_pattern,
    point_lookup_write_options,
    scan_with_schema,
)
from chartlake.sources.scratch import publish
from chartlake.sources.stores import PARQUET, Dataset

logger = logging.getLogger(__name__)

CombineFn = Callable[[DataFrame], DataFrame]

ROWS_PER_BUCKET = 2_000_000

_SEGMENT_METADATA_FILE = "_SEGMENT"
_write_locks: dict[str, Lock] = {}


@dataclass(frozen=True)
class SnapshotTable(Dataset):
    """A Parquet table that is fully replaced on each write. Versions are folders named `<number>-<load name>`."""

    kind = "snapshots"

    def current(self) -> Folder | None:
        versions = self.folder.names()
        return self.folder / versions[-1] if versions else None

    def read(self) -> DataFrame | None:
        """Read the latest version. Return None if no version has been written."""
        current = self.current()
        return (
            None
            if current is None
            else self.root.spark.read.parquet(as_pattern(current.path))
        )

    def loads(self) -> list[str]:
        """Return the names of the loads applied so far, oldest first."""
        return [version.partition("-")[2] for version in self.folder.names()]

    def has(self, load_name: str) -> bool:
        return load_name in self.loads()

    def version(self, load_name: str) -> Folder:
        """Return the latest version written by the given load."""
        return self.folder / dict(zip(self.loads(), self.folder.names()))[load_name]

    def superseded(self, keep: int = 1) -> list[Folder]:
        """Return all versions except the latest `keep`."""
        return [self.folder / version for version in self.folder.names()[:-keep]]

    def successors(self) -> list[Folder]:
        """Return the latest version, which replaces the superseded ones."""
        return [self.folder / version for version in self.folder.names()[-1:]]

    def replace(
        self,
        rows: DataFrame,
        load_name: str = "rebuild",
        partition_by: Sequence[str] = (),
        expected_rows: int | None = None,
    ) -> DataFrame:
        """Write `rows` as a new version and read it back. Raise before publishing if the count is not `expected_rows`."""
        validate_folder_name(load_name)
        reader = self.root.spark.read.schema(rows.schema)
        staging_dir = self.write_staged(rows, PARQUET, partition_by)
        if (
            expected_rows is not None
            and (actual_rows := reader.parquet(staging_dir.path).count())
            != expected_rows
        ):
            raise RuntimeError(
                f"{actual_rows} rows instead of {expected_rows} were written for {self.folder.path}"
            )
        if versions := self.folder.names():
            self.enrol()
        version_number = int(versions[-1].partition("-")[0]) + 1 if versions else 1
        version_dir = self.folder / f"{version_number:010d}-{load_name}"
        publish(staging_dir, version_dir)
        return reader.parquet(as_pattern(version_dir.path))

    def update(
        self, load_name: str, merge_fn: Callable[[DataFrame | None], DataFrame]
    ) -> DataFrame:
        """Replace the table with `merge_fn(current rows)` and return the result. Idempotent per load name."""
        if self.has(load_name):
            logger.info("%s already holds %s", self.folder.path, load_name)
            return self.read()
        return self.replace(merge_fn(self.read()), load_name)


class Segment(NamedTuple):
    """Metadata for the files written by one load of a keyed table."""

    folder: Folder
    rows: int
    schema: dict
    buckets: int | None = None


@dataclass(frozen=True)
class MergedTable(Dataset):
    """A merge-on-read Parquet table with one row per key. Write cost scales with the load size, not the table size.

    Each load adds a segment named `<number>-<first covered number>-<load name>`, and readers use `combine` to
    merge a key's rows across segments. Once the newer segments total `fold_at` times the rows of an older
    one, the next load compacts them all into its own segment. The segment count and write amplification are
    therefore both logarithmic. `combine` must be commutative and associative, and keys must not be null.
    Without `combine`, the table is an append-only log that keeps every row.
    """

    kind = "segments"

    keys: Sequence[str] = ()
    combine: CombineFn | None = None
    fold_at: float = 0.5
    until: str | None = None

    def before(self, load_name: str) -> "MergedTable":
        """Return a view of the table as it was before the given load, even when retrying an already committed load."""
        return replace(self, until=load_name)

    def loads(self) -> list[str]:
        """Return the names of the loads applied so far, oldest first."""
        return [name.split("-", 2)[2] for name in self._names()]

    def has(self, load_name: str) -> bool:
        return load_name in self.loads()

    def add(
        self, changes_df: DataFrame, load_name: str, keep: Column | None = None
    ) -> None:
        """Merge changes with one row per key into the table. Idempotent per load name.

        `keep` filters the rows written to the new segment, including those from compacted segments.
        """
        validate_folder_name(load_name)
        with _write_locks.setdefault(self.folder.path, Lock()):
            if self.has(load_name):
                logger.info("%s already holds %s", self.folder.path, load_name)
                return
            segments = self._segments()
            segment_number = len(self._names()) + 1
            row_counts = [max(segment.rows, 1) for segment in segments]
            compactable_indexes = (
                i
                for i, row_count in enumerate(row_counts)
                if sum(row_counts[i + 1 :]) >= self.fold_at * row_count
            )
            retained_segments = segments[: next(compactable_indexes, len(segments))]
            segments_to_compact = segments[len(retained_segments) :]
            rows = (
                self._combined(self._scan(segments_to_compact).unionByName(changes_df))
                if segments_to_compact
                else changes_df
            )
            staging_dir = self._write(
                rows if keep is None else rows.where(keep),
                retained_segments,
                segments_to_compact,
            )
            first_number = (
                segments_to_compact[0].folder.name.split("-")[1]
                if segments_to_compact
                else segment_number
            )
            if segments_to_compact:
                self.enrol()
            publish(
                staging_dir,
                self.folder / f"{segment_number:010d}-{first_number}-{load_name}",
            )

    def read(self) -> DataFrame | None:
        """Read the current rows, or return None before the first load.

        If the oldest segment is much larger than the rest, it is read without a shuffle.
        """
        if not (segments := self._segments()):
            return None
        base_segment, *delta_segments = segments
        if not delta_segments or self.combine is None:
            return self._scan(segments)
        if (
            base_segment.buckets is None
            and 16 * sum(segment.rows for segment in delta_segments) < base_segment.rows
        ):
            return merge_by_key(
                self._scan([base_segment]),
                self._scan(delta_segments),
                self.keys,
                self.combine,
            )
        return self.combine(self._scan(segments))

    def read_matching(self, keys_df: DataFrame) -> DataFrame | None:
        """Read the current rows whose first key appears in `keys_df`, or return None before the first load."""
        if not (segments := self._segments()):
            return None
        matching_df = filter_by_keys(
            self._scan(segments), keys_df, self.keys[0], segments[0].buckets
        )
        return self._combined(matching_df) if len(segments) > 1 else matching_df

    def superseded(self, keep: int = 1) -> list[Folder]:
        """Return the segments that are not needed to read the table as of any of its latest `keep` loads."""
        names = self._names()
        required_names = {
            name
            for end in range(len(names) + 1)[-keep:]
            for name in _select_covering_segments(names[:end])
        }
        return [self.folder / name for name in names if name not in required_names]

    def successors(self) -> list[Folder]:
        """Return the live segments, which also contain the rows of the superseded ones."""
        return [self.folder / name for name in _select_covering_segments(self._names())]

    def _names(self) -> list[str]:
        names = self.folder.names()
        return names[
            : next(
                (
                    i
                    for i, name in enumerate(names)
                    if name.split("-", 2)[2] == self.until
                ),
                None,
            )
        ]

    def _segments(self) -> list[Segment]:
        return [
            Segment(folder, **json.loads((folder / _SEGMENT_METADATA_FILE).read_text()))
            for folder in self.successors()
        ]

    def _combined(self, rows: DataFrame) -> DataFrame:
        return rows if self.combine is None else self.combine(rows)

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        paths = [segment.folder.path for segment in segments]
        return scan_with_schema(
            self.root.spark, paths, PARQUET, StructType.fromJson(segments[0].schema)
        )

    def _write(
        self,
        rows: DataFrame,
        retained_segments: Sequence[Segment],
        segments_to_compact: Sequence[Segment],
    ) -> Folder:
        with self._new_segment(rows) as (observed_df, folder):
            observed_df.write.parquet(folder.path, mode="append")
        return folder

    @contextmanager
    def _new_segment(
        self, rows: DataFrame, buckets: int | None = None
    ) -> Iterator[tuple[DataFrame, Folder]]:
        """Yield an observed DataFrame and a staging folder to write it to, then write the segment metadata."""
        observation = Observation()
        folder = self.staging_folder()
        yield rows.observe(observation, F.count("*").alias("rows")), folder
        metadata = {
            "rows": observation.get["rows"],
            "schema": rows.schema.jsonValue(),
            "buckets": buckets,
        }
        (folder / _SEGMENT_METADATA_FILE).write_lines([json.dumps(metadata)])


class IndexedTable(MergedTable):
    """A `MergedTable` sorted by its first key, with a Bloom filter on that key.

    Lookups skip row groups using the Bloom filter and skip pages using their min/max statistics.
    """

    def _write(
        self,
        rows: DataFrame,
        retained_segments: Sequence[Segment],
        segments_to_compact: Sequence[Segment],
    ) -> Folder:
        key = self.keys[0]
        partitioned_df = (
            rows.repartitionByRange(key, F.xxhash64(*rows.columns))
            if segments_to_compact
            else rows
        )
        with self._new_segment(partitioned_df.sortWithinPartitions(key)) as (
            observed_df,
            folder,
        ):
            observed_df.write.options(**point_lookup_write_options(key)).parquet(
                folder.path, mode="append"
            )
        return folder


class BucketedTable(MergedTable):
    """A `MergedTable` bucketed by its first key, which must not be skewed.

    A lookup reads only the key's bucket, and neither combining segments nor joining on the key
    shuffles stored rows. The table starts with one bucket per core and can gain more on a full compaction.
    """

    def _write(
        self,
        rows: DataFrame,
        retained_segments: Sequence[Segment],
        segments_to_compact: Sequence[Segment],
    ) -> Folder:
        spark, key = rows.sparkSession, self.keys[0]
        min_buckets = ceil(
            sum(segment.rows for segment in segments_to_compact) / ROWS_PER_BUCKET
        )
        n_buckets = (
            retained_segments[0].buckets
            if retained_segments
            else max(min_buckets, spark.sparkContext.defaultParallelism)
        )
        with self._new_segment(rows.repartition(n_buckets, key), n_buckets) as (
            observed_df,
            folder,
        ):
            write_buckets(observed_df, folder, key, n_buckets)
        return folder

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        segment_numbers = ",".join(
            segment.folder.name.partition("-")[0] for segment in segments
        )
        pattern = f"{self.folder.location}/{{{segment_numbers}}}-*"
        schema = StructType.fromJson(segments[0].schema)
        return scan_buckets(
            self.root.spark, pattern, schema, self.keys[0], segments[0].buckets
        )


def _select_covering_segments(names: list[str]) -> list[str]:
    """Return the subset of segment names that together cover every load in `names`, oldest first."""
    covering_names, segment_number = [], len(names)
    while segment_number:
        covering_names.append(names[segment_number - 1])
        segment_number = int(names[segment_number - 1].split("-")[1]) - 1
    return covering_names[::-1]
