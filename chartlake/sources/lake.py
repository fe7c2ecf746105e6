"""Directory layout of the data lake."""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import MapType, StringType, StructType

from chartlake.entities import (
    ABSENT_COLUMNS,
    EXTRA_FIELDS,
    SOURCE_FILE,
    get_data_columns,
)
from chartlake.operators.routing import QUARANTINE, SILVER
from chartlake.sources.folders import Folder, validate_folder_name
from chartlake.sources.scans import string_schema
from chartlake.sources.scratch import get_checkpoint_folder
from chartlake.sources.stores import BATCH, CSV, ORIGIN, PARQUET, ROW, BatchStore
from chartlake.sources.tables import CombineFn, MergedTable, SnapshotTable

CLEAN_BRANCH = "original_clean"
RECOVERED_BRANCH = "recovered"

# Identifies the upload a routed row came from. Rows without lineage fall back to their batch name.
UPLOAD_ID_SQL = f"coalesce({SOURCE_FILE}, {BATCH})"


class BatchNameConflictError(ValueError):
    """Raised when a batch name has already been used for different data."""


@dataclass(frozen=True)
class Lake:
    """Defines every dataset under one root folder, so that writers and readers use the same paths."""

    root: Folder

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """Open the lake at `root`, or a new one in the shared checkpoint folder if no root is given."""
        return cls(
            Folder(spark, root)
            if root
            else get_checkpoint_folder(spark) / f"chartlake-lake-{uuid.uuid4().hex}"
        )

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def claim(self, batch: str, source: Folder) -> None:
        """Reserve a batch name for the source's files. Retries may reuse the name, but different data may not."""
        validate_folder_name(batch)
        claims_folder = self.root / "logs/deliveries" / batch / source.name
        digest = hashlib.sha256(repr(source.files()).encode()).hexdigest()
        if claims_folder.names() not in ([], [digest]):
            raise BatchNameConflictError(
                f"the lake holds another {source.name} as {batch!r}; give this delivery a name of its own"
            )
        (claims_folder / digest).touch()

    def store(
        self, path: str, file_format: str = PARQUET, schema: StructType | None = None
    ) -> BatchStore:
        return BatchStore(self.root, path, file_format, schema)

    def merged(self, path: str, keys: Sequence[str], combine: CombineFn) -> MergedTable:
        return MergedTable(self.root, path, keys, combine)

    def table(self, path: str) -> SnapshotTable:
        return SnapshotTable(self.root, path)

    def replacing_datasets(self) -> list[BatchStore | MergedTable | SnapshotTable]:
        """Return all datasets that may contain superseded files: tables, streaming state and compacted stores."""
        return [
            dataset
            for dataset_cls in (BatchStore, MergedTable, SnapshotTable)
            for dataset in dataset_cls.enrolled(self.root)
        ]

    def bronze_batches(self) -> BatchStore:
        """Return the store of full tables ingested as well-formed CSV, of any size."""
        return self.store("bronze/batches", CSV)

    def bronze_uploads(self) -> Folder:
        """Return the landing folder for clinic CSV uploads. Each file has its own header and may be malformed."""
        return self.root / "bronze/uploads"

    def bronze_packs(self) -> BatchStore:
        """Return the store of uploads packed as Parquet (key, content) rows, for feeds with many small files."""
        return self.store("bronze/packs")

    def bronze_payloads(self) -> BatchStore:
        """Return the store of home-monitor payloads, parsed with their declared schema."""
        return self.store("bronze/payloads")

    def quarantine(self, entity: str) -> BatchStore:
        return self.routed(QUARANTINE, entity)

    def archive(self, entity: str) -> BatchStore:
        """Return the store of quarantined batches that have been recovered."""
        return self.store(f"archive/{entity}", CSV, _routed_schema(entity))

    def clean(self, entity: str) -> BatchStore:
        return self.routed(SILVER, entity)

    def routed(self, route: str, entity: str) -> BatchStore:
        """Return the clean Silver or Quarantine store, excluding rows from `removed_uploads`."""
        path = (
            f"silver/{entity}/{CLEAN_BRANCH}"
            if route == SILVER
            else f"quarantine/{entity}"
        )
        delete_condition = f"{UPLOAD_ID_SQL} = file_key"
        return BatchStore(
            self.root,
            path,
            CSV,
            _routed_schema(entity),
            self.removed_uploads(route),
            delete_condition,
        )

    def removed_uploads(self, route: str) -> BatchStore:
        """Return the store of tombstones for uploads whose rows on this route were replaced or withdrawn."""
        return self.store(
            f"deletes/{route}", schema=string_schema(["batch", "file_key"])
        )

    def recovered(self, entity: str) -> BatchStore:
        """Return the store of repaired rows. They have no lineage, so the store uses position deletes."""
        schema = string_schema(get_data_columns(entity)).add(
            EXTRA_FIELDS, MapType(StringType(), StringType())
        )
        delete_schema = string_schema(["batch", "patient", "file"]).add(
            "row_index", "long"
        )
        delete_store = self.store(
            f"deletes/{RECOVERED_BRANCH}/{entity}", schema=delete_schema
        )
        delete_condition = f"{ORIGIN} = file AND {ROW} = row_index"
        return BatchStore(
            self.root,
            f"silver/{entity}/{RECOVERED_BRANCH}",
            PARQUET,
            schema,
            delete_store,
            delete_condition,
        )

    def gold(self, name: str) -> SnapshotTable:
        return self.table(f"gold/{name}")

    def log(self, name: str) -> BatchStore:
        return self.store(f"logs/{name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. It is stored with the data because batch names derive from it."""
        return (self.root / "checkpoints" / stream_name).path


def _routed_schema(entity: str) -> StructType:
    return string_schema(
        [*get_data_columns(entity), EXTRA_FIELDS, ABSENT_COLUMNS, SOURCE_FILE]
    )
