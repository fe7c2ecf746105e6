"""Reclaim storage from superseded versions, old stream state, compacted batches and recovered Quarantine batches.

An expired folder is marked and emptied, but the folder and its manifest remain: the name records that
the load was applied, and the manifest records what it contained. The library only deletes files that it
wrote in the same run. Folders from earlier runs are marked and reported, and left for the storage
lifecycle policy to empty.

A folder never expires while its replacement files differ from their manifest, as it may be the last good copy.
"""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from chartlake.entities import ENTITIES
from chartlake.session import parallel_map
from chartlake.sources.folders import Folder
from chartlake.sources.lake import Lake
from chartlake.sources.manifests import MANIFEST_FILE, is_intact
from chartlake.sources.scratch import remove_own_files
from chartlake.sources.stores import BatchStore
from chartlake.sources.tables import MergedTable, SnapshotTable

logger = logging.getLogger(__name__)

EXPIRED_MARKER = "_EXPIRED"

# An interrupted load is retried from the state it started with, so the previous version must be retained too.
_STATE_VERSIONS_RETAINED = 2


class ExpiryStats(NamedTuple):
    """Counts of the data files and bytes that were deleted, and of those remaining in expired folders."""

    files: int
    bytes: int
    files_left: int
    bytes_left: int


def expire(
    lake: Lake,
    keep: int = 1,
    tables: Iterable[BatchStore | MergedTable | SnapshotTable] | None = None,
) -> ExpiryStats:
    """Expire archived Quarantine batches, and superseded folders that a dataset's latest `keep` versions do not need.

    `tables` defaults to every dataset in which any run has replaced files. Bronze, Silver rows and
    pending Quarantine batches are never affected. Expiry is idempotent and safe to interrupt.
    Folders whose replacement is damaged are retained, and a warning is logged.
    """
    if keep < 1:
        raise ValueError("the current version must be kept")
    folders = [
        folder
        for entity in ENTITIES
        for folder in _list_expirable_archives(lake, entity)
    ]
    for table in lake.replacing_datasets() if tables is None else tables:
        if not _find_damaged_folders(lake, table.successors()):
            folders += table.superseded(
                max(keep, _STATE_VERSIONS_RETAINED)
                if table.path.startswith("state/")
                else keep
            )
    results = parallel_map(lake.spark, _expire_folder, folders)
    return ExpiryStats(
        *(sum(result[i] for result in results) for i in range(len(ExpiryStats._fields)))
    )


def expire_old_state(*tables: MergedTable | SnapshotTable) -> None:
    """Expire the folders that the latest load made obsolete in the given state tables."""
    for table in tables:
        for folder in set(table.superseded(_STATE_VERSIONS_RETAINED)) - set(
            table.superseded(_STATE_VERSIONS_RETAINED + 1)
        ):
            _expire_folder(folder)


def is_expired(folder: Folder) -> bool:
    return (folder / EXPIRED_MARKER).exists()


def _list_expirable_archives(lake: Lake, entity: str) -> list[Folder]:
    """List the archived Quarantine batches, except those still needed as a backup for damaged recovered files."""
    archive = lake.archive(entity)
    recovered_folders = lake.recovered(entity).holders()
    folders = [archive.folder / batch for batch in archive.batches()]
    replacements = {
        folder: recovered_folders[folder.name]
        for folder in folders
        if folder.name in recovered_folders and not is_expired(folder)
    }
    damaged = _find_damaged_folders(lake, list(set(replacements.values())))
    return [folder for folder in folders if replacements.get(folder) not in damaged]


def _find_damaged_folders(lake: Lake, folders: list[Folder]) -> set[Folder]:
    damaged = {
        folder
        for folder, intact in zip(folders, parallel_map(lake.spark, is_intact, folders))
        if not intact
    }
    for folder in damaged:
        logger.warning(
            "%s differs from its manifest, so what it has replaced is kept", folder.path
        )
    return damaged


def _expire_folder(folder: Folder) -> ExpiryStats:
    (folder / EXPIRED_MARKER).touch()
    deleted_sizes = remove_own_files(folder, sparing=[EXPIRED_MARKER, MANIFEST_FILE])
    remaining_sizes = [size for _, size in folder.data_files()]
    return ExpiryStats(
        len(deleted_sizes),
        sum(deleted_sizes),
        len(remaining_sizes),
        sum(remaining_sizes),
    )
