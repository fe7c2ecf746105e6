"""Compact the small batches that streaming and frequent uploads produce in Silver."""

import logging

from chartlake.entities import ENTITIES
from chartlake.operators.routing import QUARANTINE
from chartlake.session import parallel_map
from chartlake.sources.lake import Lake
from chartlake.sources.stores import TARGET_FILE_BYTES, BatchStore, CompactionResult
from chartlake.stages.receipts import receipts
from chartlake.stages.silver import get_silver_stores

logger = logging.getLogger(__name__)


def compact_silver(
    lake: Lake, target_bytes: int = TARGET_FILE_BYTES, purge: bool = False
) -> dict[str, CompactionResult]:
    """Compact each entity's two Silver stores, their deletes and their receipts, and return results by store path.

    Safe to interrupt, retry, or run concurrently with loads, recoveries and withdrawals. New Silver
    files are clustered for patient lookups, and `expire` deletes the old ones. With `purge`, large
    batches that contain deleted rows are rewritten too, so that no active file retains any.
    """
    silver_stores = [
        store
        for entity in ENTITIES
        for store in get_silver_stores(lake, entity).values()
    ]
    delete_stores = [
        lake.removed_uploads(QUARANTINE),
        *(silver_store.deletes for silver_store in silver_stores),
    ]
    receipt_stores = [receipts(lake, entity) for entity in ENTITIES]
    stores = {
        store.path: store
        for store in (*silver_stores, *delete_stores, *receipt_stores)
        if store.folder.exists()
    }

    def compact_store(store: BatchStore) -> CompactionResult:
        return store.compact(
            target_bytes, purge, key="patient" if store in silver_stores else None
        )

    results = dict(
        zip(stores, parallel_map(lake.spark, compact_store, stores.values()))
    )
    for path, result in results.items():
        logger.info("%s: merged %d batches, from %d files to %d", path, *result)
    return results
