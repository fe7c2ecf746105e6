"""Quarantine to Silver: repair the rows, append them as Parquet, and only then archive the Quarantine batch.

A recovered batch has the same name as its Quarantine batch. Its receipts are committed before its rows,
so after an interruption the next run can tell which write is missing, or whether only cleanup remains.
Cleanup also deletes the rows of uploads that were removed while the repair was running.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.entities import ENTITIES, SOURCE_FILE
from chartlake.operators.columns import create_empty_df, union_with_label
from chartlake.operators.repair import HeaderRepair
from chartlake.session import parallel_map, together
from chartlake.sources.lake import UPLOAD_ID_SQL, Lake
from chartlake.sources.stores import BATCH
from chartlake.stages.receipts import RECEIPTS_SCHEMA, delete_removed_rows, receipts

MAX_BATCHES_PER_JOB = 1000

_COUNT_COLUMNS = ("recovered_rows", "cells_changed", "nulls_left")


def recover_quarantine(lake: Lake, entities: Sequence[str] = ENTITIES) -> None:
    """Recover quarantined batches, skipping files of unknown entity. Runs no Spark job if Quarantine is empty."""
    append_repaired(lake, entities)
    retire_recovered(lake, entities)


def append_repaired(lake: Lake, entities: Sequence[str] = ENTITIES) -> None:
    """Repair each pending batch, append it to recovered Silver without lineage, and log the repairs per file."""
    parallel_map(
        lake.spark,
        lambda entity: _append_repaired(
            lake, entity, lake.quarantine(entity).batches()
        ),
        entities,
    )


def recover_batches(lake: Lake, entity: str, batches: Sequence[str]) -> None:
    """Recover and archive the given batches, skipping any that are no longer in Quarantine."""
    pending_batches = lake.quarantine(entity).among(batches)
    _append_repaired(lake, entity, pending_batches)
    _archive_recovered_batches(lake, entity, pending_batches)


def retire_recovered(lake: Lake, entities: Sequence[str] = ENTITIES) -> None:
    """Archive the batches whose repaired rows are committed. Batches that arrived since stay in Quarantine."""
    for entity in entities:
        _archive_recovered_batches(lake, entity, lake.quarantine(entity).batches())


def read_recovery_log(lake: Lake) -> DataFrame:
    """Return one row per recovered file, with its `batch`, the repair applied and the change counts."""
    empty_df = create_empty_df(lake.spark, f"{RECEIPTS_SCHEMA}, {BATCH} string")
    receipts_df = union_with_label(
        {entity: receipts(lake, entity).located() or empty_df for entity in ENTITIES}
    )
    by_file = receipts_df.groupBy(
        "file_key", "entity", "repair", F.col(BATCH).alias("batch")
    )
    return by_file.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _append_repaired(lake: Lake, entity: str, pending_batches: Sequence[str]) -> None:
    """Repair pending batches in shared Spark jobs, but store and commit each batch separately."""
    recovered_store = lake.recovered(entity)
    receipt_store = receipts(lake, entity)

    def repair_batches(batches: list[str]) -> None:
        quarantined_df = (
            lake.quarantine(entity)
            .located(*batches)
            .withColumn(SOURCE_FILE, F.expr(UPLOAD_ID_SQL))
        )
        repair = HeaderRepair(quarantined_df, entity, BATCH)
        unlogged_batches = sorted(set(batches) - set(receipt_store.among(batches)))
        # Receipts are so small that AQE would coalesce them, leaving one task to write every batch's file.
        n_tasks = min(len(batches), lake.spark.sparkContext.defaultParallelism)
        receipts_df = (
            repair.receipts().repartition(n_tasks)
            if len(batches) > 1
            else repair.receipts()
        )
        staged_receipts, staged_rows = together(
            lake.spark,
            lambda: receipt_store.stage(receipts_df, unlogged_batches),
            lambda: recovered_store.stage(repair.rows(), batches),
        )
        receipt_store.commit(staged_receipts)
        recovered_store.commit(staged_rows)

    unrecovered_batches = sorted(
        set(pending_batches) - set(recovered_store.among(pending_batches))
    )
    for start in range(0, len(unrecovered_batches), MAX_BATCHES_PER_JOB):
        repair_batches(unrecovered_batches[start : start + MAX_BATCHES_PER_JOB])


def _archive_recovered_batches(
    lake: Lake, entity: str, pending_batches: Sequence[str]
) -> None:
    quarantine_store = lake.quarantine(entity)
    archive_store = lake.archive(entity)
    recovered_batches = lake.recovered(entity).among(pending_batches)
    delete_removed_rows(lake, entity, recovered_batches, f"recovery-{uuid.uuid4().hex}")
    for batch in recovered_batches:
        quarantine_store.retire(batch, archive_store)
