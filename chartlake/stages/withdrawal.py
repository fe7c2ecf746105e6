"""Withdraw bad or test uploads from a loaded lake, and correct live Gold for the affected patients.

A withdrawal first logs the affected rows and drives all later steps from that log. It can therefore be
interrupted at any point and rerun under the same name, even if the rows are no longer visible.
It reads only the batches that the routing log lists for its uploads, plus any batches that have no log entry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.entities import ENTITIES, UNKNOWN_ENTITY
from chartlake.operators.columns import create_empty_df, union_by_name
from chartlake.operators.joins import lookup_join
from chartlake.operators.routing import QUARANTINE, SILVER
from chartlake.sources.lake import UPLOAD_ID_SQL, Lake
from chartlake.sources.scratch import materialize, scratch_scope
from chartlake.sources.stores import BATCH
from chartlake.stages.gold import correct_gold, require_finished_loads
from chartlake.stages.receipts import receipts, filter_batches_with_receipts
from chartlake.stages.removal import remove_uploads
from chartlake.stages.routing import find_batches_without_files

_LOG_NAME = "withdrawals"
_COUNT_COLUMNS = ("clean_rows", "recovered_rows", "waiting_rows")
_AFFECTED_ROWS_SCHEMA = (
    "withdrawal string, entity string, batch string, file_key string, side string, patient string, "
    "clean_rows bigint, recovered_rows bigint, waiting_rows bigint"
)


@scratch_scope()
def withdraw(lake: Lake, uploads: DataFrame, name: str) -> str:
    """Withdraw the uploads listed in a `file_key` column and return the name of the load that corrects live Gold.

    Order, duplicates, and unknown or already removed keys have no effect. An upload that is resent
    in a later batch is included again. Rows that a withdrawn upload had replaced are not restored.
    Gold tables that use a full refresh reflect the withdrawal at their next rebuild.

    Recoveries and compactions may run concurrently. If a recovery archives a batch while its rows are
    being counted, the withdrawal fails before making any changes and can be retried.
    """
    load = f"withdrawal-{name}"
    log = lake.log(_LOG_NAME)
    require_finished_loads(lake, besides=load)
    if not log.has(load):
        file_keys_df = materialize(uploads.select("file_key").distinct())
        log.append(
            _count_upload_rows(lake, file_keys_df).withColumn(
                "withdrawal", F.lit(name)
            ),
            load,
        )
    affected_df = log.read(load)
    remove_uploads(lake, affected_df, load)

    position_deletes = (lake.recovered(entity).deletes for entity in ENTITIES)
    deleted_dfs = [
        affected_df.where(F.col("side") == SILVER),
        *(deletes.read(load) for deletes in position_deletes if deletes.has(load)),
    ]
    correct_gold(
        lake, load, union_by_name(df.select("batch", "patient") for df in deleted_dfs)
    )
    return load


def read_withdrawal_log(lake: Lake) -> DataFrame:
    """Return the counts of clean, recovered and still quarantined rows per withdrawal, entity and upload."""
    by_upload = (
        lake.log(_LOG_NAME)
        .read_as(_AFFECTED_ROWS_SCHEMA)
        .groupBy("withdrawal", "entity", "file_key")
    )
    return by_upload.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    )


def _count_upload_rows(lake: Lake, uploads: DataFrame) -> DataFrame:
    """Count the uploads' rows per store and batch, broken down by patient for clean Silver."""
    unrelated_batches = find_batches_without_files(lake, uploads)
    tombstones = lake.removed_uploads(QUARANTINE)
    count_dfs = [create_empty_df(lake.spark, _AFFECTED_ROWS_SCHEMA)]

    def append_counts(df: DataFrame, entity: str, side: str, count_col: str) -> None:
        matched_df = lookup_join(
            df.withColumnRenamed(BATCH, "batch"), uploads, "file_key", "left_semi"
        )
        counts_df = matched_df.groupBy(matched_df.drop(count_col).columns).agg(
            F.sum(count_col).alias(count_col)
        )
        count_dfs.append(
            counts_df.withColumns({"entity": F.lit(entity), "side": F.lit(side)})
        )

    for entity in (*ENTITIES, UNKNOWN_ENTITY):
        clean_batches, quarantined_batches, recovered_batches = (
            sorted(set(get_store(entity).batches()) - unrelated_batches)
            for get_store in (lake.clean, lake.quarantine, lake.recovered)
        )
        pending_batches = sorted(set(quarantined_batches) - set(recovered_batches))
        patient = (
            F.lit(None).cast("string").alias("patient")
            if entity == UNKNOWN_ENTITY
            else F.col("patient")
        )
        for side, batches, count_col in (
            (SILVER, clean_batches, "clean_rows"),
            (QUARANTINE, pending_batches, "waiting_rows"),
        ):
            if batches:
                select_cols = (
                    BATCH,
                    F.expr(UPLOAD_ID_SQL).alias("file_key"),
                    patient,
                    F.lit(1).alias(count_col),
                )
                append_counts(
                    lake.routed(side, entity).located(*batches).select(*select_cols),
                    entity,
                    side,
                    count_col,
                )
        if batches := filter_batches_with_receipts(lake, entity, recovered_batches):
            receipts_df = (
                receipts(lake, entity)
                .located(*batches)
                .select(BATCH, "file_key", "recovered_rows")
            )
            removed_df = tombstones.read_as(tombstones.schema).withColumnRenamed(
                "batch", BATCH
            )
            append_counts(
                receipts_df.join(removed_df, [BATCH, "file_key"], "left_anti"),
                entity,
                QUARANTINE,
                "recovered_rows",
            )
    return union_by_name(count_dfs).select(count_dfs[0].columns)
