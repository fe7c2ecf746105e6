"""Track repaired rows with recovery receipts, so they can be deleted when their source upload is removed.

Recovered rows have no lineage columns. Receipts record which rows, and how many copies of each, an
upload contributed to a batch. For each group of identical rows, a batch retains the first N, where N is
the number its remaining uploads contributed, and the rest are deleted by position. This rule does not
depend on earlier deletes, so it is idempotent and concurrent jobs produce the same result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.operators.joins import lookup_join
from chartlake.operators.ordered import OrderedGroups, before
from chartlake.operators.repair import row_digest
from chartlake.operators.routing import QUARANTINE
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import (
    materialize,
    materialize_with_counts,
    scratch_scope,
)
from chartlake.sources.stores import BATCH, ORIGIN, ROW, BatchStore

RECEIPTS_SCHEMA = (
    "file_key string, repair string, recovered_rows bigint, cells_changed bigint, nulls_left bigint, "
    "digests array<binary>"
)

_DUPLICATE_ROW_KEY = [BATCH, "digest"]


def receipts(lake: Lake, entity: str) -> BatchStore:
    """Return the store of `HeaderRepair.receipts`, keyed by recovered batch name."""
    return lake.store(
        f"logs/recovery/{entity}", schema=StructType.fromDDL(RECEIPTS_SCHEMA)
    )


def filter_batches_with_receipts(
    lake: Lake, entity: str, batches: Sequence[str]
) -> list[str]:
    """Return the batches that have both their repaired rows and their receipts stored."""
    return receipts(lake, entity).among(lake.recovered(entity).among(batches))


@scratch_scope()
def delete_removed_rows(
    lake: Lake, entity: str, batches: Sequence[str], name: str
) -> None:
    """Delete the remaining rows of removed uploads from the given recovered batches. Idempotent per `name`.

    Runs no Spark job if the lake has no removals, and one small job if none affect these batches.
    """
    recovered_store = lake.recovered(entity)
    removals_store = lake.removed_uploads(QUARANTINE)
    if (
        not removals_store.batches()
        or recovered_store.deletes.has(name)
        or not (batches := filter_batches_with_receipts(lake, entity, batches))
    ):
        return
    removed_uploads_df = (
        removals_store.read()
        .where(F.col("batch").isin(batches))
        .withColumnRenamed("batch", BATCH)
    )
    if not (
        batches := [
            batch for (batch,) in removed_uploads_df.select(BATCH).distinct().collect()
        ]
    ):
        return

    digest = row_digest(*recovered_store.schema.names).alias("digest")
    recovered_df = recovered_store.located(*batches).select(
        BATCH, ORIGIN, ROW, "patient", digest
    )
    retained_counts_df = _count_retained_copies(
        receipts(lake, entity).located(*batches), removed_uploads_df
    )
    candidates_df = materialize(
        lookup_join(recovered_df, retained_counts_df, _DUPLICATE_ROW_KEY, "inner")
    )
    ranked_groups = OrderedGroups.of(
        candidates_df, _DUPLICATE_ROW_KEY, [ORIGIN, ROW]
    ).annotate(earlier=before(F.sum, F.lit(1)))
    excess_df = ranked_groups.rows.where(
        F.zeroifnull("earlier") >= F.col("copies")
    ).select(BATCH, "patient", ORIGIN, ROW)
    deletes_df, (n_deletes,) = materialize_with_counts(
        excess_df.toDF(*recovered_store.deletes.schema.names), F.lit(True)
    )
    if n_deletes:
        recovered_store.deletes.append(deletes_df, name)


def _count_retained_copies(
    receipts_df: DataFrame, removed_uploads_df: DataFrame
) -> DataFrame:
    """For each row that a removed upload contributed to a batch, count the `copies` from the remaining uploads."""

    def select_digests(how: str) -> DataFrame:
        return lookup_join(
            receipts_df, removed_uploads_df, [BATCH, "file_key"], how
        ).select(BATCH, F.explode("digests").alias("digest"))

    removed_digests_df = materialize(select_digests("left_semi").distinct())
    remaining_df = lookup_join(
        select_digests("left_anti"), removed_digests_df, _DUPLICATE_ROW_KEY, "left_semi"
    ).withColumn("copies", F.lit(1))
    grouped = (
        removed_digests_df.withColumn("copies", F.lit(0))
        .unionByName(remaining_df)
        .groupBy(_DUPLICATE_ROW_KEY)
    )
    return materialize(grouped.agg(F.sum("copies").alias("copies")))
