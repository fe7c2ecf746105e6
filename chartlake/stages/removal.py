"""Soft-delete the rows of uploads for all readers, without rewriting any batch.

Clean and quarantined rows carry their upload's key, so a tombstone for the upload is enough. Recovered rows
have no lineage and are located through their receipts. A removal writes its tombstones before looking for
recovered rows, and a recovery commits its rows before reading the tombstones, so if the two run
concurrently, at least one of them sees both writes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.entities import ENTITIES
from chartlake.operators.routing import QUARANTINE, SILVER
from chartlake.session import parallel_map
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialize_with_counts, scratch_scope
from chartlake.stages.receipts import delete_removed_rows

_UPLOAD_KEY = ["batch", "file_key"]


@scratch_scope()
def remove_uploads(lake: Lake, sides: DataFrame, name: str) -> None:
    """Remove the rows of each upload (`batch`, `file_key`) from the given `side`, Silver or Quarantine.

    Quarantined rows are removed whether they are pending or already recovered. Sides that were removed
    earlier are skipped. To resume after an interruption, rerun with the same `sides` and `name`.
    """

    def write_tombstones(side: str) -> None:
        tombstones = lake.removed_uploads(side)
        if not tombstones.has(name):
            requested_df = (
                sides.where(F.col("side") == side).select(_UPLOAD_KEY).distinct()
            )
            not_removed_df = requested_df.join(
                tombstones.read_as(tombstones.schema), _UPLOAD_KEY, "left_anti"
            )
            new_df, (n_new,) = materialize_with_counts(not_removed_df, F.lit(True))
            if n_new:
                tombstones.append(new_df, name)

    parallel_map(lake.spark, write_tombstones, [SILVER, QUARANTINE])
    if (quarantine_tombstones := lake.removed_uploads(QUARANTINE)).has(name):
        batches = [
            batch
            for (batch,) in quarantine_tombstones.read(name)
            .select("batch")
            .distinct()
            .collect()
        ]
        parallel_map(
            lake.spark,
            lambda entity: delete_removed_rows(lake, entity, batches, name),
            ENTITIES,
        )
