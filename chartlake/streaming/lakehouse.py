"""End-to-end streaming pipeline: route and recover notified files, then update Gold and the risk tiers."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chartlake.entities import ENTITIES
from chartlake.sources.lake import Lake
from chartlake.stages.compaction import compact_silver
from chartlake.stages.gold import live_gold_table, merge_into_gold
from chartlake.stages.recovery import recover_quarantine
from chartlake.stages.silver import silver_rows
from chartlake.streaming.files import route_notified_files


def run_continuously(
    notifications_df: DataFrame,
    files_df: DataFrame,
    lake: Lake,
    every: str | None = None,
    compact_after: int = 100,
) -> StreamingQuery:
    """Incrementally update `patient_360_live` and its tier counts, compacting Silver every `compact_after` batches.

    Each step reads only the current micro-batch's Silver rows and the stored rows for that batch's keys.
    """

    def run_downstream_stages(batch_name: str) -> None:
        recover_quarantine(lake)
        merge_into_gold(
            lake,
            batch_name,
            *(silver_rows(lake, entity, batch_name) for entity in ENTITIES)
        )
        if len(live_gold_table(lake).loads()) % compact_after == 0:
            compact_silver(lake)

    return route_notified_files(
        notifications_df, files_df, lake, every, then=run_downstream_stages
    )
