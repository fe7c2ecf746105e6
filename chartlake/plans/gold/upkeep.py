"""Maintenance jobs for an incrementally loaded lake: data retention and storage audits."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import ENTITIES, OBSERVATIONS, PATIENTS
from chartlake.functions.times import build_batch_filters
from chartlake.operators.columns import union_by_name
from chartlake.operators.summary import SUMMARY_TABLE, build_patient_360
from chartlake.session import together
from chartlake.sources.feeds import open_lake_for_batch, read_feed, stream_feed
from chartlake.sources.lake import Lake
from chartlake.sources.scans import scan_parquet
from chartlake.sources.scratch import end_run
from chartlake.stages.audit import audit_storage
from chartlake.stages.gold import merge_into_gold
from chartlake.stages.retention import expire, is_expired
from chartlake.stages.silver import build_silver, silver_rows
from chartlake.streaming.summaries import maintain_tier_counts

logger = logging.getLogger(__name__)

_TOTAL_COLUMNS = ("total_observations", "total_encounters")


def expire_replaced_data(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
    cutoffs: Sequence[date] = (date(2023, 7, 1), date(2024, 1, 1), date(2024, 7, 1)),
    keep: int = 2,
) -> DataFrame:
    """Load the raw tables in batches, expire all but `keep` Gold versions, and count each batch's remaining rows.

    The first batch is replayed after expiration to show that the lake still recognizes it as already loaded.
    """
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, *ENTITIES)
    batch_filters = build_batch_filters("landed_at", cutoffs, batch)
    for batch_id, batch_filter in batch_filters.items():
        _run_load(lake, data_dir, batch_id, batch_filter)
    logger.info(
        "freed %d files of %d bytes; %d files of %d bytes from earlier runs are left",
        *expire(lake, keep),
    )
    _run_load(lake, data_dir, *next(iter(batch_filters.items())))
    return union_by_name(
        _count_stored_rows(lake, batch_number, batch_id)
        for batch_number, batch_id in enumerate(batch_filters, 1)
    )


def audit_lake_storage(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
    cutoffs: Sequence[date] = (date(2023, 7, 1), date(2024, 1, 1), date(2024, 7, 1)),
    loads_per_run: int = 2,
) -> DataFrame:
    """Load a lake over several runs, then audit it from a later run, classifying every file as needed, freed or still stored.

    Each run loads some batches into Silver and both the rebuilt and live Gold tables, runs the tier-count stream,
    and expires superseded data. A run can delete only its own files, so those from the previous run
    remain in storage. To audit an existing lake without loading it, use `audit_storage`.
    """
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, *ENTITIES)
    batches = list(build_batch_filters("landed_at", cutoffs, batch).items())

    def load_batches(pending_batches: list[tuple[str, Column]]) -> None:
        for batch_id, batch_filter in pending_batches:
            _run_load(lake, data_dir, batch_id, batch_filter)
            merge_into_gold(
                lake,
                batch_id,
                *(silver_rows(lake, entity, batch_id) for entity in ENTITIES),
            )

    def run_tier_count_stream() -> None:
        feeds = stream_feed(spark, data_dir, OBSERVATIONS), read_feed(
            spark, data_dir, PATIENTS
        )
        maintain_tier_counts(*feeds, lake).awaitTermination()

    for start in range(0, len(batches), loads_per_run):
        together(
            spark,
            partial(load_batches, batches[start : start + loads_per_run]),
            run_tier_count_stream,
        )
        expire(lake)
        end_run(lake.root)
    return audit_storage(lake)


def _run_load(lake: Lake, data_dir: str, batch_id: str, batch_filter: Column) -> None:
    build_silver(
        {
            entity: read_feed(lake.spark, data_dir, entity).where(batch_filter)
            for entity in ENTITIES
        },
        lake,
        batch_id,
    )
    if not (gold := lake.gold(SUMMARY_TABLE)).has(batch_id):
        gold.replace(
            build_patient_360(*(silver_rows(lake, entity) for entity in ENTITIES)),
            batch_id,
        )


def _count_stored_rows(lake: Lake, batch_number: int, batch_id: str) -> DataFrame:
    """Return one row with a batch's row counts in Silver, in Quarantine or its archive, and in its Gold version.

    A version written by an earlier run can be expired, and so have null metrics, while its files remain in storage.
    """
    quarantine_stores = (
        get_store(entity)
        for entity in ENTITIES
        for get_store in (lake.quarantine, lake.archive)
    )
    version = lake.gold(SUMMARY_TABLE).version(batch_id)
    has_data_files = any(version.data_files())
    is_readable = has_data_files and not is_expired(version)

    def select_counters(
        df: DataFrame, count_column: str, *sum_columns: str
    ) -> DataFrame:
        return df.select(F.lit(1).alias(count_column), *sum_columns)

    layers = [
        select_counters(silver_rows(lake, entity, batch_id), "silver_rows")
        for entity in ENTITIES
    ]
    layers += [
        select_counters(store.read(batch_id), "quarantine_rows")
        for store in quarantine_stores
        if store.has(batch_id)
    ]
    layers += (
        [
            select_counters(
                scan_parquet(lake.spark, version.path), "gold_rows", *_TOTAL_COLUMNS
            )
        ]
        if is_readable
        else []
    )
    counters = union_by_name(layers)

    def sum_or_zero(name: str) -> Column:
        return F.zeroifnull(F.sum(name if name in counters.columns else F.lit(0)))

    return counters.agg(
        F.lit(batch_number).alias("load"),
        *(sum_or_zero(name).alias(name) for name in ("silver_rows", "quarantine_rows")),
        F.lit(has_data_files).alias("gold_kept"),
        *(
            F.when(F.lit(is_readable), sum_or_zero(name)).alias(name)
            for name in ("gold_rows", *_TOTAL_COLUMNS)
        ),
    )
