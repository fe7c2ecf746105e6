"""Streaming jobs that process the files added to their raw tables since the last run in the same lake, then stop.

Rerun a job when new files land or after a failure: it resumes from its checkpoint in the lake.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import (
    DATA_COLUMNS,
    ENCOUNTERS,
    ENTITIES,
    OBSERVATIONS,
    PATIENTS,
    SOURCE_FILE,
)
from chartlake.functions.times import DEFAULT_CUTOFFS, build_batch_filters
from chartlake.operators.columns import stored_source_file, union_with_label
from chartlake.operators.layout import all_cells, conform_table
from chartlake.operators.reports import with_tier
from chartlake.operators.routing import QUARANTINE, SILVER, quarantine_rows
from chartlake.operators.summary import GOLD_COLUMNS
from chartlake.sources.feeds import (
    ARRIVAL_EVENTS,
    BRONZE_FILES,
    JSON_PAYLOADS,
    open_lake_for_batch,
    read_entity,
    read_feed,
    read_files,
    stream_feed,
)
from chartlake.sources.lake import Lake
from chartlake.sources.scans import string_schema
from chartlake.stages.gold import read_live_gold
from chartlake.stages.routing import (
    route_files,
    read_routing_log,
    count_stored_rows_per_file,
)
from chartlake.streaming import alerts, files, lakehouse, matching, rows, summaries


def route_on_arrival(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Route files on their arrival events; return each routed file's status and stored row count per destination."""
    lake = Lake.open(spark, lake_root)
    feeds = (
        stream_feed(spark, data_dir, name) for name in (ARRIVAL_EVENTS, BRONZE_FILES)
    )
    files.route_notified_files(*feeds, lake).awaitTermination()
    outcomes = read_routing_log(lake).select("file_key", "status")
    for destination, count_column in (
        (SILVER, "clean_rows"),
        (QUARANTINE, "quarantined_rows"),
    ):
        row_counts = count_stored_rows_per_file(lake, destination).select(
            "file_key", F.col("rows").alias(count_column)
        )
        outcomes = outcomes.join(row_counts, "file_key", "left").fillna(
            {count_column: 0}
        )
    return outcomes


def stream_lakehouse(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream files and arrival events through routing and recovery; return live Gold with each row's risk tier."""
    lake = Lake.open(spark, lake_root)
    feeds = (
        stream_feed(spark, data_dir, name) for name in (ARRIVAL_EVENTS, BRONZE_FILES)
    )
    lakehouse.run_continuously(*feeds, lake).awaitTermination()
    return with_tier(read_live_gold(lake).select(*GOLD_COLUMNS))


def stream_route_observations(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream observations to Silver and Quarantine; return every stored row with its destination."""
    lake = Lake.open(spark, lake_root)
    rows.route_rows(
        stream_feed(spark, data_dir, OBSERVATIONS), lake, OBSERVATIONS
    ).awaitTermination()
    columns = DATA_COLUMNS[OBSERVATIONS]
    stores = {
        SILVER: lake.clean(OBSERVATIONS),
        QUARANTINE: lake.quarantine(OBSERVATIONS),
    }
    destination_dfs = {
        destination: store.read_as(string_schema([*columns, SOURCE_FILE]))
        for destination, store in stores.items()
    }
    routed = union_with_label(destination_dfs, "destination")
    return routed.select(
        *columns, stored_source_file().alias("source_file"), "destination"
    )


def stream_drain_quarantine(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Quarantine incomplete encounters in batches, draining Quarantine after each; return the recovered Silver rows."""
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, ENCOUNTERS)
    columns = DATA_COLUMNS[ENCOUNTERS]
    incomplete = quarantine_rows(read_entity(spark, data_dir, ENCOUNTERS), columns)
    for batch_id, batch_filter in build_batch_filters(
        "landed_at", cutoffs, batch
    ).items():
        if not lake.archive(ENCOUNTERS).has(batch_id):
            batch_df = incomplete.where(batch_filter).select(*columns)
            lake.quarantine(ENCOUNTERS).append(
                conform_table(batch_df, ENCOUNTERS), batch_id
            )
        files.drain_quarantine(lake, [ENCOUNTERS]).awaitTermination()
    return lake.recovered(ENCOUNTERS).read_as(string_schema(columns))


def stream_recover_files(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
    cutoffs: Sequence[date] = (date(2023, 9, 1), date(2024, 5, 1)),
) -> DataFrame:
    """Route clinic files in batches, draining Quarantine after each; return each recovered record's non-null fields."""
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, BRONZE_FILES)
    for batch_id, batch_filter in build_batch_filters(
        "landed_at", cutoffs, batch
    ).items():
        route_files(read_files(spark, data_dir).where(batch_filter), lake, batch_id)
        files.drain_quarantine(lake).awaitTermination()

    def read_non_null_fields(entity: str) -> DataFrame:
        non_null_fields = F.map_filter(
            all_cells(entity), lambda _, value: value.isNotNull()
        )
        recovered = lake.recovered(entity)
        return recovered.read_as(recovered.schema).select(
            F.sort_array(F.map_entries(non_null_fields)).alias("filled")
        )

    records = union_with_label(
        {entity: read_non_null_fields(entity) for entity in ENTITIES}
    )
    return records.select(
        "entity",
        F.col("filled.key").alias("names"),
        F.col("filled.value").alias("cells"),
    )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Drop resent rows from the encounters stream; return the deduplicated rows."""
    lake = Lake.open(spark, lake_root)
    rows.deduplicate_feed(
        stream_feed(spark, data_dir, ENCOUNTERS), lake, ENCOUNTERS
    ).awaitTermination()
    return rows.get_deduplicated_store(lake, ENCOUNTERS).read_as(
        string_schema(DATA_COLUMNS[ENCOUNTERS])
    )


def stream_match_encounters(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Join the observation and encounter streams; return the pairs that landed within two weeks of each other."""
    lake = Lake.open(spark, lake_root)
    feeds = (
        _stream_backlog_as_one_batch(spark, data_dir, entity)
        for entity in (OBSERVATIONS, ENCOUNTERS)
    )
    matching.match_encounters(*feeds, lake).awaitTermination()
    columns = (*matching.OBSERVATION_DETAIL_COLUMNS, *matching.VISIT_DETAIL_COLUMNS)
    return matching.get_matched_observations_store(lake).read_as(string_schema(columns))


def stream_patient_360(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream all three entities into the live Gold table and return it."""
    lake = Lake.open(spark, lake_root)
    summaries.maintain_gold(
        *(stream_feed(spark, data_dir, entity) for entity in ENTITIES), lake
    ).awaitTermination()
    return read_live_gold(lake).select(*GOLD_COLUMNS)


def stream_risk_segmentation(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream observations against the static patients table; return the latest published tier counts."""
    lake = Lake.open(spark, lake_root)
    observations = stream_feed(spark, data_dir, OBSERVATIONS)
    summaries.maintain_tier_counts(
        observations, read_feed(spark, data_dir, PATIENTS), lake
    ).awaitTermination()
    return summaries.tier_standings(lake).tier_counts.read().orderBy("health_category")


def stream_tier_alerts(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream observations in landing order; return all tier-change alerts."""
    lake = Lake.open(spark, lake_root)
    alerts.alert_on_tier_change(
        _stream_backlog_as_one_batch(spark, data_dir, OBSERVATIONS), lake
    ).awaitTermination()
    return alerts.tier_alerts(lake)


def stream_daily_vitals(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream home-monitor payloads; return on-time and late counts and on-time value statistics per day and code."""
    lake = Lake.open(spark, lake_root)
    summaries.maintain_daily_vitals(
        stream_feed(spark, data_dir, JSON_PAYLOADS), lake
    ).awaitTermination()
    mean = F.try_divide("value_sum", "on_time").alias("mean_value")
    return (
        summaries.daily_vitals(lake)
        .read()
        .select("day", "code", "on_time", "late", mean, "min_value", "max_value")
    )


def _stream_backlog_as_one_batch(
    spark: SparkSession, data_dir: str, entity: str
) -> DataFrame:
    """Read all pending files as a single micro-batch, since row order across files is not guaranteed."""
    return stream_feed(spark, data_dir, entity, max_bytes_per_batch=None)
