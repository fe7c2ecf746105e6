"""Routing of clinic files, with Quarantine metrics and recovery."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import ENTITIES, UNKNOWN_ENTITY
from chartlake.functions.times import (
    SECONDS_PER_HOUR,
    seconds_between,
    build_batch_filters,
)
from chartlake.operators.columns import union_by_name
from chartlake.operators.files import parse_file_records, has_missing_cell
from chartlake.operators.ordered import OrderedGroups, after
from chartlake.operators.percentiles import percentile, rank_value_counts
from chartlake.operators.routing import QUARANTINE, routing_counts
from chartlake.sources.feeds import (
    ARRIVAL_EVENTS,
    BRONZE_FILES,
    RECOVERY_RUNS,
    open_lake_for_batch,
    read_feed,
    read_files,
)
from chartlake.sources.scratch import materialize
from chartlake.stages.arrivals import build_arrivals, summarize_backlog, route_arrivals
from chartlake.stages.recovery import recover_quarantine, read_recovery_log
from chartlake.stages.routing import (
    route_files,
    read_routing_log,
    count_stored_rows_per_file,
)


def route_bronze_files(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
) -> DataFrame:
    """Route each file using its own header, and report its status, row counts and output names."""
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, BRONZE_FILES)
    route_files(read_files(spark, data_dir), lake, batch)
    return read_routing_log(lake).drop("entity", "problem")


def arrival_backlog(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
    cutoffs: Sequence[date] = (date(2023, 7, 1), date(2024, 1, 1), date(2024, 7, 1)),
) -> DataFrame:
    """Route files that have an arrival event, and report the routed count and unmatched backlog after each period."""
    lake = open_lake_for_batch(
        spark, data_dir, lake_root, batch, ARRIVAL_EVENTS, BRONZE_FILES
    )
    events, files = (
        read_feed(spark, data_dir, feed_name)
        for feed_name in (ARRIVAL_EVENTS, BRONZE_FILES)
    )
    event_filters = build_batch_filters("event_time", cutoffs, batch)
    backlog_log = lake.log("arrival_backlog")
    for batch_id, file_filter in build_batch_filters(
        "landed_at", cutoffs, batch
    ).items():
        route_arrivals(
            build_arrivals(
                events.where(event_filters[batch_id]), files.where(file_filter)
            ),
            lake,
            batch_id,
        )
        backlog_log.append(
            summarize_backlog(lake).select(
                F.lit(len(backlog_log.batches()) + 1).alias("period"), "*"
            ),
            batch_id,
        )
    return backlog_log.read()


def quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and rows routed to Quarantine per entity, including `other` and an `all` total."""
    records = parse_file_records(read_files(spark, data_dir))
    file_counts = routing_counts(
        records, has_missing_cell(), ["entity", "file_key"]
    ).select("entity", "quarantined_rows")
    zero_counts = spark.range(1).select(
        F.explode(F.lit([*ENTITIES, UNKNOWN_ENTITY])), F.lit(0)
    )
    return (
        file_counts.union(zero_counts)
        .rollup("entity")
        .agg(
            F.count_if(F.col("quarantined_rows") > 0).alias("quarantined_files"),
            F.sum("quarantined_rows").alias("quarantined_rows"),
        )
        .fillna({"entity": "all"})
    )


def quarantine_age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per entity, how long quarantined files waited for a successful recovery run and the pending backlog.

    A file is recovered by the first run to finish among those that started after it landed. A single
    ordered pass over landings and runs finds that run for every file, avoiding a range join.
    """
    records = parse_file_records(read_files(spark, data_dir), time=F.col("landed_at"))
    file_counts = routing_counts(
        records, has_missing_cell(), ["entity", "file_key", "time"]
    ).where("quarantined_rows > 0")
    landings = file_counts.groupBy("entity", "time", F.lit(False).alias("is_run")).agg(
        F.count("*").alias("batches"), F.sum("quarantined_rows").alias("rows")
    )
    successful_runs = read_feed(spark, data_dir, RECOVERY_RUNS).where(
        "status = 'succeeded' AND started_at <= finished_at"
    )
    entity_runs = successful_runs.withColumn("entity", F.explode("entities")).where(
        F.col("entity").isin(*ENTITIES)
    )
    run_starts = entity_runs.groupBy(
        "entity", F.col("started_at").alias("time"), F.lit(True).alias("is_run")
    ).agg(F.min("finished_at").alias("finished_at"))
    timeline = OrderedGroups.of(
        materialize(union_by_name([landings, run_starts])),
        ["entity"],
        ["time", "is_run"],
    )
    recovery_times = timeline.annotate(
        recovered_at=after(F.min, "finished_at")
    ).rows.where(~F.col("is_run"))

    hours = F.col("hours")
    wait_hours_expr = (
        seconds_between("time", "recovered_at").cast("double") / SECONDS_PER_HOUR
    ).alias("hours")
    wait_counts = recovery_times.groupBy("entity", wait_hours_expr).agg(
        F.sum("batches").alias("copies"),
        F.sum("rows").alias("rows"),
        F.min("time").alias("time"),
    )

    def when_pending(col_name: str) -> Column:
        return F.when(hours.isNull(), F.col(col_name))

    return (
        rank_value_counts(wait_counts, ["entity"], "hours")
        .groupBy("entity")
        .agg(
            F.zeroifnull(F.max("group_size")).alias("recovered_batches"),
            F.zeroifnull(F.sum(when_pending("copies"))).alias("waiting_batches"),
            F.zeroifnull(F.sum(when_pending("rows"))).alias("waiting_rows"),
            F.min(when_pending("time")).alias("oldest_waiting"),
            (F.sum(hours * F.col("copies")) / F.max("group_size")).alias(
                "mean_wait_hours"
            ),
            percentile("hours", 0.5).alias("median_wait_hours"),
            percentile("hours", 0.95).alias("p95_wait_hours"),
            F.max(hours).alias("max_wait_hours"),
        )
    )


def recover_quarantine_files(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
) -> DataFrame:
    """Route the files, run Quarantine recovery, and report the repaired and still-quarantined rows per file."""
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, BRONZE_FILES)
    route_files(read_files(spark, data_dir), lake, batch)
    recover_quarantine(lake)
    unrecovered_df = count_stored_rows_per_file(lake, QUARANTINE).select(
        "file_key",
        F.nullif("entity", F.lit(UNKNOWN_ENTITY)).alias("entity"),
        F.lit("none").alias("repair"),
        F.col("rows").alias("rows_left"),
    )
    count_cols = ["recovered_rows", "rows_left", "cells_changed", "nulls_left"]
    return (
        union_by_name([read_recovery_log(lake), unrecovered_df])
        .fillna(0, count_cols)
        .select("file_key", "entity", "repair", *count_cols)
    )
