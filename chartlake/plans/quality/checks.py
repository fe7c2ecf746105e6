"""Row-level data quality checks and referential integrity checks between tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.entities import (
    DATA_COLUMNS,
    ENCOUNTERS,
    ENTITIES,
    OBSERVATIONS,
    PATIENTS,
)
from chartlake.functions.cells import (
    any_missing,
    is_missing,
    present,
    to_reading,
    to_time,
)
from chartlake.operators.columns import union_with_label, with_computed_once
from chartlake.operators.intervals import count_by_coverage
from chartlake.operators.joins import lookup_join
from chartlake.operators.keys import filter_orphans
from chartlake.operators.rules import Rules, standard_rules, filter_violations
from chartlake.sources.feeds import (
    open_lake_for_batch,
    read_entities,
    read_entity,
    read_feed,
)
from chartlake.stages.gold import rebuild_gold
from chartlake.stages.reconciliation import reconcile
from chartlake.stages.silver import build_silver


def flag_violations(
    spark: SparkSession, data_dir: str, extra_rules: Mapping[str, Rules] | None = None
) -> DataFrame:
    """Return every raw row that violates a quality rule, with the names of all violated rules.

    `extra_rules` adds rules per entity, e.g. `{"encounters": {"no_site": col("facility") == "?"}}`.
    """

    def find_violations(entity: str) -> DataFrame:
        rules = {**standard_rules(entity), **(extra_rules or {}).get(entity, {})}
        row_id = (
            present("id")
            if "id" in DATA_COLUMNS[entity]
            else F.lit(None).cast("string")
        )
        invalid_df = filter_violations(read_feed(spark, data_dir, entity), rules)
        return invalid_df.select(
            "source_file",
            row_id.alias("id"),
            present("patient").alias("patient"),
            "violations",
        )

    return union_with_label({entity: find_violations(entity) for entity in ENTITIES})


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations and encounters whose patient key is missing or not in the patients table."""
    raw_dfs = read_entities(spark, data_dir)
    df = union_with_label(
        {
            entity: raw_dfs[entity].select("id", "patient", "source_file")
            for entity in (OBSERVATIONS, ENCOUNTERS)
        }
    )
    reason = F.when(F.col("patient").isNull(), "missing_key").otherwise(
        "unlisted_patient"
    )
    return filter_orphans(df, raw_dfs[PATIENTS]).select(
        "entity", "id", "patient", "source_file", reason.alias("reason")
    )


def quarantine_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by their combination of missing columns, with the most affected upload for each."""

    def get_null_patterns(entity: str) -> DataFrame:
        pattern = F.concat_ws(
            ",",
            *(F.when(is_missing(name), name) for name in sorted(DATA_COLUMNS[entity]))
        )
        quarantined_df = read_feed(spark, data_dir, entity).where(
            any_missing(DATA_COLUMNS[entity])
        )
        return quarantined_df.select(pattern.alias("pattern"), "source_file")

    patterns_df = union_with_label(
        {entity: get_null_patterns(entity) for entity in ENTITIES}
    )
    upload_counts_df = patterns_df.groupBy("entity", "pattern", "source_file").count()
    counts_df = upload_counts_df.groupBy("entity", "pattern").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("batches"),
        F.min(F.struct(-F.col("count"), "source_file"))["source_file"].alias(
            "worst_batch"
        ),
    )
    # Window partitions stay small: an entity with eight columns has at most 255 patterns.
    share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy("entity"))
    return counts_df.select(
        "entity", "pattern", "row_count", share.alias("share"), "batches", "worst_batch"
    )


def encounter_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per upload, that observations reference an encounter of the same patient and fall in its time range."""
    join_keys = ["encounter", "patient"]
    encounters_df = read_entity(spark, data_dir, ENCOUNTERS).withColumnRenamed(
        "id", "encounter"
    )
    intervals_df = with_computed_once(
        encounters_df, start=to_time("started_at"), stop=to_time("stopped_at")
    )
    observations_df = read_entity(spark, data_dir, OBSERVATIONS)
    events_df = observations_df.select(
        "source_file", *join_keys, to_time("observed_at").alias("time")
    )
    counts_df = count_by_coverage(
        events_df, intervals_df, join_keys, by=["source_file"]
    )

    encounter_ids_df = encounters_df.select(
        "encounter", F.lit(True).alias("known")
    ).distinct()
    outcome = (
        F.when(F.col("covered"), "ok")
        .when(~F.col("covered"), "outside_visit")
        .when(F.col("encounter").isNull(), "no_encounter_id")
        .when(F.col("known"), "patient_mismatch")
        .otherwise("unknown_encounter")
    )
    joined_df = lookup_join(counts_df, encounter_ids_df, "encounter")
    return joined_df.groupBy("source_file", outcome.alias("outcome")).agg(
        F.sum("rows").alias("row_count")
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that disagree for the same patient, measure and timestamp. Gold's mean includes all of them.

    `is_correction` is true when the readings share one id, a conflict that `upsert_observations` resolves.
    """
    group_keys = ["patient", "code", "units", "observed_at"]
    observations_df = read_entity(spark, data_dir, OBSERVATIONS)
    parsed_df = with_computed_once(
        observations_df, reading=to_reading("value"), time=to_time("observed_at")
    )
    # Comparing the min and max hash of the ids avoids both a sort and a second shuffle.
    id_hash = F.xxhash64("id")
    return (
        parsed_df.withColumn("observed_at", F.col("time"))
        .dropna(subset=[*group_keys, "reading"])
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("readings"),
            F.min("reading").alias("low_value"),
            F.max("reading").alias("high_value"),
            (
                (F.count("id") == F.count("*")) & (F.min(id_hash) == F.max(id_hash))
            ).alias("is_correction"),
        )
        .where(F.col("low_value") < F.col("high_value"))
    )


def reconcile_layers(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch: str = "initial",
) -> DataFrame:
    """Build Quarantine, Silver and Gold, then reconcile each stored layer's row counts against the raw data."""
    lake = open_lake_for_batch(spark, data_dir, lake_root, batch, *ENTITIES)
    bronze_dfs = {entity: read_feed(spark, data_dir, entity) for entity in ENTITIES}
    build_silver(bronze_dfs, lake, batch)
    rebuild_gold(lake)
    return reconcile(bronze_dfs, lake)
