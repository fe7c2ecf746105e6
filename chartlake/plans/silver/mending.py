"""Repairs that infer values from other rows, unlike the default repair, which only fills in constants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import DATA_COLUMNS, ENCOUNTERS, OBSERVATIONS, PATIENTS
from chartlake.functions.cells import to_reading, to_time
from chartlake.operators.columns import with_computed_once
from chartlake.operators.joins import lookup_join
from chartlake.operators.keys import (
    distinct_patient_keys,
    filter_orphans,
    resolve_unmatched_keys,
)
from chartlake.operators.ordered import OrderedGroups, before
from chartlake.operators.repair import is_failed_measurement
from chartlake.operators.summary import patient_figures
from chartlake.sources.feeds import read_entities, read_entity
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialize


def recover_patient_keys(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Recover the patient key of each orphaned observation whose encounter references exactly one known patient.

    Recovered observations are written with all their data columns and the new key.
    """
    patients_df = read_entity(spark, data_dir, PATIENTS)
    encounters_df = read_entity(spark, data_dir, ENCOUNTERS).select("id", "patient")
    valid_encounters_df = lookup_join(
        encounters_df, distinct_patient_keys(patients_df), "patient", "left_semi"
    )
    # Comparing the min and max key detects a unique candidate without a distinct count.
    candidates_df = valid_encounters_df.groupBy(F.col("id").alias("encounter")).agg(
        F.min("patient").alias("low"), F.max("patient").alias("high")
    )
    is_unique = F.col("low") == F.col("high")
    orphans_df = lookup_join(
        filter_orphans(read_entity(spark, data_dir, OBSERVATIONS), patients_df),
        candidates_df,
        "encounter",
    ).select(
        *DATA_COLUMNS[OBSERVATIONS],
        "source_file",
        F.when(is_unique, "recovered")
        .when(~is_unique, "ambiguous")
        .otherwise("unmatched")
        .alias("outcome"),
        F.when(is_unique, F.col("low")).alias("recovered_patient"),
    )
    lake = Lake.open(spark, lake_root)
    orphans_df = lake.table(f"silver/{OBSERVATIONS}/orphans").replace(orphans_df)
    rekeyed_df = orphans_df.dropna(subset="recovered_patient").withColumn(
        "patient", F.col("recovered_patient")
    )
    lake.table(f"silver/{OBSERVATIONS}/rekeyed").replace(
        rekeyed_df.select(*DATA_COLUMNS[OBSERVATIONS], "source_file")
    )
    return orphans_df.select(
        "id", "encounter", "patient", "source_file", "outcome", "recovered_patient"
    )


def match_misspelled_keys(
    spark: SparkSession, data_dir: str, min_length: int = 8
) -> DataFrame:
    """Count rows per unmatched patient key, and resolve keys that differ by case, padding or truncation."""
    patients_df, observations_df, encounters_df = read_entities(
        spark, data_dir
    ).values()
    counts_df = patient_figures(observations_df, encounters_df).select(
        "patient", "total_observations", "total_encounters"
    )
    return resolve_unmatched_keys(
        materialize(filter_orphans(counts_df, patients_df)),
        distinct_patient_keys(patients_df),
        min_length,
    )


def repair_with_last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each failed measurement with the previous reading for the same patient and code.

    Failures are rare, so only the series that contain one are parsed and sorted.
    """
    series_keys = ["patient", "code"]
    event_keys = [*series_keys, "time"]
    observations_df = read_entity(spark, data_dir, OBSERVATIONS)
    time_col = to_time("observed_at").alias("time")
    failed_df = materialize(
        observations_df.where(is_failed_measurement()).select(
            "id", *series_keys, "observed_at", time_col
        )
    )

    affected_df = lookup_join(
        observations_df,
        failed_df.select(*series_keys).distinct(),
        series_keys,
        "left_semi",
    )
    readings_df = (
        with_computed_once(affected_df, time=time_col)
        .dropna(subset="time")
        .groupBy(*event_keys)
        .agg(
            F.max(to_reading("value")).alias("reading"),
            F.bool_or(is_failed_measurement()).alias("wanted"),
        )
    )
    last_reading = before(
        F.max, F.when(F.col("reading").isNotNull(), F.struct("time", "reading"))
    )
    fill_values_df = (
        OrderedGroups.of(readings_df, series_keys, ["time"])
        .annotate(last=last_reading)
        .rows.where("wanted")
    )
    return lookup_join(failed_df, fill_values_df, event_keys).select(
        "id",
        *series_keys,
        "observed_at",
        F.col("last.reading").alias("filled_value"),
        F.col("last.time").alias("filled_from"),
    )
