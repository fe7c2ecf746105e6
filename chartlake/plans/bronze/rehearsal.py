"""Test data for the lakehouse: reproducible samples and full-size feeds with injected faults."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import (
    DATA_COLUMNS,
    ENCOUNTERS,
    ENTITIES,
    OBSERVATIONS,
    PATIENTS,
)
from chartlake.functions.cells import any_missing
from chartlake.functions.names import SAMPLE_TAG
from chartlake.operators.columns import union_with_label
from chartlake.operators.faults import STANDARD_FAULTS, inject_faults
from chartlake.operators.rules import violates_any_rule, standard_rules
from chartlake.operators.sampling import sample_exactly, sample_share
from chartlake.sources.feeds import read_feed
from chartlake.sources.lake import Lake
from chartlake.stages.landing import DEFAULT_EPOCH, land_batch

DEFAULT_SEED = 42


def sample_fixed_batch(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    size: int = 500,
    seed: int = DEFAULT_SEED,
    epoch: int = DEFAULT_EPOCH,
) -> DataFrame:
    """Sample exactly `size` raw observations and land them as a small Bronze batch."""
    sample_df = sample_exactly(
        read_feed(spark, data_dir, OBSERVATIONS).select(*DATA_COLUMNS[OBSERVATIONS]),
        size,
        seed,
    )
    land_batch(sample_df, Lake.open(spark, lake_root), OBSERVATIONS, epoch, SAMPLE_TAG)
    return sample_df


def sample_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample encounters, keeping each row with probability `fraction`."""
    return sample_share(read_feed(spark, data_dir, ENCOUNTERS), fraction, seed)


def inject_faults_observations(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject bursts of nulls, sentinel values and invalid text into observations, tagging each row with its faults."""
    return _read_with_faults(spark, data_dir, OBSERVATIONS, seed).drop("landed_at")


def inject_faults_patients(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject bursts of nulls, missing keys and future birthdates into patients, tagging each row with its faults."""
    return _read_with_faults(spark, data_dir, PATIENTS, seed).drop("landed_at")


def inject_faults_encounters(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject bursts of nulls into encounters, tagging each row with its faults."""
    return _read_with_faults(spark, data_dir, ENCOUNTERS, seed).drop("landed_at")


def fault_detection_report(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject the standard faults, and count the rows default routing and the quality rules would reject per fault type.

    Shows which faults pass the missing-value check and reach Silver: sentinel values, invalid text and future dates.
    """

    def detect_faults(entity: str) -> DataFrame:
        return _read_with_faults(spark, data_dir, entity, seed).select(
            F.explode("faults").alias("fault"),
            any_missing(DATA_COLUMNS[entity]).alias("by_routing"),
            violates_any_rule(standard_rules(entity)).alias("by_rules"),
        )

    faults = union_with_label({entity: detect_faults(entity) for entity in ENTITIES})
    return faults.groupBy("entity", "fault").agg(
        F.count("*").alias("planted_rows"),
        F.count_if("by_routing").alias("stopped_by_routing"),
        F.count_if("by_rules").alias("stopped_by_rules"),
    )


def _read_with_faults(
    spark: SparkSession, data_dir: str, entity: str, seed: int
) -> DataFrame:
    df = read_feed(spark, data_dir, entity)
    return inject_faults(
        df, DATA_COLUMNS[entity], "source_file", STANDARD_FAULTS[entity], seed
    )
