"""Patient models: segmentation, acute-visit risk prediction and imputation of failed measurements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import OBSERVATIONS, PATIENTS
from chartlake.functions.cells import to_reading
from chartlake.functions.times import landed_before
from chartlake.models.acute_risk import Records, predict_acute_risk, with_outcome
from chartlake.models.imputation import with_imputed_estimates
from chartlake.models.segments import with_segments
from chartlake.operators.columns import with_computed_once
from chartlake.operators.keys import distinct_patient_keys
from chartlake.operators.percentiles import exact_percentiles
from chartlake.operators.repair import is_failed_measurement
from chartlake.sources.feeds import read_entities, read_entity
from chartlake.sources.scratch import materialize

SEGMENT_VITALS = ("bmi", "resp_rate", "pain_score")


def cluster_patient_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster registered patients who have all three vitals by their exact per-vital medians, rather than one pooled mean."""
    vitals = read_entity(spark, data_dir, OBSERVATIONS, codes=SEGMENT_VITALS)
    readings = with_computed_once(vitals, reading=to_reading("value")).dropna(
        subset=["patient", "reading"]
    )
    medians = exact_percentiles(
        readings, ["patient", "code"], "reading", {"median": 0.5}
    )
    features = medians.groupBy("patient").agg(
        *(
            F.max(F.when(F.col("code") == code, F.col("median"))).alias(code)
            for code in SEGMENT_VITALS
        )
    )
    eligible = features.dropna().join(
        distinct_patient_keys(read_entity(spark, data_dir, PATIENTS)),
        "patient",
        "left_semi",
    )
    return with_segments(materialize(eligible), SEGMENT_VITALS, segments, seed)


def predict_acute_visit(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 7, 1),
    until: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict, as of `cutoff`, each patient's probability of an acute visit before `until`, and add the actual outcome."""
    records = Records(**read_entities(spark, data_dir))
    return with_outcome(
        predict_acute_risk(records, cutoff, until - cutoff),
        records.encounters,
        cutoff,
        until,
    )


def impute_missing_values(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2024, 11, 1)
) -> DataFrame:
    """Impute every failed measurement. Readings that landed on or after `held_out_from` are also imputed, as a holdout set."""
    observations = with_computed_once(
        read_entity(spark, data_dir, OBSERVATIONS).dropna(subset="code"),
        reading=to_reading("value"),
    )
    has_reading = F.col("reading").isNotNull()
    in_training_period = landed_before(held_out_from)
    targets = observations.where(
        is_failed_measurement() | (has_reading & ~in_training_period)
    ).select("id", "patient", "code", "units", F.col("reading").alias("actual"))
    return with_imputed_estimates(
        targets, observations.where(has_reading & in_training_period)
    ).drop("units")
