"""Hospital utilization reports by facility, patient and period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.entities import (
    ACUTE_CODES,
    ENCOUNTERS,
    INPATIENT,
    OBSERVATIONS,
    PATIENTS,
)
from chartlake.functions.cells import to_time
from chartlake.functions.tiers import risk_tier
from chartlake.functions.times import (
    SECONDS_PER_DAY,
    month_label,
    quarter_label,
    seconds_between,
)
from chartlake.operators.columns import with_computed_once
from chartlake.operators.intervals import with_run_start
from chartlake.operators.joins import lookup_join
from chartlake.operators.ordered import OrderedGroups, after
from chartlake.operators.partitions import coalesce_for_sketching
from chartlake.operators.profiling import SKETCH_BITS
from chartlake.operators.repair import UNKNOWN
from chartlake.operators.reports import (
    count_by_encounter_bucket,
    encounter_distribution_stats,
)
from chartlake.operators.summary import encounter_counts, mean_vital, observation_stats
from chartlake.sources.feeds import read_as_silver, read_entity
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialize


def encounter_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, percentiles, maximum and skewness of the encounter count per Gold row."""
    return encounter_distribution_stats(_encounters_per_gold_row(spark, data_dir))


def encounter_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket Gold rows by encounter count in powers of two, showing the top utilizers' share of encounters."""
    return count_by_encounter_bucket(_encounters_per_gold_row(spark, data_dir))


def utilization_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visits, acute visits and patients per month and facility. A null facility marks the monthly total."""
    visits = (
        _read_encounters_with_start(spark, data_dir)
        .dropna(subset=["id", "start"])
        .fillna({"facility": UNKNOWN})
    )
    return (
        visits.withColumn("month", month_label("start"))
        .groupingSets([["month", "facility"], ["month"]], "month", "facility")
        .agg(
            F.count_distinct("id").alias("visits"),
            F.count_distinct(
                F.when(F.col("code").isin(*ACUTE_CODES), F.col("id"))
            ).alias("acute_visits"),
            F.count_distinct("patient").alias("patients"),
        )
    )


def top_utilizers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each facility's top patients by visit count, with their share of its visits and their risk tier."""
    visit_counts = (
        read_entity(spark, data_dir, ENCOUNTERS)
        .select("facility", "patient", "id")
        .dropna()
        .groupBy("facility", "patient")
        .agg(F.count_distinct("id").alias("visits"))
    )
    # Filtering on the rank lets Spark keep only each task's top rows per facility before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("facility").orderBy(F.desc("visits"), "patient")
    )
    facility_totals = visit_counts.groupBy("facility").agg(
        F.sum("visits").alias("all_visits")
    )
    top_patients = materialize(
        visit_counts.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .join(facility_totals, "facility")
    )

    def read_for_top_patients(entity: str) -> DataFrame:
        return lookup_join(
            read_as_silver(spark, data_dir, entity),
            top_patients.select("patient"),
            "patient",
            "left_semi",
        )

    gold_patients = read_for_top_patients(PATIENTS).select("patient").distinct()
    tiers = gold_patients.join(
        observation_stats(read_for_top_patients(OBSERVATIONS)), "patient", "left"
    ).select("patient", risk_tier(mean_vital()).alias("health_category"))
    visit_share = (F.col("visits") / F.col("all_visits")).alias("visit_share")
    report_df = top_patients.join(tiers, "patient", "left")
    return report_df.select(
        "facility", "rank", "patient", "visits", visit_share, "health_category"
    )


def readmissions_30_day(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Count inpatient stays per discharge month, and those followed by a readmission within `within_days` days."""
    encounters = _read_inpatient_encounters(spark, data_dir).dropna(subset="patient")
    stays = encounters.groupBy("patient", "start").agg(F.max("stop").alias("stop"))
    events = stays.select(
        "patient", F.posexplode(F.array("start", "stop")).alias("is_discharge", "time")
    )
    events_by_time = events.groupBy("patient", "time").agg(
        F.sum("is_discharge").alias("discharges"),
        F.bool_or(F.col("is_discharge") == 0).alias("admits"),
    )
    next_admission = after(F.min, F.when(F.col("admits"), F.col("time")))
    timeline = (
        OrderedGroups.of(events_by_time, ["patient"], ["time"])
        .annotate(next_admission=next_admission)
        .rows
    )
    is_readmitted = (
        seconds_between("time", "next_admission") <= within_days * SECONDS_PER_DAY
    )
    return (
        timeline.where(F.col("discharges") > 0)
        .groupBy(month_label("time").alias("month"))
        .agg(
            F.sum("discharges").alias("stays"),
            F.sum(F.when(is_readmitted, F.col("discharges")).otherwise(0)).alias(
                "readmitted"
            ),
        )
        .withColumn("readmission_rate", F.col("readmitted") / F.col("stays"))
    )


def care_episodes(
    spark: SparkSession, data_dir: str, max_visit_days: int = 365
) -> DataFrame:
    """Merge each patient's overlapping or contiguous visits into episodes, so that a transfer counts as one episode.

    Visits are deduplicated by patient and start time. Rows with a negative duration or one longer than
    `max_visit_days` are dropped as invalid.
    """
    encounters = with_computed_once(
        _read_encounters_with_start(spark, data_dir).dropna(subset="patient"),
        stop=to_time("stopped_at"),
    )
    visits = (
        encounters.where(
            seconds_between("start", "stop").between(
                0, max_visit_days * SECONDS_PER_DAY
            )
        )
        .groupBy("patient", "start")
        .agg(
            F.max("stop").alias("stop"),
            F.bool_or(F.col("code").isin(*ACUTE_CODES)).alias("is_acute"),
        )
    )
    return (
        with_run_start(visits, ["patient"])
        .groupBy("patient", F.col("run_start").alias("started_at"))
        .agg(
            F.max("stop").alias("stopped_at"),
            F.count("*").alias("visits"),
            F.count_if("is_acute").alias("acute_visits"),
        )
    )


def daily_inpatient_census(
    spark: SparkSession, data_dir: str, max_stay_days: int = 365
) -> DataFrame:
    """Count inpatient stays and patients per facility at each midnight, dropping stays over `max_stay_days` as invalid."""
    encounters = _read_inpatient_encounters(spark, data_dir).dropna(
        subset=["id", "facility"]
    )
    valid_df = encounters.where(
        seconds_between("start", "stop") <= max_stay_days * SECONDS_PER_DAY
    )
    one_second = F.expr("INTERVAL 1 SECOND")
    stays = valid_df.select(
        "facility",
        "id",
        "patient",
        F.date_add((F.col("start") - one_second).cast("date"), 1).alias("first_day"),
        (F.col("stop") - one_second).cast("date").alias("last_day"),
    )
    overnight_stays = stays.where(F.col("first_day") <= F.col("last_day")).distinct()
    nights = overnight_stays.withColumn(
        "night", F.explode(F.sequence(F.lit(0), F.datediff("last_day", "first_day")))
    )
    return nights.groupBy(
        "facility", F.date_add("first_day", "night").alias("day")
    ).agg(
        F.count_distinct("id").alias("occupied"),
        F.count_distinct("patient").alias("patients"),
    )


def approx_active_patients(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Estimate distinct patients per month, quarter, year and overall.

    Stores one HyperLogLog sketch per month and computes every period by merging the stored sketches.
    """
    visits = _read_encounters_with_start(spark, data_dir).dropna(
        subset=["patient", "start"]
    )
    sketches = (
        coalesce_for_sketching(visits)
        .groupBy(F.trunc(F.col("start").cast("date"), "month").alias("month"))
        .agg(
            F.count("*").alias("encounter_rows"),
            F.hll_sketch_agg("patient", SKETCH_BITS).alias("patients"),
        )
    )
    stored_sketches = (
        Lake.open(spark, lake_root).gold("monthly_patient_sketches").replace(sketches)
    )
    periods = F.array(
        month_label("month"),
        quarter_label("month"),
        F.year("month").cast("string"),
        F.lit("all"),
    )
    sketches_by_period = stored_sketches.withColumn("period", F.explode(periods))
    return sketches_by_period.groupBy("period").agg(
        F.sum("encounter_rows").alias("encounter_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients_estimate"),
    )


def _encounters_per_gold_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gold's `total_encounters` without reading observations, the largest table."""
    patients = read_as_silver(spark, data_dir, PATIENTS).select("patient")
    counts = encounter_counts(read_as_silver(spark, data_dir, ENCOUNTERS))
    return lookup_join(patients, counts, "patient").fillna({"total_encounters": 0})


def _read_encounters_with_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_computed_once(
        read_entity(spark, data_dir, ENCOUNTERS), start=to_time("started_at")
    )


def _read_inpatient_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read inpatient encounters with valid `start` and `stop` timestamps, where `stop` is not before `start`."""
    encounters = read_entity(spark, data_dir, ENCOUNTERS, codes=[INPATIENT])
    parsed_df = with_computed_once(
        encounters, start=to_time("started_at"), stop=to_time("stopped_at")
    )
    return parsed_df.where(F.col("stop") >= F.col("start"))
