"""Health-risk tier reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.entities import DATA_COLUMNS, ENTITIES, OBSERVATIONS, PATIENTS
from chartlake.functions.cells import to_date, to_number, to_reading, to_time
from chartlake.functions.tiers import (
    TIER_LABELS,
    risk_tier,
    round_metric,
    tier_or_no_data,
)
from chartlake.functions.times import age_in_years, month_label, quarter_label
from chartlake.operators.columns import union_by_name, with_computed_once
from chartlake.operators.keys import distinct_patient_keys
from chartlake.operators.repair import UNKNOWN, transform_to_silver
from chartlake.operators.reports import count_by_tier, summarize_demographics
from chartlake.operators.summary import (
    SUMMARY_TABLE,
    mean_vital,
    build_patient_360_view,
    value_aggregates,
)
from chartlake.sources.feeds import read_as_silver, read_entity, read_feed
from chartlake.sources.lake import Lake

# Age band labels keyed by minimum age, in descending order.
AGE_BANDS = {65: "65+", 40: "40-64", 18: "18-39", 0: "0-17"}


def risk_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main report: patients per risk tier. Gold stays open to SQL as `patient_360_summary`."""
    _build_gold_from_raw(spark, data_dir).createOrReplaceTempView(SUMMARY_TABLE)
    return count_by_tier(spark.table(SUMMARY_TABLE))


def demographic_report(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the dashboard table of patient counts and hospital utilization by tier and gender."""
    return (
        Lake.open(spark, lake_root)
        .gold("demographic_report")
        .replace(summarize_demographics(_build_gold_from_raw(spark, data_dir)))
    )


def tier_shift_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered patients by their tier in default Gold and their tier in strict Gold."""
    columns = DATA_COLUMNS[OBSERVATIONS]
    deduplicated = (
        read_entity(spark, data_dir, OBSERVATIONS)
        .dropna(subset="patient")
        .groupBy(*columns)
        .count()
    )
    # The strict mean uses the raw values, while the default mean uses the repaired values.
    unrepaired = deduplicated.withColumn("reading", to_reading("value"))
    silver = transform_to_silver(unrepaired, columns).withColumn(
        "number", to_number("value")
    )
    means = silver.groupBy("patient").agg(
        F.sum(F.col("number") * F.col("count")).alias("value_sum"),
        F.sum(F.when(F.col("number").isNotNull(), F.col("count"))).alias("value_count"),
        round_metric(F.avg("reading")).alias("strict_mean"),
    )
    return (
        distinct_patient_keys(read_entity(spark, data_dir, PATIENTS))
        .join(means, "patient", "left")
        .groupBy(
            risk_tier(mean_vital()).alias("default_tier"),
            tier_or_no_data("strict_mean").alias("strict_tier"),
        )
        .agg(F.count("*").alias("total_patients"))
    )


def bmi_risk_by_age_band(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Count registered patients by age band and by a risk tier based only on their mean BMI."""
    birthdate = F.when(to_date("birthdate") <= as_of, to_date("birthdate"))
    keyed_patients = read_entity(spark, data_dir, PATIENTS).dropna(subset="patient")
    patients = keyed_patients.groupBy("patient").agg(F.max(birthdate).alias("born"))
    readings = read_entity(spark, data_dir, OBSERVATIONS, codes=["bmi"])
    bmi = readings.groupBy("patient").agg(
        round_metric(F.avg(to_reading("value"))).alias("bmi")
    )

    age = age_in_years("born", as_of)
    band = F.coalesce(
        *(F.when(age >= min_age, label) for min_age, label in AGE_BANDS.items()),
        F.lit(UNKNOWN)
    )
    counts = (
        patients.join(bmi, "patient", "left")
        .groupBy(
            band.alias("age_band"), tier_or_no_data("bmi").alias("health_category")
        )
        .agg(F.count("*").alias("total_patients"))
    )
    band_total = F.sum("total_patients").over(Window.partitionBy("age_band"))
    return counts.withColumn("band_share", F.col("total_patients") / band_total)


def quarterly_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient keys per tier transition between consecutive quarters, based on each quarter's mean reading."""
    observations = read_entity(spark, data_dir, OBSERVATIONS)
    readings = with_computed_once(
        observations, reading=to_reading("value"), time=to_time("observed_at")
    )
    quarterly_tiers = (
        readings.dropna(subset=["patient", "reading", "time"])
        .groupBy(
            "patient", F.trunc(F.col("time").cast("date"), "quarter").alias("start")
        )
        .agg(round_metric(F.avg("reading")).alias("mean"))
        .withColumn("to_tier", risk_tier("mean"))
    )
    # Each window partition has at most one row per quarter, regardless of how many readings the key has.
    previous = F.lag(F.struct("start", "to_tier")).over(
        Window.partitionBy("patient").orderBy("start")
    )
    transitions = (
        quarterly_tiers.withColumn("previous", previous)
        .where(F.add_months("previous.start", 3) == F.col("start"))
        .groupBy(
            quarter_label("start").alias("quarter"),
            F.col("previous.to_tier").alias("from_tier"),
            "to_tier",
        )
        .agg(F.count("*").alias("total_patients"))
    )
    from_tier_total = F.sum("total_patients").over(
        Window.partitionBy("quarter", "from_tier")
    )
    return transitions.withColumn("share", F.col("total_patients") / from_tier_total)


def monthly_risk_backfill(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Backfill month-end snapshots of the main report's tier counts.

    Gold is not rebuilt per month. Each key's cumulative aggregates determine when it enters and exits a
    tier, and a running total of those deltas gives every month's counts in a single pass.
    """
    month = month_label("landed_at").alias("month")
    patients = read_as_silver(spark, data_dir, PATIENTS).select(
        "patient", month, F.lit(1).alias("listing")
    )
    values = read_as_silver(spark, data_dir, OBSERVATIONS).select(
        "patient", month, to_number("value").alias("number")
    )
    monthly = (
        union_by_name([patients, values])
        .groupBy("patient", "month")
        .agg(F.count("listing").alias("listings"), *value_aggregates(F.col("number")))
    )

    # Both windows have at most one row per month in each partition.
    patient_window = Window.partitionBy("patient").orderBy("month")
    running_sums = {
        name: F.sum(name).over(patient_window)
        for name in ("listings", "value_sum", "value_count")
    }
    cumulative = monthly.withColumns(running_sums).where(F.col("listings") > 0)
    tiered = cumulative.withColumn("mean", mean_vital()).withColumn(
        "tier", risk_tier("mean")
    )
    tiered = tiered.withColumn(
        "previous", F.lag(F.struct("tier", "listings")).over(patient_window)
    )
    entry_delta = F.struct(
        F.col("tier").alias("health_category"), F.col("listings").alias("moved")
    )
    exit_delta = F.struct(
        F.col("previous.tier").alias("health_category"),
        (-F.col("previous.listings")).alias("moved"),
    )
    deltas = tiered.select("month", F.inline(F.array(entry_delta, exit_delta))).dropna()

    months = union_by_name(
        read_feed(spark, data_dir, entity).select(month) for entity in ENTITIES
    ).distinct()
    month_tier_grid = months.withColumns(
        {"health_category": F.explode(F.lit(list(TIER_LABELS))), "moved": F.lit(0)}
    )
    net_deltas = (
        deltas.unionByName(month_tier_grid)
        .groupBy("month", "health_category")
        .agg(F.sum("moved").alias("moved"))
    )
    total = F.sum("moved").over(Window.partitionBy("health_category").orderBy("month"))
    snapshots = net_deltas.select(
        "month", "health_category", total.alias("total_patients")
    ).where(F.col("total_patients") > 0)
    return Lake.open(spark, lake_root).gold("monthly_risk").replace(snapshots)


def _build_gold_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gold directly from the raw tables, without persisting any layer."""
    return build_patient_360_view(
        *(read_as_silver(spark, data_dir, entity) for entity in ENTITIES)
    )
