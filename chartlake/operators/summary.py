"""Build the Gold per-patient summary.

Observations and encounters are pre-aggregated to additive sums and counts (`figures`) per patient
key before any join. This prevents join fan-out, handles hot keys with map-side aggregation, and lets
incremental loads be added to the stored aggregates without rereading old rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.entities import DATA_COLUMNS, ENCOUNTERS, OBSERVATIONS
from chartlake.functions.cells import to_number, to_reading
from chartlake.functions.tiers import round_metric
from chartlake.operators.columns import union_by_name
from chartlake.operators.joins import lookup_join

SUMMARY_TABLE = "patient_360_summary"

# Maps Silver patient columns to their Gold names.
GOLD_COLUMN_MAPPING = {
    "patient": "patient_id",
    "first": "first_name",
    "last": "last_name",
    "gender": "gender",
}
GOLD_COLUMNS = (
    *GOLD_COLUMN_MAPPING.values(),
    "avg_vital_value",
    "total_observations",
    "total_encounters",
)
GOLD_SCHEMA = (
    "patient_id string, first_name string, last_name string, gender string, "
    "avg_vital_value double, total_observations bigint, total_encounters bigint"
)

_METRIC_DEFAULTS = {
    "avg_vital_value": 0.0,
    "total_observations": 0,
    "total_encounters": 0,
}


def value_aggregates(numeric_value: Column) -> list[Column]:
    """Return the sum and count aggregates used by `mean_vital`."""
    return [
        F.sum(numeric_value).alias("value_sum"),
        F.count(numeric_value).alias("value_count"),
    ]


def mean_vital() -> Column:
    """Compute the mean from `value_aggregates`, rounded to two decimals; null if there are no numeric values."""
    return round_metric(F.try_divide("value_sum", "value_count"))


def observation_stats(
    observations: DataFrame, numeric_value: Column | None = None
) -> DataFrame:
    """Aggregate observations per patient key. All rows are counted; by default the mean covers numeric values of any code."""
    values_df = observations.select(
        "patient",
        (to_number("value") if numeric_value is None else numeric_value).alias(
            "number"
        ),
    )
    return values_df.groupBy("patient").agg(
        *value_aggregates(F.col("number")), F.count("*").alias("total_observations")
    )


def encounter_counts(encounters: DataFrame) -> DataFrame:
    """Count encounters per patient key."""
    return encounters.groupBy("patient").agg(F.count("*").alias("total_encounters"))


def add_figures(figures: DataFrame) -> DataFrame:
    """Sum partial aggregates per patient key. Null keys match no patient and are dropped."""
    sums = (F.sum(name).alias(name) for name in figures.columns if name != "patient")
    return figures.where(F.col("patient").isNotNull()).groupBy("patient").agg(*sums)


def patient_figures(
    observations: DataFrame, encounters: DataFrame, **count_conditions: Column
) -> DataFrame:
    """Aggregate observations and encounters into one row per patient key, using a single shuffle.

    Each entry in `count_conditions` adds a column that counts the observations matching it.
    """
    flags = (condition.alias(name) for name, condition in count_conditions.items())
    measurements_df = observations.select(
        "patient",
        to_number("value").alias("number"),
        F.lit(1).alias("observation"),
        *flags,
    )
    events_df = union_by_name(
        [measurements_df, encounters.select("patient", F.lit(1).alias("encounter"))]
    )
    return (
        events_df.dropna(subset="patient")
        .groupBy("patient")
        .agg(
            *value_aggregates(F.col("number")),
            F.count("observation").alias("total_observations"),
            F.count("encounter").alias("total_encounters"),
            *(F.count_if(name).alias(name) for name in count_conditions),
        )
    )


def select_gold_identity(patients: DataFrame) -> DataFrame:
    """Select the four patient identity columns under their Gold names."""
    return patients.select(
        *(
            F.col(name).alias(gold_name)
            for name, gold_name in GOLD_COLUMN_MAPPING.items()
        )
    )


def join_metrics(identities_df: DataFrame, *figures: DataFrame) -> DataFrame:
    """Left join metrics from the aggregate tables, null for unmatched keys. No row is dropped or duplicated.

    Each table is joined separately, so a query that uses none of its metrics never reads it.
    """
    joined_df = identities_df
    for stats_df in figures:
        joined_df = lookup_join(
            joined_df, stats_df.withColumnRenamed("patient", "patient_id"), "patient_id"
        )
    count_cols = [
        name
        for stats_df in figures
        for name in stats_df.columns
        if name not in ("patient", "value_sum", "value_count")
    ]
    return joined_df.select(
        *identities_df.columns, mean_vital().alias("avg_vital_value"), *count_cols
    )


def fill_metric_defaults(summary_df: DataFrame) -> DataFrame:
    """Fill null metrics with zero. As a result, a patient with no numeric values falls in the lowest tier."""
    return summary_df.fillna(_METRIC_DEFAULTS)


def build_patient_360(
    patients: DataFrame,
    observations: DataFrame,
    encounters: DataFrame,
    **count_conditions: Column
) -> DataFrame:
    """Build Gold from Silver in three shuffles: one row per `patients` row, with its key's mean value and counts.

    Each entry in `count_conditions` adds a column that counts the observations matching it.
    """
    summary_df = join_metrics(
        select_gold_identity(patients),
        patient_figures(observations, encounters, **count_conditions),
    )
    return summary_df.fillna(_METRIC_DEFAULTS | dict.fromkeys(count_conditions, 0))


def build_patient_360_view(
    patients: DataFrame, observations: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Build the same summary as `build_patient_360`, but let reports skip a large table whose metrics they do not use."""
    summary_df = join_metrics(
        select_gold_identity(patients),
        observation_stats(observations),
        encounter_counts(encounters),
    )
    return fill_metric_defaults(summary_df)


def compute_strict_stats(
    observations: DataFrame, encounters: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate raw observations and encounters and aggregate each per patient key. Only valid readings are averaged."""
    deduped_dfs = {
        entity: df.select(*DATA_COLUMNS[entity]).dropna(subset="patient").distinct()
        for entity, df in ((OBSERVATIONS, observations), (ENCOUNTERS, encounters))
    }
    return observation_stats(
        deduped_dfs[OBSERVATIONS], to_reading("value")
    ), encounter_counts(deduped_dfs[ENCOUNTERS])


def build_strict_patient_360(
    patients: DataFrame, observations: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Build Gold from raw rows, for analyses that need an accurate mean.

    Each patient key appears once, with its latest name. Rows are deduplicated, sentinels are excluded
    from the mean, and no values are imputed.
    """
    latest_record = F.max(F.struct("landed_at", "first", "last", "gender")).alias(
        "latest"
    )
    latest_df = (
        patients.dropna(subset="patient")
        .groupBy("patient")
        .agg(latest_record)
        .select("patient", "latest.*")
    )
    summary_df = join_metrics(
        select_gold_identity(latest_df), *compute_strict_stats(observations, encounters)
    )
    return summary_df.fillna(0, ["total_observations", "total_encounters"])


def build_person_360(
    person_mapping_df: DataFrame, observations: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Roll up the strict metrics per `person_id`, across all `patient` keys mapped to that person."""
    observation_stats_df, encounter_counts_df = compute_strict_stats(
        observations, encounters
    )
    joined_df = person_mapping_df.join(observation_stats_df, "patient", "left").join(
        encounter_counts_df, "patient", "left"
    )
    totals_df = joined_df.groupBy("person_id").agg(
        F.count("*").alias("key_count"),
        *(
            F.sum(name).alias(name)
            for name in (
                "value_sum",
                "value_count",
                "total_observations",
                "total_encounters",
            )
        ),
    )
    return totals_df.select(
        "person_id",
        "key_count",
        mean_vital().alias("avg_vital_value"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("total_observations", "total_encounters")
        ),
    )
