"""The denormalized per-visit table used by the utilization dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS
from chartlake.functions.cells import to_reading, to_time
from chartlake.operators.columns import union_by_name
from chartlake.operators.history import build_patient_history
from chartlake.operators.ordered import OrderedGroups, before
from chartlake.operators.summary import mean_vital, value_aggregates
from chartlake.sources.feeds import read_entities
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialize
from chartlake.stages.upserts import latest_observations

# Keep the most recently landed row; break ties by the greatest values of the remaining columns, in this order.
_VISIT_DEDUP_ORDER = (
    "landed_at",
    "stopped_at",
    "started_at",
    "patient",
    "code",
    "facility",
)


def gold_visit_summary(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the visit summary: one row per visit, with point-in-time patient attributes and observation metrics."""
    raw = read_entities(spark, data_dir)
    latest = (
        raw[ENCOUNTERS]
        .dropna(subset="id")
        .groupBy("id")
        .agg(F.max(F.struct(*_VISIT_DEDUP_ORDER)).alias("row"))
    )
    visits = latest.select(F.col("id").alias("encounter_id"), "row.*").drop("landed_at")
    visits = visits.withColumns(
        {name: to_time(name) for name in ("started_at", "stopped_at")}
    )

    readings = latest_observations(raw[OBSERVATIONS].dropna(subset="id")).withColumn(
        "reading", to_reading("value")
    )
    visit_metrics = readings.groupBy(F.col("encounter").alias("encounter_id")).agg(
        *value_aggregates(F.col("reading")), F.count("*").alias("total_observations")
    )
    joined = _join_patient_as_of(visits, build_patient_history(raw[PATIENTS])).join(
        visit_metrics, "encounter_id", "left"
    )
    summary = joined.select(
        *(
            "encounter_id",
            "patient",
            "code",
            "facility",
            "started_at",
            "stopped_at",
            "gender",
            "city",
        ),
        F.zeroifnull("total_observations").alias("total_observations"),
        mean_vital().alias("avg_vital_value"),
    )
    return Lake.open(spark, lake_root).gold("visit_summary").replace(summary)


def _join_patient_as_of(visits: DataFrame, patient_history: DataFrame) -> DataFrame:
    """As-of join visits to patient history in one sorted pass, avoiding fan-out for keys with many visits and versions.

    Nulls sort first, so the first version precedes all visits, and any version precedes visits with the same timestamp.
    """
    changes = patient_history.select(
        "patient",
        F.when(F.col("version") > 1, F.col("valid_from")).alias("started_at"),
        F.struct("version", "gender", "city").alias("details"),
    )
    timeline = OrderedGroups.of(
        materialize(union_by_name([visits, changes])),
        ["patient"],
        ["started_at", "encounter_id"],
    )
    enriched = timeline.annotate(known=before(F.max, "details")).rows.dropna(
        subset="encounter_id"
    )
    has_start_time = F.col("started_at").isNotNull()
    return enriched.select(
        *visits.columns,
        *(
            F.when(has_start_time, F.col("known")[name]).alias(name)
            for name in ("gender", "city")
        ),
    )
