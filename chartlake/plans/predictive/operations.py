"""Operational models for the hospital group: demand forecasting and upload anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import ENCOUNTERS
from chartlake.functions.cells import to_time
from chartlake.functions.times import landed_before
from chartlake.models.forecast import forecast_visits
from chartlake.models.upload_anomalies import score_uploads
from chartlake.sources.feeds import read_entities, read_entity
from chartlake.sources.scratch import materialize


def forecast_utilization(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 1), days: int = 28
) -> DataFrame:
    """Forecast each facility's daily visits from `start` using the rows that landed before it, and join the actuals."""
    encounters = read_entity(spark, data_dir, ENCOUNTERS).withColumn(
        "day", to_time("started_at").cast("date")
    )
    visits = encounters.groupBy("facility", "day", "id").agg(
        F.min("landed_at").alias("landed_at")
    )
    lag = F.when(
        landed_before(start), F.datediff(F.col("landed_at").cast("date"), "day")
    ).alias("lag")
    counts = materialize(
        visits.groupBy("facility", "day", lag).agg(F.count("id").alias("visits"))
    )
    forecast = forecast_visits(counts.dropna().where(F.col("visits") > 0), start, days)
    actuals = counts.groupBy("facility", "day").agg(F.sum("visits").alias("actual"))
    return forecast.join(actuals, ["facility", "day"], "left").fillna({"actual": 0})


def detect_anomalous_uploads(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Score each upload for anomalies in its size, missing fields, sentinels and values, and report the reason."""
    return score_uploads(read_entities(spark, data_dir), threshold)
