"""Upserts into the tables that hold the current version of each patient and each observation.

Both merges take a maximum per key, so load order and duplicate rows do not affect the result,
and hot keys are reduced by map-side aggregation. Missing input values are expected to be null.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.entities import DATA_COLUMNS, OBSERVATIONS, PATIENTS
from chartlake.session import together
from chartlake.sources.lake import Lake

_PATIENT_FIELDS = tuple(name for name in DATA_COLUMNS[PATIENTS] if name != "patient")
_OBSERVATION_COLUMNS = (*DATA_COLUMNS[OBSERVATIONS], "landed_at")

# Keep the latest `landed_at`; break ties by the greatest value of the remaining columns, in this order.
_OBSERVATION_PRECEDENCE = (
    "landed_at",
    "value",
    "observed_at",
    "patient",
    "encounter",
    "code",
    "units",
)


def merge_patients(rows: DataFrame, lake: Lake, load: str) -> DataFrame:
    """Upsert patients field by field, so that nulls never overwrite stored values, and return the current records.

    The table stores the landing time of every field, and subsequent loads are compared against it.
    """

    def get_latest_fields(versions: DataFrame) -> DataFrame:
        return versions.groupBy("patient").agg(
            *(F.max(name).alias(name) for name in _PATIENT_FIELDS),
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
        )

    timestamped_cols = (
        F.when(
            F.col(name).isNotNull(), F.struct("landed_at", F.col(name).alias("text"))
        ).alias(name)
        for name in _PATIENT_FIELDS
    )
    landed_at = F.col("landed_at")
    versions = rows.select(
        "patient",
        *timestamped_cols,
        landed_at.alias("first_landed_at"),
        landed_at.alias("last_landed_at"),
    )
    merged_df = _upsert(
        rows, versions, "patient", get_latest_fields, lake, PATIENTS, load
    )
    return merged_df.withColumns(
        {name: F.col(name)["text"] for name in _PATIENT_FIELDS}
    )


def merge_observations(rows: DataFrame, lake: Lake, load: str) -> DataFrame:
    """Upsert whole rows, so that a correction replaces the entire measurement, and return the current rows."""
    versions = rows.select(*_OBSERVATION_COLUMNS)
    return _upsert(
        rows, versions, "id", latest_observations, lake, OBSERVATIONS, load
    ).select(*_OBSERVATION_COLUMNS)


def latest_observations(versions: DataFrame) -> DataFrame:
    """Return the latest row for each observation id."""
    latest_df = versions.groupBy("id").agg(
        F.max(F.struct(*_OBSERVATION_PRECEDENCE)).alias("winner")
    )
    return latest_df.select("id", "winner.*").select(*_OBSERVATION_COLUMNS)


def _upsert(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    lake: Lake,
    entity: str,
    load: str,
) -> DataFrame:
    """Write rows with a null key to the rejected store and merge the rest. Idempotent per load name."""
    has_null_key = F.col(key).isNull()
    table = lake.merged(f"current/{entity}", [key], merge_fn)
    together(
        lake.spark,
        lambda: lake.store(f"rejected/{entity}_without_key").append(
            rows.where(has_null_key), load
        ),
        lambda: table.add(merge_fn(versions.where(~has_null_key)), load),
    )
    return table.read()
