"""Patient attribute history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.entities import DATA_COLUMNS, PATIENTS
from chartlake.operators.ordered import OrderedGroups, after, before
from chartlake.operators.routing import clean_rows

TRACKED_COLUMNS = ("first", "last", "gender", "city")


def build_patient_history(patients_df: DataFrame) -> DataFrame:
    """Return numbered versions of each patient's `TRACKED_COLUMNS`, with contiguous `valid_from`/`valid_to` ranges.

    Only complete rows are used, so a missing value in a resend is not mistaken for a change.
    """
    complete_df = clean_rows(patients_df, DATA_COLUMNS[PATIENTS])
    snapshots_df = complete_df.groupBy("patient", "landed_at").agg(
        F.max(F.struct(*TRACKED_COLUMNS)).alias("details")
    )
    versions = (
        OrderedGroups.of(snapshots_df, ["patient"], ["landed_at"])
        .annotate(previous=before(F.max, F.struct("landed_at", "details")))
        .where(~F.col("details").eqNullSafe(F.col("previous.details")))
        .annotate(earlier=before(F.sum, F.lit(1)), valid_to=after(F.min, "landed_at"))
    )
    return versions.rows.select(
        "patient",
        (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("version"),
        "details.*",
        F.col("landed_at").alias("valid_from"),
        "valid_to",
    )
