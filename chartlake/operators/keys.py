"""Referential integrity checks against the patients table. Missing values must already be null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.columns import union_by_name
from chartlake.operators.joins import lookup_join
from chartlake.operators.ordered import OrderedGroups, WindowAggregate, after


def distinct_patient_keys(patients_df: DataFrame) -> DataFrame:
    """Return the distinct non-null patient keys."""
    return patients_df.select("patient").dropna().distinct()


def filter_orphans(df: DataFrame, patients_df: DataFrame) -> DataFrame:
    """Return the rows whose patient key is null or not in `patients_df`. The Gold join silently drops these."""
    return lookup_join(df, distinct_patient_keys(patients_df), "patient", "left_anti")


def resolve_unmatched_keys(
    unmatched_df: DataFrame, known_keys_df: DataFrame, min_length: int
) -> DataFrame:
    """Add a match `outcome` to unmatched `patient` keys, plus the `listed_patient` when the match is unambiguous.

    A key is `respelled` if it equals a known key after trimming and lowercasing. Otherwise, it is
    `completed` if it has at least `min_length` characters and is a prefix of a known key. Prefix matches
    sort directly after the key, so checking the next two known keys avoids a pairwise comparison.
    """
    normalized_key = F.lower(F.trim("patient")).alias("spelling")
    normalized_df = (
        union_by_name(
            [
                known_keys_df.select(normalized_key, F.col("patient").alias("key")),
                unmatched_df.select(normalized_key),
            ]
        )
        .groupBy("spelling")
        .agg(F.min("key").alias("key"), F.count("key").alias("keys"))
        .withColumn("stem", F.substring("spelling", 1, min_length))
    )

    def next_known_key(*fields: Column | str) -> WindowAggregate:
        return after(F.min, F.when(F.col("keys") > 0, F.struct("spelling", *fields)))

    candidates_df = (
        OrderedGroups.of(normalized_df, ["stem"], ["spelling"])
        .annotate(next=next_known_key("key", "keys"))
        .annotate(second=next_known_key(F.col("next.spelling").alias("follower")))
        .rows
    )
    is_prefix_match = F.startswith("next.spelling", "spelling")
    has_multiple_matches = (F.col("next.keys") > 1) | F.startswith(
        "second.follower", "spelling"
    )
    outcome = (
        F.when(F.col("keys") == 1, "respelled")
        .when(
            (F.col("keys") > 1) | (is_prefix_match & has_multiple_matches), "ambiguous"
        )
        .when(is_prefix_match, "completed")
        .otherwise("unmatched")
    )
    resolved_key = F.when(
        outcome.isin("respelled", "completed"), F.coalesce("key", "next.key")
    )
    outcomes_df = candidates_df.select(
        "spelling", outcome.alias("outcome"), resolved_key.alias("listed_patient")
    )
    return lookup_join(
        unmatched_df.select("*", normalized_key), outcomes_df, "spelling"
    ).drop("spelling")
