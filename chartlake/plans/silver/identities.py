"""Identity resolution: find patient keys that belong to the same person."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import PATIENTS
from chartlake.functions.cells import to_date
from chartlake.operators.components import connected_components
from chartlake.operators.joins import lookup_join
from chartlake.operators.keys import distinct_patient_keys
from chartlake.operators.name_matching import find_similar_names
from chartlake.sources.feeds import read_entity
from chartlake.sources.scratch import materialize

# Sentinel dates that clerks enter when the birthdate is unknown.
PLACEHOLDER_BIRTHDATES = (date(1900, 1, 1), date(2099, 12, 31))


def link_patient_identities(
    spark: SparkSession, data_dir: str, max_keys_per_number: int = 10
) -> DataFrame:
    """Map each patient key to a person id: the smallest key linked to it by shared record or insurance numbers.

    Links are transitive. A number shared by more than `max_keys_per_number` keys is treated as a
    placeholder, such as `SELF-PAY`, and ignored.
    """
    patients_df = read_entity(spark, data_dir, PATIENTS)
    ids_df = patients_df.select(
        "patient",
        F.posexplode(F.array("record_no", "member_no")).alias("kind", "number"),
    )
    ids_df = ids_df.dropna().distinct()
    stats_df = ids_df.groupBy("kind", "number").agg(
        F.count("*").alias("keys"), F.min("patient").alias("lowest")
    )
    edges_df = lookup_join(
        ids_df,
        stats_df.where(F.col("keys").between(2, max_keys_per_number)),
        ["kind", "number"],
        "inner",
    )

    components_df = connected_components(edges_df.select("patient", "lowest")).toDF(
        "patient", "person_id"
    )
    sizes_df = components_df.groupBy("person_id").agg(
        (F.count("*") + 1).alias("key_count")
    )
    keys_df = distinct_patient_keys(patients_df).join(components_df, "patient", "left")
    resolved_df = keys_df.withColumn("person_id", F.coalesce("person_id", "patient"))
    return (
        lookup_join(resolved_df, sizes_df, "person_id")
        .fillna({"key_count": 1})
        .select("patient", "person_id", "key_count")
    )


def near_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key pairs with the same non-placeholder birthdate and names within edit distance 2, ignoring case."""
    match_cols = ["birthdate", "first", "last"]
    patients_df = read_entity(spark, data_dir, PATIENTS).select(
        "patient",
        to_date("birthdate").alias("birthdate"),
        *(F.lower(F.trim(name)).alias(name) for name in match_cols[1:])
    )
    patients_df = materialize(
        patients_df.dropna()
        .where(~F.col("birthdate").isin(*PLACEHOLDER_BIRTHDATES))
        .distinct()
    )

    # Match each distinct name once, however many keys share it; the joins below produce only matching pairs.
    names_df = patients_df.select(*match_cols).distinct()
    exact_df = names_df.withColumns(
        {
            "other_first": F.col("first"),
            "other_last": F.col("last"),
            "distance": F.lit(0),
        }
    )
    name_matches_df = find_similar_names(names_df, "birthdate").unionByName(exact_df)
    other_patients_df = patients_df.toDF(
        "other", "birthdate", "other_first", "other_last"
    )
    matched_df = lookup_join(patients_df, name_matches_df, match_cols, "inner")
    pairs_df = lookup_join(
        matched_df,
        other_patients_df,
        ["birthdate", "other_first", "other_last"],
        "inner",
    )
    return (
        pairs_df.where(F.col("patient") != F.col("other"))
        .groupBy(
            F.least("patient", "other").alias("patient_a"),
            F.greatest("patient", "other").alias("patient_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )
