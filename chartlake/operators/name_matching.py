"""Fuzzy matching of names within edit distance two, without an all-pairs comparison.

Each name is indexed by signatures such that two similar names always share one. Only names that
share a signature are compared, so the cost scales with the number of near matches, not the block size.

* A short name is indexed by every variant obtained by deleting up to two characters (symmetric
  delete). Two similar names always have a variant in common.
* A long name would have too many variants. It is split into four parts, of which two edits leave
  at least two intact, and indexed by each pair of parts. It also probes for the pairs of parts
  that a name up to two characters shorter would have, at every shift that the edits allow.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup_join
from chartlake.operators.partitions import repartition_for_explode
from chartlake.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
LONG_NAME_THRESHOLD = 32

_NUM_PARTS = MAX_EDIT_DISTANCE + 2
_SHIFTS = range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)


def find_similar_names(names_df: DataFrame, blocking_key: str) -> DataFrame:
    """Return pairs of distinct (`first`, `last`) names in the same block with a total edit distance of at most two.

    `names_df` must be deduplicated and is read several times. Each pair appears once, as `first`, `last`,
    `other_first`, `other_last`, with its `distance`.
    """
    keyed_df = names_df.select(
        blocking_key,
        "first",
        "last",
        F.xxhash64(blocking_key, "first", "last").alias("id"),
    )
    full_names_df = keyed_df.withColumn("text", F.concat("first", "last"))
    candidates_df = (
        _short_name_candidates(full_names_df, blocking_key)
        .union(_long_name_candidates(full_names_df, blocking_key))
        .distinct()
    )

    other_df = keyed_df.toDF(blocking_key, "other_first", "other_last", "other_id")
    pairs_df = lookup_join(
        lookup_join(candidates_df, keyed_df, "id", "inner"),
        other_df,
        [blocking_key, "other_id"],
        "inner",
    )
    first_distance = F.levenshtein("first", "other_first", MAX_EDIT_DISTANCE)
    last_distance = F.levenshtein("last", "other_last", MAX_EDIT_DISTANCE)
    scored_df = pairs_df.withColumn(
        "distance",
        F.when(
            (first_distance >= 0) & (last_distance >= 0), first_distance + last_distance
        ),
    )
    return scored_df.where(F.col("distance").between(1, MAX_EDIT_DISTANCE)).drop(
        "id", "other_id"
    )


def _short_name_candidates(names_df: DataFrame, blocking_key: str) -> DataFrame:
    """Return candidate pairs for short names, going two characters past `LONG_NAME_THRESHOLD` to catch matches across it."""
    short_names_df = names_df.where(
        F.length("text") <= LONG_NAME_THRESHOLD + MAX_EDIT_DISTANCE
    ).withColumn("cut", F.lit(0))
    variants_df = repartition_for_explode(
        materialize(_prune_unmatchable_names(short_names_df, blocking_key)), "id"
    )
    for _ in range(MAX_EDIT_DISTANCE):
        variants_df = _deletion_variants(variants_df)
    signatures_df = variants_df.select(
        F.xxhash64(blocking_key, "text").alias("signature"), "id"
    )
    return _join_on_signature(signatures_df, signatures_df).where(
        F.col("id") < F.col("other_id")
    )


def _prune_unmatchable_names(short_names_df: DataFrame, blocking_key: str) -> DataFrame:
    """Filter out names that cannot have a match, at a tenth of the cost of generating their signatures.

    Two similar names have either the same last name or first names within one edit of each other.
    """
    first_name_hashes_df = _deletion_variants(
        short_names_df.withColumn("text", F.col("first"))
    ).select("id", F.xxhash64(blocking_key, "text"))
    hashes_df = first_name_hashes_df.union(
        short_names_df.select("id", F.xxhash64(blocking_key, "last"))
    ).toDF("id", "clue")
    shared_hashes_df = (
        hashes_df.groupBy("clue")
        .agg((F.min("id") < F.max("id")).alias("is_shared"))
        .where("is_shared")
    )
    matchable_ids_df = (
        lookup_join(hashes_df, shared_hashes_df.hint("merge"), "clue", "left_semi")
        .select("id")
        .distinct()
    )
    return short_names_df.join(matchable_ids_df.hint("merge"), "id", "left_semi")


def _join_on_signature(index_df: DataFrame, probe_df: DataFrame) -> DataFrame:
    """Return the `id` and `other_id` of names that share a signature.

    Forces a sort-merge join: the planner estimates signatures at their pre-explode size and would broadcast them.
    """
    return index_df.join(
        probe_df.withColumnRenamed("id", "other_id").hint("merge"), "signature"
    ).select("id", "other_id")


def _deletion_variants(df: DataFrame) -> DataFrame:
    """Explode each `text` into variants with one character deleted at or after index `cut`, plus the unchanged text."""
    exploded_df = df.withColumn("cut", F.explode(F.sequence("cut", F.length("text"))))
    return exploded_df.withColumn(
        "text", F.overlay("text", F.lit(""), F.col("cut") + 1, F.lit(1))
    )


def _long_name_candidates(names_df: DataFrame, blocking_key: str) -> DataFrame:
    long_names_df = repartition_for_explode(
        names_df.where(F.length("text") > LONG_NAME_THRESHOLD), "id"
    )
    index_df = _part_signatures(long_names_df, blocking_key, shorter_by=[0], shifts=[0])
    probe_df = _part_signatures(
        long_names_df,
        blocking_key,
        shorter_by=range(MAX_EDIT_DISTANCE + 1),
        shifts=_SHIFTS,
    )
    pairs_df = _join_on_signature(index_df, probe_df).where(
        F.col("id") != F.col("other_id")
    )
    return pairs_df.select(
        F.least("id", "other_id").alias("id"),
        F.greatest("id", "other_id").alias("other_id"),
    )


def _part_signatures(
    long_names_df: DataFrame,
    blocking_key: str,
    shorter_by: Sequence[int],
    shifts: Sequence[int],
) -> DataFrame:
    """Generate one signature per candidate length, pair of parts, and pair of shifts possible within two edits."""
    probes = [
        f"({length_diff}, {left}, {right}, {left_shift}, {right_shift})"
        for length_diff, (left, right), left_shift, right_shift in product(
            shorter_by, combinations(range(_NUM_PARTS), 2), shifts, shifts
        )
        if abs(left_shift)
        + abs(right_shift - left_shift)
        + abs(length_diff - right_shift)
        <= MAX_EDIT_DISTANCE
    ]
    probe_type = "array<struct<shorter: int, left: int, right: int, left_shift: int, right_shift: int>>"
    exploded_df = long_names_df.select(
        "*", F.inline(F.expr(f"array({', '.join(probes)})").cast(probe_type))
    )
    length = F.length("text") - F.col("shorter")
    part_size = (length / _NUM_PARTS).cast("int")

    def extract_part(index_col: str) -> Column:
        return F.substr(
            "text",
            F.col(index_col) * part_size + F.col(f"{index_col}_shift") + 1,
            part_size,
        )

    signature = F.xxhash64(
        blocking_key,
        length,
        "left",
        "right",
        extract_part("left"),
        extract_part("right"),
    )
    return exploded_df.select(signature.alias("signature"), "id")
