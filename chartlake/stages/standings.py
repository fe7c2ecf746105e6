"""Running aggregates per patient key, and the patient counts per risk tier derived from them.

A load reads only the aggregates of its own keys. Tier counts are maintained incrementally by retraction: each
key's `patient_rows` is subtracted from its old tier and added to its new one, which avoids a full recount.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.tiers import risk_tier
from chartlake.operators.summary import mean_vital
from chartlake.operators.versions import latest
from chartlake.session import together
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialize
from chartlake.sources.tables import BucketedTable, SnapshotTable
from chartlake.stages.retention import expire_old_state


@dataclass(frozen=True)
class Standings:
    """`figures` holds additive aggregates per `patient`: at least `patient_rows`, `value_sum` and `value_count`."""

    figures: BucketedTable
    tier_counts: SnapshotTable

    @classmethod
    def open(
        cls, lake: Lake, aggregates_name: str, tier_counts_name: str
    ) -> "Standings":
        state_table = BucketedTable(
            lake.root,
            f"state/{aggregates_name}",
            ["patient"],
            latest(["patient"], by="updated_in"),
        )
        return cls(state_table, lake.gold(tier_counts_name))

    def changes(
        self, load: str, aggregates_df: DataFrame, overwrite: bool = False
    ) -> DataFrame:
        """Return the updated aggregates for a load's keys, with the previous values in `old` (null for a new key).

        `aggregates_df` has one row per key. Its values are added to the stored ones, or replace them with `overwrite`.
        """
        metric_cols = aggregates_df.drop("patient").columns
        incoming_df = materialize(
            aggregates_df.withColumns(
                {name: F.zeroifnull(name) for name in metric_cols}
            )
        )
        if (stored_df := self.figures.before(load).read_matching(incoming_df)) is None:
            return incoming_df.withColumn(
                "old", F.lit(None).cast(incoming_df.select(metric_cols).schema)
            )
        joined_df = incoming_df.join(
            stored_df.select("patient", F.struct(*metric_cols).alias("old")),
            "patient",
            "left",
        )
        sums = {name: F.col(name) + F.zeroifnull(f"old.{name}") for name in metric_cols}
        return materialize(joined_df if overwrite else joined_df.withColumns(sums))

    def commit(self, load: str, changes_df: DataFrame) -> None:
        """Store the changes and publish the tier counts. Both writes are idempotent per load name."""
        load_number = F.lit(len(self.figures.before(load).loads()) + 1)
        together(
            changes_df.sparkSession,
            lambda: self.figures.add(
                changes_df.drop("old").withColumn("updated_in", load_number), load
            ),
            lambda: self.tier_counts.update(
                load, lambda counts_df: _apply_tier_changes(counts_df, changes_df)
            ),
        )
        expire_old_state(self.figures)


def _apply_tier_changes(
    counts_df: DataFrame | None, changes_df: DataFrame
) -> DataFrame:
    """Return the updated tier counts, dropping tiers with no patients and ignoring the empty patient key."""

    def to_tier_deltas(aggregates_df: DataFrame, sign: int) -> DataFrame:
        delta = (sign * F.col("patient_rows")).alias("total_patients")
        return aggregates_df.select(
            risk_tier(mean_vital()).alias("health_category"), delta
        )

    keyed_df = changes_df.where(F.col("patient") != "")
    deltas_df = to_tier_deltas(keyed_df, 1).union(
        to_tier_deltas(keyed_df.select("old.*"), -1)
    )
    by_tier = (
        deltas_df if counts_df is None else deltas_df.unionByName(counts_df)
    ).groupBy("health_category")
    return by_tier.agg(F.sum("total_patients").alias("total_patients")).where(
        "total_patients != 0"
    )
