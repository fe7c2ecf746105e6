"""Validate a completed run by reconciling row counts across all layers."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.entities import ENTITIES, PATIENTS
from chartlake.operators.columns import union_with_label
from chartlake.operators.keys import distinct_patient_keys
from chartlake.operators.summary import SUMMARY_TABLE
from chartlake.sources.lake import Lake
from chartlake.sources.stores import BatchStore
from chartlake.stages.silver import load_silver

_LAYER_COUNT_COLUMNS = (
    "bronze_rows",
    "clean_rows",
    "quarantined_rows",
    "recovered_rows",
    "silver_rows",
    "gold_rows",
    "orphan_rows",
)


def reconcile(bronze_dfs: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    """Return each entity's stored row count per layer and whether the counts reconcile.

    Quarantined rows include both the queue and its archive. Observations and encounters appear in
    Gold as totals, counted once per patient ID. Orphan rows never reach Gold and are counted separately.
    """
    gold_df = lake.gold(SUMMARY_TABLE).read()
    silver_dfs = {entity: load_silver(lake, entity) for entity in ENTITIES}
    patient_keys_df = distinct_patient_keys(silver_dfs[PATIENTS])

    def count_rows_by_layer(entity: str) -> DataFrame:
        def read_for_count(get_store: Callable[[str], BatchStore]) -> DataFrame:
            return (
                get_store(entity)
                .read_as("patient string")
                .withColumn("count", F.lit(1))
            )

        silver_counts_df = silver_dfs[entity].groupBy("patient").count()
        counts_by_layer = {
            "bronze_rows": bronze_dfs[entity].withColumn("count", F.lit(1)),
            "clean_rows": read_for_count(lake.clean),
            "quarantined_rows": read_for_count(lake.quarantine).union(
                read_for_count(lake.archive)
            ),
            "recovered_rows": read_for_count(lake.recovered),
            "silver_rows": silver_counts_df,
        }
        if entity == PATIENTS:
            counts_by_layer["gold_rows"] = gold_df.withColumn("count", F.lit(1))
        else:
            counts_by_layer["gold_rows"] = gold_df.groupBy("patient_id").agg(
                F.max(f"total_{entity}").alias("count")
            )
            counts_by_layer["orphan_rows"] = silver_counts_df.join(
                patient_keys_df, "patient", "left_anti"
            )
        labelled_df = union_with_label(
            {layer: df.select("count") for layer, df in counts_by_layer.items()},
            "layer",
        )
        return labelled_df.agg(*map(_sum_layer_rows, _LAYER_COUNT_COLUMNS))

    is_balanced = F.expr(
        "bronze_rows = clean_rows + quarantined_rows AND recovered_rows = quarantined_rows "
        "AND silver_rows = clean_rows + recovered_rows AND silver_rows = gold_rows + orphan_rows"
    )
    return union_with_label(
        {entity: count_rows_by_layer(entity) for entity in ENTITIES}
    ).withColumn("balanced", is_balanced)


def _sum_layer_rows(layer: str) -> Column:
    return F.zeroifnull(F.sum(F.when(F.col("layer") == layer, F.col("count")))).alias(
        layer
    )
