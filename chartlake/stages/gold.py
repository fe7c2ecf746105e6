"""Build Gold from Silver by full rebuild, incremental merge, or recomputation of selected keys."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.entities import ENTITIES, PATIENTS
from chartlake.functions.tiers import risk_tier
from chartlake.operators.columns import create_empty_df, union_by_name
from chartlake.operators.joins import lookup_join
from chartlake.operators.summary import (
    GOLD_COLUMNS,
    GOLD_COLUMN_MAPPING,
    GOLD_SCHEMA,
    SUMMARY_TABLE,
    add_figures,
    fill_metric_defaults,
    select_gold_identity,
    mean_vital,
    build_patient_360,
    patient_figures,
)
from chartlake.operators.versions import latest
from chartlake.session import together
from chartlake.sources.lake import Lake
from chartlake.sources.manifests import is_intact
from chartlake.sources.scans import string_schema
from chartlake.sources.scratch import (
    materialize,
    materialize_with_counts,
    scratch_scope,
)
from chartlake.sources.stores import BatchStore
from chartlake.sources.tables import BucketedTable
from chartlake.stages.silver import (
    load_silver,
    silver_rows,
    read_silver_for_patients,
    get_silver_stores,
)
from chartlake.stages.standings import Standings

LIVE_SUMMARY_TABLE = "patient_360_live"

# Live Gold is bucketed by `slot`, a salted key of about this many rows, so a hot key cannot skew one bucket.
ROWS_PER_SLOT = 100_000

# Patient rows may be duplicated, so a live Gold row is identified by its inserting load and row number in that load.
_ROW_KEY = ("slot", "inserted_in", "row_number")


class UnfinishedLoadError(RuntimeError):
    """Raised when another live Gold load was interrupted and must be rerun first."""


def rebuild_gold(lake: Lake, allow_empty: bool = False) -> DataFrame:
    """Replace `patient_360_summary` from stored Silver and return it.

    The version is named after what Silver holds, so without a change nothing is written, unless its
    files no longer match their manifest. A failure raises and leaves the previous version in place.
    So does an entity without any Silver data, unless it is allowed to count as empty.
    """
    load = silver_version(lake)
    gold_table = lake.gold(SUMMARY_TABLE)
    if gold_table.loads()[-1:] == [load] and is_intact(gold_table.current()):
        return gold_table.read()
    read_entity = silver_rows if allow_empty else load_silver
    return gold_table.replace(
        build_patient_360(*(read_entity(lake, entity) for entity in ENTITIES)), load
    )


def silver_version(lake: Lake) -> str:
    """Return a short fingerprint of Silver that changes on inserts and deletes, but not on compaction."""
    silver_stores = [
        store
        for entity in ENTITIES
        for store in get_silver_stores(lake, entity).values()
    ]
    stores = [*silver_stores, *(silver_store.deletes for silver_store in silver_stores)]
    batch_paths = "\n".join(
        f"{store.path}/{batch}" for store in stores for batch in store.batches()
    )
    return hashlib.sha256(batch_paths.encode()).hexdigest()[:16]


@scratch_scope()
def merge_into_gold(
    lake: Lake,
    load: str,
    patients: DataFrame,
    observations: DataFrame,
    encounters: DataFrame,
    anew: DataFrame | None = None,
) -> None:
    """Merge new Silver rows into `patient_360_live` and its tier counts. Idempotent per load name.

    Additive metrics are kept alongside Gold for every key, even one without a patient row. Historical
    observations and encounters are never reread, yet still count for late-arriving patients. Only the
    buckets for the load's keys are read, and only new rows and rows with changed metrics are written.
    With `anew`, the input rows replace all existing Gold data for those `patient` keys.
    """
    gold_table = live_gold_table(lake)
    tier_state = gold_tier_state(lake)
    is_replace = anew is not None
    if gold_table.has(load):
        return
    require_finished_loads(lake, besides=load)
    load_number = F.lit(len(gold_table.loads()) + 1)
    row_counts_df = patients.groupBy(_key("patient").alias("patient")).agg(
        F.count("*").alias("patient_rows")
    )
    metrics_df = union_by_name(
        [
            patient_figures(observations, encounters),
            row_counts_df,
            *([anew] if is_replace else []),
        ]
    )
    changes_df, new_patients_df = together(
        lake.spark,
        lambda: tier_state.changes(load, add_figures(metrics_df), is_replace),
        lambda: materialize(
            select_gold_identity(patients).withColumn(
                "row_number", F.monotonically_increasing_id()
            )
        ),
    )

    rows_df = new_patients_df.withColumns(
        {"inserted_in": load_number, "is_deleted": F.lit(False)}
    )
    has_new_events = F.expr(
        "total_observations + total_encounters > old.total_observations + old.total_encounters"
    )
    affected_keys_df = changes_df.where(
        (F.col("old.patient_rows") > 0) & (has_new_events | is_replace)
    )
    salts = F.explode(
        F.sequence(F.lit(0), F.floor((F.col("old.patient_rows") - 1) / ROWS_PER_SLOT))
    )
    slots_df = affected_keys_df.withColumn("slice", salts).select(
        F.xxhash64("patient", "slice").alias("slot")
    )
    if (existing_df := gold_table.read_matching(slots_df)) is not None:
        active_df = existing_df.where(~F.col("is_deleted")).select(
            *_ROW_KEY, *GOLD_COLUMN_MAPPING.values()
        )
        rows_df = union_by_name(
            [rows_df, active_df.withColumn("is_deleted", F.lit(is_replace))]
        )

    # Hash-distribute each key's new rows over the positions that follow its existing rows.
    offset = F.lit(0) if is_replace else F.zeroifnull("old.patient_rows")
    position = offset + F.pmod(
        F.xxhash64("row_number"), F.greatest(F.col("patient_rows") - offset, F.lit(1))
    )
    slot = F.xxhash64("patient", F.floor(position / ROWS_PER_SLOT))
    upserts_df = lookup_join(
        rows_df.withColumn("patient", _key("patient_id")),
        changes_df,
        "patient",
        "inner",
    ).withColumns(
        {
            "slot": slot if existing_df is None else F.coalesce("slot", slot),
            "avg_vital_value": mean_vital(),
            "updated_in": load_number,
        }
    )
    if is_replace:
        previous_tiers_df = changes_df.select("patient", "old.*").select(
            "patient", risk_tier(mean_vital())
        )
        corrections_store(lake).append(
            previous_tiers_df.toDF(*corrections_store(lake).schema.names), load
        )
    tier_state.commit(load, changes_df)
    gold_table.add(
        fill_metric_defaults(
            upserts_df.select(*_ROW_KEY, "updated_in", "is_deleted", *GOLD_COLUMNS)
        ),
        load,
    )


def refresh_gold(
    lake: Lake,
    load: str,
    patients: DataFrame,
    observations: DataFrame,
    encounters: DataFrame,
) -> DataFrame:
    """Run `merge_into_gold` and return the updated table from `read_live_gold`."""
    merge_into_gold(lake, load, patients, observations, encounters)
    return read_live_gold(lake)


def require_finished_loads(lake: Lake, besides: str) -> None:
    """Raise `UnfinishedLoadError` if another load has committed metrics or tier counts but not its Gold rows."""
    tier_state = gold_tier_state(lake)
    started_loads = {
        *tier_state.figures.loads()[-1:],
        *tier_state.tier_counts.loads()[-1:],
    }
    if unfinished_loads := started_loads - {besides, *live_gold_table(lake).loads()}:
        raise UnfinishedLoadError(
            f"run the load {min(unfinished_loads)} again before {besides}"
        )


@scratch_scope()
def correct_gold(lake: Lake, load: str, lost: DataFrame) -> None:
    """Recompute live Gold rows and tier counts from Silver for each `patient` with rows deleted from a `batch`.

    Metrics are re-aggregated because subtracting from a rounded sum would not exactly undo an addition.
    Gold must therefore have been loaded from stored Silver, with each load named after its batch.
    Batches not yet merged are ignored, and this is a no-op if live Gold does not exist.
    """
    applied_loads = live_gold_table(lake).loads()
    if applied_loads and load not in applied_loads:
        deleted_df = lost.join(
            lake.spark.createDataFrame(pa.table({"batch": applied_loads})),
            "batch",
            "left_semi",
        )
        affected_keys_df = deleted_df.select(
            _key("patient").alias("patient")
        ).distinct()
        keys_df, (has_null_key,) = materialize_with_counts(
            affected_keys_df, F.col("patient") == ""
        )
        patients, observations, encounters = (
            read_silver_for_patients(keys_df, lake, entity, *applied_loads)
            for entity in ENTITIES
        )
        if has_null_key:
            patients = patients.union(
                silver_rows(lake, PATIENTS, *applied_loads).where(
                    F.col("patient").isNull()
                )
            )
        merge_into_gold(lake, load, patients, observations, encounters, anew=keys_df)


def corrections_store(lake: Lake) -> BatchStore:
    """Return the log of each corrected `patient_id` and its `previous_category`, with one batch per correction load."""
    return lake.store(
        "logs/corrections", schema=string_schema(["patient_id", "previous_category"])
    )


def live_gold_table(lake: Lake) -> BucketedTable:
    """Return the table that `merge_into_gold` writes Gold rows to."""
    return BucketedTable(
        lake.root,
        f"gold/{LIVE_SUMMARY_TABLE}",
        _ROW_KEY,
        latest(_ROW_KEY, by="updated_in"),
    )


def gold_tier_state(lake: Lake) -> Standings:
    """Return the per-key metrics and per-tier patient counts maintained by `merge_into_gold`."""
    return Standings.open(lake, "patient_figures", f"{LIVE_SUMMARY_TABLE}_tiers")


def read_live_gold(lake: Lake) -> DataFrame:
    """Read `patient_360_live` with each row's `change` type in the latest load. Empty before the first load."""
    gold_table = live_gold_table(lake)
    if (rows_df := gold_table.read()) is None:
        return create_empty_df(lake.spark, f"{GOLD_SCHEMA}, change string")
    latest_load = len(gold_table.loads())
    change_type = F.when(F.col("inserted_in") == latest_load, "inserted").when(
        F.col("updated_in") == latest_load, "updated"
    )
    return rows_df.where(~F.col("is_deleted")).select(
        *GOLD_COLUMNS, change_type.otherwise("unchanged").alias("change")
    )


def _key(patient: str) -> Column:
    """Coalesce null patient keys to the empty string, a sentinel that never occurs in Silver."""
    return F.coalesce(patient, F.lit(""))
