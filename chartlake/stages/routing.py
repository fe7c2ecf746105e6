"""Route Bronze rows: complete rows go to Silver, and rows with a missing value go to Quarantine."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chartlake.entities import ENTITIES, OBSERVATIONS, UNKNOWN_ENTITY, SOURCE_FILE
from chartlake.functions.names import (
    QUARANTINE_TAG,
    SILVER_TAG,
    infer_entity_from_path,
    build_tagged_name,
    build_upload_batch_name,
)
from chartlake.operators.columns import (
    create_empty_df,
    stored_source_file,
    union_with_label,
    normalize_table,
)
from chartlake.operators.joins import lookup_join
from chartlake.operators.layout import (
    conform_records,
    conform_table,
    parse_classified_records,
)
from chartlake.operators.payloads import PAYLOAD_SCHEMA
from chartlake.operators.routing import (
    QUARANTINE,
    SILVER,
    destination,
    has_null,
    routing_counts,
    routing_aggregates,
)
from chartlake.session import parallel_map, with_concurrent_writers
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialize, scratch_scope
from chartlake.sources.stores import BATCH, append_split, append_split_batches
from chartlake.sources.tables import IndexedTable

ROUTED = "routed"
FAILED = "failed"

# The column that distinguishes home monitor observations from uploaded ones.
PAYLOAD_ID = "payload_id"

_LOG_SCHEMA = (
    "file_key string, entity string, status string, problem string, total_rows bigint, clean_rows bigint, "
    "quarantined_rows bigint, silver_name string, quarantine_name string"
)


def route_table(
    rows: DataFrame, lake: Lake, entity: str, batch: str, is_bad: Column | None = None
) -> None:
    """Write a table's rows to Silver or Quarantine as CSV, in a single pass.

    By default a row is bad if it has a missing value. Pass `violates_any_rule(rules)` for stricter validation.
    """
    _write_silver_and_quarantine(
        _flag_bad_rows(rows, entity, is_bad), lake, entity, batch
    )


def route_and_count(rows: DataFrame, lake: Lake, entity: str, batch: str) -> DataFrame:
    """Route like `route_table` and return one row of `routing_aggregates`, observed in the same pass.

    If a retry finds both sides already written, it scans the rows only to count them, so the metrics are the same.
    """
    observation = Observation()
    flagged_df = _flag_bad_rows(rows, entity).observe(
        observation, *routing_aggregates("is_bad")
    )
    if not _write_silver_and_quarantine(flagged_df, lake, entity, batch):
        flagged_df.write.save(format="noop", mode="append")
    count_cols = (
        F.lit(count).cast("long").alias(name) for name, count in observation.get.items()
    )
    return lake.spark.range(1, numPartitions=1).select(*count_cols)


@scratch_scope()
def route_each_upload(rows: DataFrame, lake: Lake, entity: str) -> None:
    """Route a table's rows in one job, with one batch per `_source_file`. Batches already stored are skipped."""
    stores = {SILVER: lake.clean(entity), QUARANTINE: lake.quarantine(entity)}
    stores_to_check = [*stores.items(), (QUARANTINE, lake.recovered(entity))]
    stored_batches = [
        {"side": side, BATCH: batch}
        for side, store in stores_to_check
        for batch in store.batches()
    ]
    stored_df = lake.spark.createDataFrame(
        pa.Table.from_pylist(
            stored_batches, pa.schema({"side": "string", BATCH: "string"})
        )
    )

    uploads_df = (
        rows.select(SOURCE_FILE)
        .distinct()
        .withColumn(BATCH, build_upload_batch_name(SOURCE_FILE))
    )
    pending_df = materialize(
        uploads_df.withColumn("side", F.explode(F.lit(list(stores)))).join(
            stored_df, stored_df.columns, "anti"
        )
    )
    routed_df = _flag_bad_rows(rows, entity).withColumn(
        "side", destination(F.col("is_bad"))
    )
    new_df = lookup_join(routed_df, pending_df, [SOURCE_FILE, "side"], "inner").select(
        *routed_df.columns, BATCH
    )
    append_split_batches(new_df, F.col("side"), stores, drop=["side", "is_bad"])


@scratch_scope()
def route_files(files: DataFrame, lake: Lake, batch: str) -> None:
    """Route whole CSV files (`file_key`, `content`), parsing each with its own header, and log every file.

    An entity's files share one output per side to avoid the small files problem, and every row
    records its source file. A malformed file is logged as failed and produces no rows.
    The log is written last and marks the batch as complete.
    """
    if is_routed(lake, batch):
        return
    entities = (*ENTITIES, UNKNOWN_ENTITY)
    records_df = materialize(
        with_concurrent_writers(parse_classified_records(files), len(entities)),
        partition_by=["entity"],
    )

    def write_entity(entity: str) -> None:
        _write_silver_and_quarantine(
            conform_records(records_df, entity, "is_bad"), lake, entity, batch
        )

    partition_dirs = {path.split("/")[-2] for path in records_df.inputFiles()}
    parallel_map(
        lake.spark,
        write_entity,
        [entity for entity in entities if f"entity={entity}" in partition_dirs],
    )
    counts_df = routing_counts(
        records_df, F.col("is_bad"), ["file_key", "entity", "problem"]
    )
    _log_outcomes(counts_df, lake, batch)


def route_landed_batches(lake: Lake) -> None:
    """Route and log the tables landed by `land_batch` that have not been routed yet."""
    bronze = lake.bronze_batches()

    def route_batch(batch: str) -> None:
        if (rows := bronze.read(batch)) is not None:
            _route_and_log(rows, lake, infer_entity_from_path(batch), batch)

    parallel_map(
        lake.spark,
        route_batch,
        sorted(set(bronze.batches()) - set(get_routing_table(lake).loads())),
    )


def route_landed_payloads(lake: Lake) -> None:
    """Route and log, as observations, the payloads landed by `land_payloads` that have not been routed yet.

    Payloads have no encounter field, so it does not count as missing. `payload_id` is kept as an extra column.
    """
    bronze = lake.bronze_payloads()

    def route_batch(batch: str) -> None:
        if not is_routed(lake, routed_batch := f"payloads-{batch}"):
            string_cols = (
                F.col(field).cast("string")
                for field in (*PAYLOAD_SCHEMA.names, PAYLOAD_ID)
            )
            _route_and_log(
                bronze.read(batch).select(*string_cols),
                lake,
                OBSERVATIONS,
                routed_batch,
            )

    parallel_map(lake.spark, route_batch, bronze.batches())


def get_routing_table(lake: Lake) -> IndexedTable:
    """Return the routing log table. Lookups skip segments cheaply, so segments are compacted eight at a time."""
    return IndexedTable(lake.root, "logs/routing", ["file_key"], fold_at=7)


def is_routed(lake: Lake, batch: str) -> bool:
    return get_routing_table(lake).has(batch)


def read_routing_log(lake: Lake, of: DataFrame | None = None) -> DataFrame:
    """Return one row per routed file, with its status, row counts, and Silver and Quarantine output names.

    If `of` is given, look up only the files in its `file_key` column, which skips most of the log.
    """
    table = get_routing_table(lake)
    log_df = table.read() if of is None else table.read_matching(of)
    return (
        create_empty_df(lake.spark, _LOG_SCHEMA)
        if log_df is None
        else log_df.drop("batch")
    )


def find_batches_without_files(lake: Lake, files: DataFrame) -> set[str]:
    """Return the logged batches that contain none of the given `file_key` values. Only those keys are looked up."""
    table = get_routing_table(lake)
    if not (logged_batches := set(table.loads())):
        return logged_batches
    return logged_batches - {
        batch
        for (batch,) in table.read_matching(files).select("batch").distinct().collect()
    }


def unusable_files(lake: Lake) -> DataFrame:
    """Return the logged files that cannot reach Gold because they are malformed or their entity is unknown."""
    problem = F.coalesce(
        "problem", F.when(F.col("entity") == UNKNOWN_ENTITY, "unknown_entity")
    )
    return read_routing_log(lake).select("file_key", problem.alias("problem")).dropna()


def routed_rows(lake: Lake, side: str, entity: str) -> DataFrame:
    """Return the rows currently in clean Silver or in Quarantine, depending on `side`."""
    store = lake.routed(side, entity)
    return store.read() or create_empty_df(lake.spark, store.schema)


def count_stored_rows_per_file(lake: Lake, side: str) -> DataFrame:
    """Count the `rows` currently in clean Silver or in Quarantine, per `entity` and `file_key`."""
    stored_df = union_with_label(
        {
            entity: routed_rows(lake, side, entity).select(SOURCE_FILE)
            for entity in (*ENTITIES, UNKNOWN_ENTITY)
        }
    )
    return stored_df.groupBy("entity", stored_source_file().alias("file_key")).agg(
        F.count("*").alias("rows")
    )


def _flag_bad_rows(
    rows: DataFrame, entity: str, is_bad: Column | None = None
) -> DataFrame:
    rows = normalize_table(rows)
    has_missing_value = has_null(
        rows, [name for name in rows.columns if name != SOURCE_FILE]
    )
    return conform_table(
        rows, entity, (has_missing_value if is_bad is None else is_bad).alias("is_bad")
    )


def _route_and_log(rows: DataFrame, lake: Lake, entity: str, batch: str) -> None:
    """Route a landed table and log it as a single file, with the batch name as its `file_key`."""
    counts_df = route_and_count(
        rows.withColumn(SOURCE_FILE, F.lit(batch)), lake, entity, batch
    )
    metadata_cols = {
        "file_key": F.lit(batch),
        "entity": F.lit(entity),
        "problem": F.lit(None).cast("string"),
    }
    _log_outcomes(counts_df.withColumns(metadata_cols), lake, batch)


def _write_silver_and_quarantine(
    rows: DataFrame, lake: Lake, entity: str, batch: str
) -> bool:
    """Split the rows between Silver and Quarantine. A retry does not re-quarantine an already recovered batch."""
    stores = {SILVER: lake.clean(entity), QUARANTINE: lake.quarantine(entity)}
    if lake.archive(entity).has(batch):
        del stores[QUARANTINE]
    return append_split(
        rows, destination(F.col("is_bad")), stores, batch, drop=["is_bad"]
    )


def _log_outcomes(counts_df: DataFrame, lake: Lake, batch: str) -> None:
    enriched_df = counts_df.withColumns(
        {
            "status": F.when(F.col("problem").isNull(), ROUTED).otherwise(FAILED),
            "silver_name": F.when(
                F.col("clean_rows") > 0, build_tagged_name(SILVER_TAG, "file_key")
            ),
            "quarantine_name": F.when(
                F.col("quarantined_rows") > 0,
                build_tagged_name(QUARANTINE_TAG, "file_key"),
            ),
        }
    )
    outcomes_df = enriched_df.select(
        *create_empty_df(lake.spark, _LOG_SCHEMA).columns, F.lit(batch).alias("batch")
    )
    get_routing_table(lake).add(outcomes_df, batch)
