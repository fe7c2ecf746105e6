"""Land raw data in Bronze. Writes are append-only and no cleaning is applied."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.names import batch_name
from chartlake.operators.payloads import LANDED, REJECTED
from chartlake.session import parallel_map
from chartlake.sources.lake import Lake
from chartlake.sources.stores import append_split

# 2025-01-06 00:00:00 UTC. Scheduled runs pass their own timestamp.
DEFAULT_EPOCH = 1_736_121_600


def land_batch(
    df: DataFrame, lake: Lake, entity: str, epoch: int, tag: str | None = None
) -> str | None:
    """Land a DataFrame as a timestamped CSV batch and return the batch name, or None if it is empty."""
    name = batch_name(entity, epoch, tag)
    bronze_store = lake.bronze_batches()
    if bronze_store.has(name):
        raise FileExistsError(f"Bronze already holds a batch named {name}")
    if df.isEmpty():
        return None
    bronze_store.append(df, name)
    return name


def land_batches(
    tables: Mapping[str, DataFrame | None], lake: Lake, epoch: int, resume: bool = False
) -> dict[str, str]:
    """Run `land_batch` per entity in parallel. Skip missing or empty tables and, with `resume`, those already landed."""
    landed_batches = lake.bronze_batches().batches() if resume else []
    pending_entities = [
        entity
        for entity, df in tables.items()
        if df is not None and batch_name(entity, epoch) not in landed_batches
    ]
    batch_names = parallel_map(
        lake.spark,
        lambda entity: land_batch(tables[entity], lake, entity, epoch),
        pending_entities,
    )
    return {entity: name for entity, name in zip(pending_entities, batch_names) if name}


def land_file_bundle(files_df: DataFrame, lake: Lake, name: str) -> None:
    """Land whole CSV files (`file_key`, `content`) as a single bundle. Idempotent per `name`."""
    lake.bronze_packs().append(files_df.select("file_key", "content"), name)


def land_payloads(parsed_df: DataFrame, lake: Lake, batch: str) -> DataFrame:
    """Write parsed JSON payloads to Bronze and rejected ones to a separate store, then return both stores' contents."""
    stores = {LANDED: lake.bronze_payloads(), REJECTED: lake.store("rejected/payloads")}
    append_split(parsed_df, F.col("status"), stores, batch)
    landed_df, rejected_df = (
        store.read_as(parsed_df.schema) for store in stores.values()
    )
    return landed_df.unionByName(rejected_df)
