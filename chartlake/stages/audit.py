"""Audit every file in a lake, across all runs, by reconciling manifests with storage.

File listing and manifest reads both run on the executors. Audits are read-only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.names import base_name
from chartlake.operators.joins import lookup_join
from chartlake.sources.lake import Lake
from chartlake.sources.manifests import MANIFEST_FILE
from chartlake.sources.uploads import BLOCK_BYTES, list_files, read_blocks
from chartlake.stages.retention import EXPIRED_MARKER

NEEDED = "needed"
FREED = "freed"
STILL_STORED = "expired_still_stored"

# Problem statuses: a required file is missing, a file's size differs from its manifest entry, a file in a
# published folder is not in the manifest, or a running or interrupted job has not yet published a file.
MISSING = "missing"
ALTERED = "altered"
UNRECORDED = "unrecorded"
STAGED = "staged"


def audit_storage(lake: Lake) -> DataFrame:
    """Return the `status` and size in `bytes` of every file found in storage or listed in a manifest.

    `path` is relative to the lake root and `dataset` is the table or store. `version` is the batch,
    version or segment, and is null for uploads, checkpoints and other unversioned files. `is_data` is
    false for manifests, markers, checksums and other hidden files. Files count as needed until their
    folder is marked as expired.
    """
    listing_df = list_files(lake.root)
    file_name = base_name("path")
    is_metadata = file_name.isin(MANIFEST_FILE, EXPIRED_MARKER)
    is_upload = F.col("path").startswith("bronze/uploads/")
    metadata_df = listing_df.where(is_metadata & ~is_upload).withColumn(
        "folder", _parent_path(F.col("path"))
    )
    folders_df = metadata_df.groupBy("folder").agg(
        F.bool_or(file_name == EXPIRED_MARKER).alias("is_expired")
    )

    depths = F.explode(F.sequence(F.lit(1), F.size(F.split("path", "/"))))
    ancestors_df = listing_df.withColumn("depth", depths).selectExpr(
        "path", "substring_index(path, '/', depth) AS folder"
    )
    with_folder_df = listing_df.join(
        lookup_join(ancestors_df, folders_df, "folder", "left_semi"), "path", "left"
    )
    manifest_entries_df = _read_manifest_entries(
        lake, metadata_df.where(file_name == MANIFEST_FILE)
    )
    files_df = with_folder_df.join(manifest_entries_df, "path", "full").withColumn(
        "folder", F.coalesce("folder", "recorded_in")
    )

    is_stored = F.col("size").isNotNull()
    is_expired = F.col("is_expired").eqNullSafe(True)
    is_data = is_upload | ~file_name.rlike("^[_.]")
    status = (
        F.when(F.col("path").startswith("_staging/"), STAGED)
        .when(~is_stored, F.when(is_expired, FREED).otherwise(MISSING))
        .when(is_expired & ~is_metadata, STILL_STORED)
        .when(F.col("size") != F.col("recorded_bytes"), ALTERED)
        .when(
            is_data & F.col("folder").isNotNull() & F.col("recorded_bytes").isNull(),
            UNRECORDED,
        )
        .otherwise(NEEDED)
    )
    versioned_dataset = F.regexp_replace(_parent_path(F.col("folder")), "/_merged$", "")
    dataset = F.coalesce(
        versioned_dataset, F.substring_index(_parent_path(F.col("path")), "/", 2)
    )
    return lookup_join(files_df, folders_df, "folder").select(
        dataset.alias("dataset"),
        F.substr("folder", F.length(dataset) + 2).alias("version"),
        "path",
        is_data.alias("is_data"),
        status.alias("status"),
        F.coalesce("size", "recorded_bytes").alias("bytes"),
    )


def summarize_storage(audit_df: DataFrame) -> DataFrame:
    """Aggregate an audit into file counts and total bytes per dataset and status."""
    totals_df = audit_df.groupBy("dataset", "status").agg(
        F.count("*").alias("files"), F.sum("bytes").alias("bytes")
    )
    return totals_df.orderBy("dataset", "status")


def _read_manifest_entries(lake: Lake, manifests_df: DataFrame) -> DataFrame:
    parallelism = lake.spark.sparkContext.defaultParallelism
    blocks_df = read_blocks(
        manifests_df.withColumnRenamed("folder", "file_key"),
        lake.root,
        BLOCK_BYTES,
        parallelism,
    )
    lines_df = blocks_df.select(
        "file_key", F.explode(F.split("text", "\n")).alias("line")
    ).where(F.col("line") != "")
    entries_df = lines_df.withColumn(
        "entry", F.from_json("line", "file string, bytes long")
    )
    return entries_df.select(
        F.concat_ws("/", "file_key", "entry.file").alias("path"),
        F.col("file_key").alias("recorded_in"),
        F.col("entry.bytes").alias("recorded_bytes"),
    )


def _parent_path(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")
