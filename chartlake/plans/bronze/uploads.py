"""Per-upload reports on arrival events, latency, data quality and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import DATA_COLUMNS, ENTITIES, OBSERVATIONS
from chartlake.functions.cells import any_missing, to_time
from chartlake.functions.draws import fingerprint
from chartlake.functions.names import entity_of
from chartlake.functions.times import SECONDS_PER_HOUR, seconds_between
from chartlake.operators.columns import union_with_label
from chartlake.operators.joins import lookup_join
from chartlake.operators.percentiles import percentile, rank_value_counts, value_counts
from chartlake.operators.routing import routing_counts
from chartlake.sources.feeds import ARRIVAL_EVENTS, BRONZE_FILES, read_entity, read_feed
from chartlake.sources.scratch import materialize


def routing_counts_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, clean and quarantined rows per upload for all three entities."""

    def count_by_upload(entity: str) -> DataFrame:
        return routing_counts(
            read_feed(spark, data_dir, entity),
            any_missing(DATA_COLUMNS[entity]),
            ["source_file"],
        )

    counts = union_with_label({entity: count_by_upload(entity) for entity in ENTITIES})
    return counts.withColumn(
        "quarantine_rate", F.col("quarantined_rows") / F.col("total_rows")
    )


def arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed files with arrival events, flagging files with zero or multiple events and orphaned events."""
    events = read_feed(spark, data_dir, ARRIVAL_EVENTS)
    object_events = events.withColumn(
        "object_key", F.explode("records.object_key")
    ).dropna(subset="object_key")
    event_stats = object_events.groupBy("object_key").agg(
        F.count_distinct("event_id").alias("notices"),
        F.min("event_time").alias("first_notice"),
    )
    files = read_feed(spark, data_dir, BRONZE_FILES).select(
        F.col("file_key").alias("object_key"), "landed_at"
    )
    event_count = F.coalesce("notices", F.lit(0))
    status = (
        F.when(F.col("landed_at").isNull(), "no_such_file")
        .when(event_count == 0, "never_announced")
        .when(event_count == 1, "announced_once")
        .otherwise("announced_again")
    )
    return files.join(event_stats, "object_key", "full").select(
        "object_key",
        event_count.alias("notices"),
        status.alias("status"),
        seconds_between("landed_at", "first_notice")
        .cast("double")
        .alias("delay_seconds"),
    )


def resent_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files with the same content as an earlier file of the same entity, which duplicate records in Gold.

    Each row references the first file with that content. Empty files are excluded, and content is hashed
    before the shuffle.
    """
    files = read_feed(spark, data_dir, BRONZE_FILES).where(F.col("content") != "")
    digests = materialize(
        files.select(
            "file_key",
            "landed_at",
            entity_of("file_key").alias("entity"),
            F.sha2("content", 256).alias("digest"),
            F.octet_length("content").alias("content_bytes"),
        )
    )
    content_keys = ["entity", "digest"]
    first_file = F.min(F.struct("landed_at", "file_key")).alias("first")
    duplicate_groups = (
        digests.groupBy(*content_keys)
        .agg(first_file, F.count("*").alias("files"))
        .where(F.col("files") > 1)
    )
    duplicate_files = lookup_join(digests, duplicate_groups, content_keys, "inner")
    return duplicate_files.where(F.col("file_key") != F.col("first.file_key")).select(
        "file_key",
        "entity",
        F.col("first.file_key").alias("first_key"),
        (
            seconds_between(F.col("first.landed_at"), "landed_at").cast("double")
            / SECONDS_PER_HOUR
        ).alias("hours_later"),
        "content_bytes",
    )


def late_arrival_report(
    spark: SparkSession, data_dir: str, late_after_hours: float = 336
) -> DataFrame:
    """Report the lag from measurement to landing per observations upload, with counts of late and early rows."""
    lag_hours = (
        seconds_between(to_time("observed_at"), "landed_at").cast("double")
        / SECONDS_PER_HOUR
    )
    lags = read_feed(spark, data_dir, OBSERVATIONS).select(
        "source_file", lag_hours.alias("lag")
    )
    ranked_df = rank_value_counts(
        value_counts(lags, ["source_file"], "lag"), ["source_file"], "lag"
    )
    lag = F.col("lag")
    count_conditions = {
        "total_rows": F.lit(True),
        "untimed_rows": lag.isNull(),
        "early_rows": lag < 0,
        "late_rows": lag > late_after_hours,
    }
    return ranked_df.groupBy("source_file").agg(
        *(
            F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        ),
        percentile("lag", 0.5).alias("median_lag_hours"),
        F.max(lag).alias("max_lag_hours"),
    )


def resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each upload's new rows, rows resent from an earlier upload, and duplicates within the upload."""
    # Shuffle a 128-bit row hash instead of the column values, which would take five times as many bytes.
    hash_cols = ["high_bits", "low_bits"]

    def read_row_hashes(entity: str) -> DataFrame:
        hash_exprs = (
            fingerprint(DATA_COLUMNS[entity], seed).alias(name)
            for seed, name in enumerate(hash_cols)
        )
        return read_entity(spark, data_dir, entity).select(
            *hash_exprs, "source_file", "landed_at"
        )

    upload_keys = ["entity", "source_file"]
    hash_counts = materialize(
        union_with_label({entity: read_row_hashes(entity) for entity in ENTITIES})
        .groupBy(*hash_cols, *upload_keys)
        .agg(F.count("*").alias("copies"), F.min("landed_at").alias("landed_at"))
    )
    totals = hash_counts.groupBy(*upload_keys).agg(
        F.sum("copies").alias("total_rows"), F.count("*").alias("contents")
    )
    new_row_counts = (
        hash_counts.groupBy(*hash_cols, "entity")
        .agg(
            F.min(F.struct("landed_at", "source_file"))["source_file"].alias(
                "source_file"
            )
        )
        .groupBy(*upload_keys)
        .agg(F.count("*").alias("new_rows"))
    )
    new_rows = F.zeroifnull("new_rows")
    return totals.join(new_row_counts, upload_keys, "left").select(
        *upload_keys,
        "total_rows",
        new_rows.alias("new_rows"),
        (F.col("contents") - new_rows).alias("resent_rows"),
        (F.col("total_rows") - F.col("contents")).alias("repeated_rows"),
    )
