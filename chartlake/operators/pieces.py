"""Split a large CSV file into chunks that tasks can parse as standalone files.

A file can be split at any line break, but a block of lines may then start inside a quoted field.
Each block is therefore scanned under both assumptions (inside and outside quotes), and a window
over the resulting flags resolves the actual state without shuffling any text. The remainder of a
split record is then appended to the block where that record started.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.csv_text import has_unclosed_quote, extract_header_line
from chartlake.operators.files import with_headers
from chartlake.sources.scratch import materialize

_BLOCK_KEYS = ["file_key", "position"]


def split_on_record_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Return CSV chunks (`file_key`, `content`) of complete records, each starting with its file's header.

    `blocks_df` has `file_key`, a zero-based `position` and `text`. It must be split only at line
    breaks, and is read twice. A malformed file yields a single chunk that has the same error.
    """
    chunks_df = materialize(
        _assemble_chunks(
            blocks_df.withColumn("text", _ensure_trailing_newline(F.col("text")))
        )
    )
    headers_df = materialize(
        chunks_df.where("is_first").select(
            "file_key", extract_header_line("content").alias("first_line")
        )
    )
    content = F.when(F.col("is_first"), F.col("content")).otherwise(
        F.concat("first_line", F.lit("\n"), "content")
    )
    files_df = chunks_df.join(headers_df, "file_key").select(
        "file_key", content.alias("content")
    )

    # A chunk without a header line fails as `no_header`, which sorts after the errors it causes in the file's other chunks.
    errors_by_file = with_headers(files_df).dropna(subset="problem").groupBy("file_key")
    malformed_df = materialize(
        errors_by_file.agg(F.max_by("content", "problem").alias("content"))
    )
    return files_df.join(malformed_df, "file_key", "left_anti").unionByName(
        malformed_df
    )


def _ensure_trailing_newline(text: Column) -> Column:
    return F.when(
        (text == "") | text.endswith("\n") | text.endswith("\r"), text
    ).otherwise(F.concat(text, F.lit("\n")))


def _assemble_chunks(blocks_df: DataFrame) -> DataFrame:
    """Reassemble blocks into chunks of complete records, dropping any before the header chunk (`is_first`)."""
    text = F.col("text")
    carryover_length = F.col("carried")
    annotated_df = blocks_df.join(
        materialize(_find_record_boundaries(blocks_df)), _BLOCK_KEYS
    )
    current_chunk_id = F.when(F.col("starts_record"), F.col("position"))
    fragments = F.array(
        F.struct(
            F.col("owner").alias("piece"),
            F.substr(text, F.lit(1), carryover_length).alias("part"),
        ),
        F.struct(
            current_chunk_id.alias("piece"),
            F.substr(text, carryover_length + 1).alias("part"),
        ),
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("position", "part")))
    return (
        annotated_df.select(*_BLOCK_KEYS, "first", F.inline(fragments))
        .where(F.col("piece") >= F.col("first"))
        .groupBy(
            "file_key", "piece", (F.col("piece") == F.col("first")).alias("is_first")
        )
        .agg(F.array_join(sorted_fragments["part"], "").alias("content"))
    )


def _find_record_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Find how many leading characters (`carried`) of each block belong to an earlier block (`owner`).

    `starts_record` flags blocks in which a record starts, and `first` is the position of the file's
    first non-blank block.
    """
    text_in_quotes = F.concat(F.lit('"'), "text")
    text_without_bom = F.when(
        F.col("position") == 0, F.regexp_replace("text", r"\A\x{FEFF}", "")
    ).otherwise(F.col("text"))
    flags_df = blocks_df.select(
        *_BLOCK_KEYS,
        F.length("text").alias("length"),
        (~F.col("text").rlike(r"\A\x{FEFF}?+[ \r\n]*+\z")).alias("has_text"),
        has_unclosed_quote(text_without_bom).alias("opens"),
        has_unclosed_quote(text_in_quotes).alias("stays_open"),
        (F.length(extract_header_line(text_in_quotes)) - 1).alias("record_end"),
    )
    # These windows shuffle only a few flags per block, not the file's text.
    file_window = Window.partitionBy("file_key")
    preceding_window = file_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def get_previous_non_null(value: Column) -> Column:
        return F.last(value, ignorenulls=True).over(preceding_window)

    # A block either preserves the incoming quote state, toggles it, or resets it to a fixed value.
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flags_df = flags_df.withColumn(
        "flips", F.count_if(opens & ~stays_open).over(preceding_window)
    )
    last_reset_offset = get_previous_non_null(
        F.when(opens == stays_open, opens.cast("long") + F.col("flips"))
    )
    flags_df = flags_df.withColumn(
        "inside", (F.zeroifnull(last_reset_offset) + F.col("flips")) % 2 == 1
    )

    starts_in_quotes = F.col("inside")
    ends_record = F.col("record_end") >= 0
    starts_record = ~starts_in_quotes | ends_record
    # An unclosed quote would pull the rest of the file into one chunk. Skip the carryover so its own chunk fails instead.
    is_unclosed = F.max_by(
        F.when(starts_in_quotes, stays_open).otherwise(opens), "position"
    ).over(file_window)
    return flags_df.select(
        *_BLOCK_KEYS,
        F.when(~starts_in_quotes, 0)
        .when(ends_record, F.col("record_end"))
        .otherwise(F.col("length"))
        .alias("carried"),
        F.when(
            starts_in_quotes & ~is_unclosed,
            get_previous_non_null(F.when(starts_record, F.col("position"))),
        ).alias("owner"),
        starts_record.alias("starts_record"),
        F.zeroifnull(
            F.min(F.when(F.col("has_text"), F.col("position"))).over(file_window)
        ).alias("first"),
    )
