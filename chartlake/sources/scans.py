"""Readers for CSV and Parquet datasets that tolerate schema drift between loads."""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from chartlake.operators.columns import nullify_missing, union_by_name
from chartlake.operators.schemas import infer_schema, cast_to_schema
from chartlake.sources.folders import Folder

# Quotes are escaped by doubling and nothing is trimmed, so spaces, quotes and line breaks survive a round trip.
_CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}
CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV files are not splittable, so cap the rows a single task has to read from one file.
    "maxRecordsPerFile": "1000000",
}
CSV_READ_OPTIONS = {**_CSV_DIALECT, "lineSep": "\n", "multiLine": "true"}

# Approximate micro-batch size limit for a stream that is processing a backlog.
MAX_BYTES_PER_BATCH = 2**40

_NO_DATA_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def string_schema(column_names: Sequence[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in column_names])


def point_lookup_write_options(key: str) -> dict[str, object]:
    """Return Parquet write options that minimize the data read by point lookups on files sorted by `key`."""
    return {
        f"parquet.bloom.filter.enabled#{key}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.enable.dictionary#{key}": False,
        "parquet.page.row.count.limit": 256,
        "parquet.block.size": 16 * 2**20,
    }


def file_stream_reader(
    spark: SparkSession,
    schema: StructType | str,
    max_bytes_per_batch: int | None = MAX_BYTES_PER_BATCH,
) -> DataStreamReader:
    """Return a stream reader that processes each file once, regardless of its age.

    If `max_bytes_per_batch` is None, all pending files are read in one micro-batch.
    """
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader
        if max_bytes_per_batch is None
        else reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    )


def scan_csv(
    spark: SparkSession, *paths: str, lineage: str | None = None
) -> DataFrame | None:
    """Read CSV files or part-file folders into one DataFrame of strings. Return None if no path has a header.

    Spark would map every file to a single header by position. Instead, paths are grouped by header and the
    groups are unioned by name, case-insensitively. `lineage` names a column to hold each row's source file path.
    """
    paths_by_header = defaultdict(list)
    for path in paths:
        if header := _sniff_csv_header(Folder(spark, path)):
            paths_by_header[header].append(as_pattern(path))
    dfs = []
    for (column_names, line_sep), group_paths in paths_by_header.items():
        df = (
            spark.read.schema(string_schema(column_names))
            .options(**CSV_READ_OPTIONS | {"lineSep": line_sep})
            .csv(group_paths)
        )
        dfs.append(
            df.withColumn(lineage, F.col("_metadata.file_path")) if lineage else df
        )
    return union_by_name(dfs) if dfs else None


def scan_with_schema(
    spark: SparkSession, paths: Sequence[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read folders with a known schema in one scan. Planning opens no files; a mismatched CSV header raises."""
    options = (
        CSV_READ_OPTIONS | {"enforceSchema": "false"} if file_format == "csv" else {}
    )
    return spark.read.load(list(map(as_pattern, paths)), file_format, schema, **options)


def as_pattern(path: str) -> str:
    """Escape glob characters so that Spark's readers match the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def _sniff_csv_header(
    source: Folder, max_bytes: int = 4096
) -> tuple[tuple[str, ...], str] | None:
    """Detect a CSV source's column names and line separator, reading only as large a prefix as needed."""
    prefix = source.first_bytes(max_bytes)
    text = prefix.decode("utf-8-sig", errors="replace")
    buffer = io.StringIO(text, newline="")
    column_names = next(
        (fields for fields in csv.reader(buffer) if "".join(fields).strip(" ")), None
    )
    if len(prefix) == max_bytes and buffer.tell() == len(text):
        return _sniff_csv_header(source, max_bytes * 16)
    line_sep = next(
        (sep for sep in ("\r\n", "\r") if text[: buffer.tell()].endswith(sep)), "\n"
    )
    return (tuple(column_names), line_sep) if column_names else None


def scan_csv_inferred(
    spark: SparkSession, *paths: str, lineage: str | None = None
) -> DataFrame | None:
    """Like `scan_csv`, but convert missing values to null and cast each column to the narrowest type that fits."""
    string_df = scan_csv(spark, *paths, lineage=lineage)
    if string_df is None:
        return None
    string_df = nullify_missing(string_df)
    return cast_to_schema(string_df, infer_schema(string_df))


def scan_parquet(spark: SparkSession, *paths: str) -> DataFrame | None:
    """Read Parquet folders into one DataFrame with schema merging. Return None if there is no data.

    Only a missing or empty dataset counts as no data. An unreadable dataset raises.
    """
    if not paths:
        return None
    try:
        return spark.read.option("mergeSchema", "true").parquet(*map(as_pattern, paths))
    except AnalysisException as error:
        if len(paths) == 1 and error.getCondition() in _NO_DATA_ERRORS:
            return None
        raise
