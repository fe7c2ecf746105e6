"""Parse a DataFrame of whole CSV files into a DataFrame of records.

Each record stores its file's header and its cells as arrays, so a single Spark job can handle any
number of different headers and values are always mapped to columns by name rather than position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.cells import present
from chartlake.functions.csv_text import (
    extract_header_line,
    is_well_formed_csv,
    extract_record_lines,
    split_fields,
)
from chartlake.functions.names import entity_of
from chartlake.operators.columns import with_computed_once
from chartlake.operators.schemas import compatible_type_mask

# Error codes for malformed files.
NO_HEADER = "no_header"
BAD_HEADER = "bad_header"
BAD_RECORD = "bad_record"


def filter_files_by_entity(files_df: DataFrame, *entities: str) -> DataFrame:
    """Return the files whose base name maps to one of the entities, so that other files are never parsed."""
    return files_df.where(entity_of("file_key").isin(*entities))


def with_headers(files_df: DataFrame) -> DataFrame:
    """Add metadata derived from the name and header line to files (`file_key`, `content`).

    `entity` comes from the file name. `header` holds the original column names and `names` their
    lowercase forms. `problem` is the error code of a malformed file, and is null for a valid one.
    """
    files_df = with_computed_once(
        files_df.withColumn("entity", entity_of("file_key")),
        _line=extract_header_line("content"),
    )
    files_df = files_df.withColumn("header", split_fields("_line")).withColumn(
        "names", F.transform("header", F.lower)
    )
    column_count = F.size("header")
    error_code = (
        F.when(F.col("_line") == "", NO_HEADER)
        .when(
            F.array_contains("header", "")
            | (F.size(F.array_distinct("names")) < column_count),
            BAD_HEADER,
        )
        .when(~is_well_formed_csv("content", column_count), BAD_RECORD)
    )
    return with_computed_once(files_df, problem=error_code).drop("_line")


def parse_file_records(files_df: DataFrame, **per_file_cols: Column) -> DataFrame:
    """Return one row per record, with `cells` padded to the header length and missing values as null.

    A malformed or header-only file yields a single placeholder row whose `cells` is null.
    `per_file_cols` adds columns that are computed once per file from the output of `with_headers`.
    """
    lines = F.explode_outer(
        F.when(F.col("problem").isNull(), extract_record_lines("content"))
    )
    headers_df = with_headers(files_df).withColumns(per_file_cols)
    records_df = headers_df.select(
        "file_key",
        "entity",
        "header",
        "names",
        "problem",
        *per_file_cols,
        lines.alias("_line")
    )
    cells = F.zip_with(split_fields("_line"), "names", lambda field, _: present(field))
    return records_df.withColumn("cells", cells).drop("_line")


def is_record() -> Column:
    """Check whether a row is a record rather than the placeholder for a file without records."""
    return F.col("cells").isNotNull()


def has_missing_cell() -> Column:
    """Check whether a record has a null in any column of its own file's header."""
    return F.exists("cells", lambda cell: cell.isNull())


def flatten_records(
    records_df: DataFrame, col_names: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Flatten records into the named columns plus `extra_cols`. Columns missing from a file are null."""
    # array_position returns 0 for a column the file lacks, so prepend a null at index 0.
    padded_df = with_computed_once(
        records_df, _cells=F.array_prepend("cells", F.lit(None))
    ).where(F.col("_cells").isNotNull())
    cells = F.col("_cells")
    header_names = F.col("names")
    return padded_df.select(
        *(
            cells[F.array_position(header_names, name)].alias(name)
            for name in col_names
        ),
        *extra_cols
    )


def profile_file_columns(records_df: DataFrame) -> DataFrame:
    """Return `position`, `column_name`, `missing_cells` and compatible types (`fitting`) per valid file and column."""
    # arrays_zip pads with nulls, so a file without records still yields one row per column.
    named_cells = F.posexplode(
        F.arrays_zip("header", F.coalesce("cells", F.array()).alias("cell"))
    )
    cells_df = records_df.where(F.col("problem").isNull()).select(
        "file_key",
        "entity",
        is_record().alias("is_record"),
        named_cells.alias("index", "named"),
    )
    cell = F.col("named.cell")
    return cells_df.groupBy(
        "file_key",
        "entity",
        (F.col("index") + 1).alias("position"),
        F.col("named.header").alias("column_name"),
    ).agg(
        F.count_if(F.col("is_record") & cell.isNull()).alias("missing_cells"),
        compatible_type_mask(cell).alias("fitting"),
    )
