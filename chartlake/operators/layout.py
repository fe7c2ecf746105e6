"""The fixed storage schema for routed rows, independent of the source file's or table's columns.

An entity's declared columns are top-level columns. All other values are stored in `_other_cells`,
keyed by lowercase column name, and `_absent` lists the declared columns missing from the source file.
As a result, a row is stored identically in any batch, schema drift never widens a dataset, and
readers do not need to open files to infer the schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.entities import (
    ABSENT_COLUMNS,
    DATA_COLUMNS,
    EXTRA_FIELDS,
    SOURCE_FILE,
    get_data_columns,
)
from chartlake.functions.cells import column
from chartlake.operators.files import parse_file_records, has_missing_cell

CELLS_TYPE = "map<string, string>"


def conform_table(df: DataFrame, entity: str, *extra_cols: Column) -> DataFrame:
    """Conform a table with lowercase column names to the storage schema, plus `extra_cols`. Any `_source_file` is kept as lineage."""
    declared_cols = get_data_columns(entity)
    undeclared_cols = [
        name for name in df.columns if name not in (*declared_cols, SOURCE_FILE)
    ]
    undeclared_map = F.map_from_arrays(
        F.lit(undeclared_cols),
        F.array(*(column(name).cast("string") for name in undeclared_cols)),
    )

    def string_or_null(name: str) -> Column:
        return (
            (column(name) if name in df.columns else F.lit(None))
            .cast("string")
            .alias(name)
        )

    return df.select(
        *map(string_or_null, declared_cols),
        (
            F.to_json(undeclared_map) if undeclared_cols else F.lit(None).cast("string")
        ).alias(EXTRA_FIELDS),
        F.lit(
            ",".join(name for name in declared_cols if name not in df.columns) or None
        )
        .cast("string")
        .alias(ABSENT_COLUMNS),
        string_or_null(SOURCE_FILE),
        *extra_cols,
    )


def parse_classified_records(files_df: DataFrame) -> DataFrame:
    """Like `parse_file_records`, but split each record's cells into `declared` and `_other_cells`, and add `is_bad`.

    Column names are resolved once per file. `is_bad` is null in the placeholder row for a file without records.
    """
    header_names = F.col("names")
    entity_cases = (
        F.when(F.col("entity") == entity, F.lit(list(columns)))
        for entity, columns in DATA_COLUMNS.items()
    )
    declared_names = F.coalesce(*entity_cases, F.array().cast("array<string>"))
    undeclared_indices = F.transform(
        header_names,
        lambda name, index: F.when(~F.array_contains(declared_names, name), index),
    )
    records_df = parse_file_records(
        files_df,
        declared_at=F.transform(
            declared_names,
            lambda name: F.array_position(header_names, name).cast("int") - 1,
        ),
        other_at=F.array_compact(undeclared_indices),
        other_names=F.array_except(header_names, declared_names),
        absent=F.nullif(
            F.array_join(F.array_except(declared_names, header_names), ","), F.lit("")
        ),
    )

    def get_cells_at(indices_col: str) -> Column:
        return F.transform(indices_col, lambda index: F.get("cells", index))

    has_undeclared = F.col("cells").isNotNull() & (F.size("other_at") > 0)
    return records_df.select(
        "file_key",
        "entity",
        "problem",
        has_missing_cell().alias("is_bad"),
        get_cells_at("declared_at").alias("declared"),
        F.when(
            has_undeclared,
            F.to_json(F.map_from_arrays("other_names", get_cells_at("other_at"))),
        ).alias(EXTRA_FIELDS),
        F.col("absent").alias(ABSENT_COLUMNS),
    )


def conform_records(
    records_df: DataFrame, entity: str, *extra_cols: Column | str
) -> DataFrame:
    """Conform one entity's records from `parse_classified_records` to the storage schema, plus `extra_cols`."""
    declared_cols = (
        F.col("declared")[index].alias(name)
        for index, name in enumerate(get_data_columns(entity))
    )
    entity_df = records_df.where(
        (F.col("entity") == entity) & F.col("is_bad").isNotNull()
    )
    return entity_df.select(
        *declared_cols,
        EXTRA_FIELDS,
        ABSENT_COLUMNS,
        F.col("file_key").alias(SOURCE_FILE),
        *extra_cols,
    )


def with_cell_map(df: DataFrame) -> DataFrame:
    """Parse `_other_cells` into a map. It is stored as a JSON string in CSV."""
    return df.withColumn(EXTRA_FIELDS, F.from_json(EXTRA_FIELDS, CELLS_TYPE))


def extract_other_cells(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Promote the named `_other_cells` entries to columns, ignoring case. Values are null if the source file lacks the column."""
    return df.withColumns(
        {name.lower(): F.col(EXTRA_FIELDS)[name.lower()] for name in col_names}
    )


def all_cells(entity: str) -> Column:
    """Return a map of column name to value for both declared and undeclared columns."""
    declared_cols = get_data_columns(entity)
    declared_map = F.map_from_arrays(
        F.lit(list(declared_cols)), F.array(*declared_cols)
    )
    return F.map_concat(
        declared_map, F.coalesce(EXTRA_FIELDS, F.create_map().cast(CELLS_TYPE))
    )
