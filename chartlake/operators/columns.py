"""Column and schema helpers shared by most jobs."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from chartlake.entities import SOURCE_FILE
from chartlake.functions.cells import present


def nullify_missing(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace missing values with null in the given columns (all string columns by default)."""
    if columns is None:
        columns = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, StringType)
        ]
    return rows.withColumns({name: present(name) for name in columns})


def normalize_table(rows: DataFrame) -> DataFrame:
    """Normalize any table for storage: lowercase column names and nullify missing values, except in the lineage column."""
    rows = lowercase_column_names(rows)
    return nullify_missing(
        rows,
        [
            name
            for name, dtype in rows.dtypes
            if dtype == "string" and name != SOURCE_FILE
        ],
    )


def stored_source_file() -> Column:
    """Return the source file of a row read from CSV. It is never null, but the CSV reader parses an empty name as null."""
    return F.coalesce(SOURCE_FILE, F.lit(""))


def with_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter on it, which would repeat
    a parse two or three times. A generator acts as an optimization barrier, so the values go through one.
    """
    computed_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", F.inline(F.array(computed_struct)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by case-insensitive column name, keeping duplicates. Missing columns are filled with null."""
    result_df, *other_dfs = dfs
    for df in other_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=True)
    return result_df


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "entity"
) -> DataFrame:
    """Union the tables, adding each table's name as the first column."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def lowercase_column_names(rows: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return rows.toDF(*(name.lower() for name in rows.columns))


def find_column(rows: DataFrame, name: str) -> str | None:
    """Return the column name that matches `name` case-insensitively, or None if there is no match."""
    return next(
        (col_name for col_name in rows.columns if col_name.lower() == name.lower()),
        None,
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer can recognize as empty."""
    null_struct = F.lit(None).cast(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return spark.range(1).select(null_struct.alias("row")).select("row.*").limit(0)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Make the lowercase `name` of a temporary column unique across `dfs`, ignoring the case of their columns."""
    existing_names = {col_name.lower() for df in dfs for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name
