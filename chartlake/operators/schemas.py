"""Schema inference and enforcement for string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from chartlake.functions.cells import (
    Cell,
    column,
    is_missing,
    present,
    to_boolean,
    to_date,
    to_integer,
    to_number,
    to_time,
)
from chartlake.operators.columns import find_column

# One bit flag per type that a value can be parsed as, narrowest type first.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}

_PARSERS = {
    "string": present,
    "bigint": to_integer,
    "double": to_number,
    "boolean": to_boolean,
    "date": to_date,
    "timestamp_ntz": to_time,
}


def compatible_type_mask(cell: Cell) -> Column:
    """Aggregate a column to a bitmask of the types all its non-null values parse as; null if it has no such values."""
    integer_bit = F.when(to_integer(cell).isNotNull(), _TYPE_BITS["bigint"]).otherwise(
        0
    )
    return F.bit_and(
        F.when(to_number(cell).isNotNull(), integer_bit + _TYPE_BITS["double"])
        .when(to_boolean(cell).isNotNull(), _TYPE_BITS["boolean"])
        .when(column(cell).isNotNull(), 0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a `compatible_type_mask`; null for an empty or all-null column."""
    candidates = (
        F.when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    )
    return F.coalesce(*candidates, F.when(type_mask.isNotNull(), "string"))


def infer_schema(df: DataFrame) -> StructType:
    """Infer the narrowest type of each string column from all its non-null values, in a single pass."""
    type_names = df.agg(
        *(narrowest_type(compatible_type_mask(name)) for name in df.columns)
    ).first()
    schema = StructType()
    for name, type_name in zip(df.columns, type_names):
        schema.add(name, DataType.fromDDL(type_name or "string"))
    return schema


def parse_as(cell: Cell, data_type: DataType) -> Column:
    """Parse a string value as `data_type`; null if it is missing or cannot be parsed."""
    parser = _PARSERS.get(data_type.simpleString())
    return parser(cell) if parser else present(cell).try_cast(data_type)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns in order, matching names case-insensitively. Absent columns are null."""
    return df.select(
        *(
            parse_as(_column_or_null(df, field.name), field.dataType).alias(field.name)
            for field in schema
        )
    )


def enforce_schema(
    df: DataFrame, schema: StructType, keep: tuple[Column, ...] = ()
) -> DataFrame:
    """Cast like `cast_to_schema` and add `bad_cells`, the number of non-missing values that failed to parse.

    Invalid values never fail the job or drop a row. The `keep` columns are passed through first.
    """
    raw_cols = {field.name: _column_or_null(df, field.name) for field in schema}
    typed_cols = {
        field.name: parse_as(raw_cols[field.name], field.dataType) for field in schema
    }
    parse_failures = (
        (~is_missing(raw_cols[field.name]) & typed_cols[field.name].isNull()).cast(
            "int"
        )
        for field in schema
        if field.dataType.simpleString() != "string"
    )
    return df.select(
        *keep,
        *(value.alias(name) for name, value in typed_cols.items()),
        sum(parse_failures, F.lit(0)).alias("bad_cells")
    )


def _column_or_null(df: DataFrame, name: str) -> Cell:
    return find_column(df, name) or F.lit(None).cast("string")
