"""Repair quarantined rows so they can be promoted to Silver. Missing values must already be null.

In a table with a `value` column, failed measurements become `0` and other nulls are preserved. In
any other table, every null becomes `Unknown`, including null keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.entities import (
    ABSENT_COLUMNS,
    EXTRA_FIELDS,
    SOURCE_FILE,
    get_data_columns,
)
from chartlake.functions.cells import SENTINELS, Cell, column, is_sentinel
from chartlake.operators.columns import find_column, with_computed_once
from chartlake.operators.layout import CELLS_TYPE
from chartlake.operators.routing import has_null

VALUE = "value"
ZERO = "0"
UNKNOWN = "Unknown"

ZERO_VALUE = "zero_value"
FILL_UNKNOWN = "fill_unknown"

_DIGEST_BYTES = 16
_ROWS_PER_RECEIPT = 4096


def is_failed_measurement(
    value: Cell = VALUE, sentinels: Sequence[str] = SENTINELS
) -> Column:
    """Return whether a measurement is null or a sentinel value."""
    return column(value).isNull() | is_sentinel(value, sentinels)


def repair_cell(
    cell: Cell, is_value_col: Column | bool, has_value_col: Column | bool
) -> Column:
    """Repair one cell, given whether it is in the `value` column and whether its table has that column."""
    zero_filled = F.when(F.lit(is_value_col) & is_failed_measurement(cell), ZERO)
    return zero_filled.when(
        ~F.lit(has_value_col) & column(cell).isNull(), UNKNOWN
    ).otherwise(column(cell))


def repair_value(
    df: DataFrame, value_col: str = VALUE, where: Column | bool = True
) -> DataFrame:
    """Replace failed measurements with `0` in rows matching `where`. Other values and columns are unchanged."""
    return df.withColumn(
        value_col,
        F.when(F.lit(where), repair_cell(value_col, True, True)).otherwise(
            column(value_col)
        ),
    )


def fill_unknown(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls with `Unknown` in the given string columns (default: all string columns)."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: repair_cell(name, False, False) for name in columns})


def repair_by_schema(
    df: DataFrame, columns: Sequence[str] | None = None, where: Column | bool = True
) -> DataFrame:
    """Apply `repair_value` if there is a `value` column (case-insensitive), otherwise `fill_unknown`; never both."""
    value_col = find_column(df, VALUE)
    return (
        repair_value(df, value_col, where) if value_col else fill_unknown(df, columns)
    )


def transform_to_silver(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Silver rows that routing and recovery would produce, as a projection with no I/O.

    Only quarantined rows are repaired, so a sentinel in an otherwise complete row is preserved.
    """
    return repair_by_schema(df, columns, where=has_null(df, columns))


def row_digest(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the given columns that distinguishes nulls from values."""
    return F.substring(
        F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)), 1, _DIGEST_BYTES
    )


class HeaderRepair:
    """Repair an entity's routed rows according to each source file's header. Columns absent from it stay null.

    `batch` is the name of the column that identifies each row's batch.
    """

    def __init__(self, quarantined_df: DataFrame, entity: str, batch: str):
        self._batch = batch
        self._rows = with_computed_once(
            quarantined_df, _sent=F.from_json(EXTRA_FIELDS, CELLS_TYPE)
        )
        self._owns = {
            name: F.zeroifnull(F.find_in_set(F.lit(name), ABSENT_COLUMNS)) == 0
            for name in get_data_columns(entity)
        }
        self._has_value = self._owns.get(
            VALUE, F.coalesce(F.map_contains_key("_sent", VALUE), F.lit(False))
        )
        self._declared = {
            name: F.when(in_header, repair_cell(name, name == VALUE, self._has_value))
            for name, in_header in self._owns.items()
        }
        self._others = F.transform_values(
            "_sent",
            lambda name, cell: repair_cell(cell, name == VALUE, self._has_value),
        )

    def rows(self) -> DataFrame:
        """Return the repaired rows with their batch column, without lineage columns."""
        return self._rows.select(*self._cells(), self._batch)

    def receipts(self) -> DataFrame:
        """Return repair audit records per source file, split across several rows to bound row size.

        Each record has the repair type, row count, number of cells changed, nulls remaining in the
        file's own columns, and the `row_digest` of every repaired row for later lookup.
        """

        def build_values_array(extra_fields_col: str) -> Column:
            return F.concat(
                F.array(*self._declared),
                F.coalesce(F.map_values(extra_fields_col), F.array()),
            )

        repair_type = (
            F.when(self._has_value, ZERO_VALUE).otherwise(FILL_UNKNOWN).alias("repair")
        )
        original_values = build_values_array("_sent").alias("sent")
        comparison_df = self._rows.select(
            *self._cells(),
            original_values,
            repair_type,
            self._batch,
            SOURCE_FILE,
            ABSENT_COLUMNS
        )
        repaired_values = build_values_array(EXTRA_FIELDS)
        num_absent = F.zeroifnull(F.array_size(F.split(ABSENT_COLUMNS, ",")))
        row_stats_df = comparison_df.select(
            self._batch,
            F.col(SOURCE_FILE).alias("file_key"),
            "repair",
            F.floor(F.monotonically_increasing_id() / _ROWS_PER_RECEIPT).alias("run"),
            F.array_size(
                F.array_remove(
                    F.zip_with("sent", repaired_values, Column.eqNullSafe), True
                )
            ).alias("changed"),
            (
                F.array_size("sent")
                - F.array_size(F.array_compact(repaired_values))
                - num_absent
            ).alias("left"),
            row_digest(*self._declared, EXTRA_FIELDS).alias("digest"),
        )
        audit_df = row_stats_df.groupBy(self._batch, "file_key", "repair", "run").agg(
            F.count("*").alias("recovered_rows"),
            F.sum("changed").alias("cells_changed"),
            F.sum("left").alias("nulls_left"),
            F.collect_list("digest").alias("digests"),
        )
        return audit_df.drop("run")

    def _cells(self) -> list[Column]:
        return [
            *(cell.alias(name) for name, cell in self._declared.items()),
            self._others.alias(EXTRA_FIELDS),
        ]
