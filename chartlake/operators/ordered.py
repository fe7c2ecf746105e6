"""Skew-resistant window aggregates over ordered groups of any size.

A standard window sends a whole group to one task. Here rows are range-partitioned by group keys
and sort order into evenly sized partitions, called slices. Windows run within each slice, and for
groups that span several slices the results are merged with a small table of per-slice aggregates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartlake.functions.cells import Cell, column
from chartlake.sources.scratch import materialize

_SLICE_COLUMN = "_slice"

AggregateFn = Callable[[Column], Column]

# Merge function for two partial results of each supported aggregate; either may be null.
_MERGE_FUNCTIONS: dict[AggregateFn, Callable[[Column, Column], Column]] = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.max: F.greatest,
    F.min: F.least,
}


@dataclass(frozen=True)
class WindowAggregate:
    """`F.sum`, `F.max` or `F.min` of a value over a window frame within the current row's group."""

    combine: AggregateFn
    value: Column
    direction: Callable[[str], Column] | None

    def over(
        self, value: Column, window: WindowSpec, order_cols: Sequence[str]
    ) -> Column:
        if self.direction is not None:
            window = window.orderBy(*map(self.direction, order_cols)).rowsBetween(
                Window.unboundedPreceding, -1
            )
        return self.combine(value).over(window)

    def merge(self, across_slices: Column, within_slice: Column) -> Column:
        merge_fn = (
            F.coalesce if self.direction is None else _MERGE_FUNCTIONS[self.combine]
        )
        return merge_fn(across_slices, within_slice)


def before(combine: AggregateFn, value: Cell) -> WindowAggregate:
    """Define an aggregate over the preceding rows in the group; null for the first row."""
    return WindowAggregate(combine, column(value), F.asc)


def after(combine: AggregateFn, value: Cell) -> WindowAggregate:
    """Define an aggregate over the following rows in the group; null for the last row."""
    return WindowAggregate(combine, column(value), F.desc)


def overall(combine: AggregateFn, value: Cell) -> WindowAggregate:
    """Define an aggregate over all rows in the group."""
    return WindowAggregate(combine, column(value), None)


@dataclass(frozen=True)
class OrderedGroups:
    """A range-partitioned DataFrame that can be reused across `annotate` calls."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_one_slice: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition `df`, which must be unique on `keys` and `order_cols`; aggregate ties first.

        The result is materialized because range boundaries are sampled and could change if recomputed.
        """
        sliced_df = materialize(
            df.repartitionByRange(*keys, *order_cols).withColumn(
                _SLICE_COLUMN, F.spark_partition_id()
            )
        )
        return cls(
            sliced_df, keys, order_cols, is_one_slice=len(sliced_df.inputFiles()) <= 1
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def annotate(self, **aggregates: WindowAggregate) -> "OrderedGroups":
        """Add one column per named window aggregate."""
        slice_window = Window.partitionBy(_SLICE_COLUMN, *self.keys)
        local_df = self.sliced.withColumns(
            {
                name: agg.over(agg.value, slice_window, self.order)
                for name, agg in aggregates.items()
            }
        )
        if self.is_one_slice:
            return replace(self, sliced=local_df)
        # Safe to broadcast: only a slice's first and last group can span slices, so there are at most two rows per slice.
        cross_slice_df = F.broadcast(self._across_slices(aggregates))
        joined_df = local_df.join(
            cross_slice_df,
            F.struct(_SLICE_COLUMN, *self.keys) == F.col("_carried_to"),
            "left",
        )
        merged_cols = {
            name: agg.merge(F.col("_carried")[name], F.col(name))
            for name, agg in aggregates.items()
        }
        return replace(
            self,
            sliced=joined_df.withColumns(merged_cols).drop("_carried_to", "_carried"),
        )

    def _across_slices(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        group_window = Window.partitionBy(*self.keys)
        per_slice_df = self.sliced.groupBy(_SLICE_COLUMN, *self.keys).agg(
            *(agg.combine(agg.value).alias(name) for name, agg in aggregates.items())
        )
        cross_slice_cols = (
            agg.over(F.col(name), group_window, [_SLICE_COLUMN]).alias(name)
            for name, agg in aggregates.items()
        )
        return (
            per_slice_df.select(
                F.struct(_SLICE_COLUMN, *self.keys).alias("_carried_to"),
                F.struct(*cross_slice_cols).alias("_carried"),
                F.count("*").over(group_window).alias("_slices"),
            )
            .where(F.col("_slices") > 1)
            .drop("_slices")
        )
