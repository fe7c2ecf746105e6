"""Seeded fault injection, for testing at full scale that routing and validation catch bad data.

Every random draw is a hash of the seed and the original row or batch content, so the result is
deterministic for a given seed regardless of input ordering or partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS
from chartlake.functions.cells import column
from chartlake.functions.draws import deterministic_uniform, fingerprint
from chartlake.operators.columns import find_column, with_computed_once
from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import materialize

_ROW_COLUMN = "_row"
_BATCH_COLUMN = "_batch"


def _bernoulli_trial(hash_col: str, salt: str, probability: float) -> Column:
    return deterministic_uniform(F.col(hash_col), F.lit(salt)) < probability


def _overwrite_cells(
    df: DataFrame,
    fault_name: str,
    conditions: dict[str, Column],
    replacement: str | None,
) -> DataFrame:
    """Set each column to `replacement` where its condition holds, and append the fault to those rows' `faults`."""
    updated_cols = {
        name: F.when(condition, replacement).otherwise(column(name).cast("string"))
        for name, condition in conditions.items()
    }
    updated_faults = F.when(
        reduce(or_, conditions.values()), F.concat("faults", F.array(F.lit(fault_name)))
    ).otherwise(F.col("faults"))
    return df.withColumns({**updated_cols, "faults": updated_faults})


@dataclass(frozen=True)
class NullBursts:
    """Select each column of a batch with probability `column_chance` and set a `fraction` of its values to null."""

    column_chance: float = 0.05
    fraction: float = 0.05

    def apply(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        conditions = {
            name: _bernoulli_trial(_BATCH_COLUMN, f"null {name}", self.column_chance)
            & _bernoulli_trial(_ROW_COLUMN, f"null {name}", self.fraction)
            for name in columns
        }
        return _overwrite_cells(df, "null", conditions, None)


@dataclass(frozen=True)
class BadCells:
    """Set the `target` column to `text` in a `fraction` of the rows. No-op if the column does not exist."""

    name: str
    target: str
    text: str | None
    fraction: float

    def apply(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        target_col = find_column(df, self.target)
        if target_col is None:
            return df
        return _overwrite_cells(
            df,
            self.name,
            {target_col: _bernoulli_trial(_ROW_COLUMN, self.name, self.fraction)},
            self.text,
        )


@dataclass(frozen=True)
class TypeDrift:
    """With probability `batch_chance`, write `text` to a numeric column in one row of a batch."""

    target: str = "value"
    text: str = "MISSING_DATA"
    batch_chance: float = 0.03

    def apply(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        target_col = find_column(df, self.target)
        if target_col is None:
            return df
        sampled_batches_df = df.where(
            _bernoulli_trial(_BATCH_COLUMN, "type_drift", self.batch_chance)
        )
        target_rows_df = materialize(
            sampled_batches_df.groupBy(_BATCH_COLUMN).agg(
                F.min(_ROW_COLUMN).alias(_ROW_COLUMN), F.lit(True).alias("_victim")
            )
        )
        flagged_df = lookup_join(df, target_rows_df, [_BATCH_COLUMN, _ROW_COLUMN])
        return _overwrite_cells(
            flagged_df, "type_drift", {target_col: F.col("_victim")}, self.text
        ).drop("_victim")


Fault = NullBursts | BadCells | TypeDrift

# Faults observed in real feeds, at their typical rates.
SENTINEL = BadCells("sentinel", "value", "-999", 0.02)
MISSING_KEY = BadCells("missing_key", "patient", None, 0.01)
FUTURE_DATE = BadCells("future_date", "birthdate", "2099-12-31", 0.01)
STANDARD_FAULTS: dict[str, tuple[Fault, ...]] = {
    PATIENTS: (NullBursts(), MISSING_KEY, FUTURE_DATE),
    OBSERVATIONS: (NullBursts(), SENTINEL, TypeDrift()),
    ENCOUNTERS: (NullBursts(),),
}


def inject_faults(
    df: DataFrame,
    columns: Sequence[str],
    batch_col: str,
    faults: Sequence[Fault],
    seed: int,
) -> DataFrame:
    """Apply faults in order to the data `columns`, recording those applied to each row in a `faults` column.

    Rows with the same value in `batch_col` form a batch.
    """
    result_df = df.withColumns(
        {
            _BATCH_COLUMN: fingerprint([batch_col], seed),
            "faults": F.array().cast("array<string>"),
        }
    )
    result_df = with_computed_once(
        result_df, **{_ROW_COLUMN: fingerprint(df.columns, seed)}
    )
    for fault in faults:
        result_df = fault.apply(result_df, columns)
    return result_df.select(*map(column, df.columns), "faults")
