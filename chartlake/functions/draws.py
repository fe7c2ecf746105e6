"""Deterministic pseudo-random values derived only from a seed and the row's content.

`rand()` and `sample()` depend on how the input is partitioned, so a task retry could change their results.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.cells import Cell, column

_FRACTION_BITS = 52


def fingerprint(cols: Iterable[Cell], seed: int) -> Column:
    """Compute a 64-bit hash of the columns. Spark's hash functions skip nulls, so null flags are hashed too."""
    columns = [column(col) for col in cols]
    return F.xxhash64(F.lit(seed), *columns, *(col.isNull() for col in columns))


def deterministic_uniform(*inputs: Column) -> Column:
    """Hash the inputs to a uniform value in the open interval (0, 1). Different inputs give independent values."""
    bits = F.shiftrightunsigned(F.xxhash64(*inputs), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(2**_FRACTION_BITS)
