"""Rounding and health-risk tier classification for the means reported in Gold."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.cells import Cell, column

Band = tuple[str, float, float]

# Tier labels as shown on the dashboard, with their inclusive bounds. Labels sort in tier order.
RISK_BANDS: tuple[Band, ...] = (
    ("1. Critical High (>25)", 25.0, float("inf")),
    ("2. Elevated (20-24)", 20.0, 24.99),
    ("3. Normal (15-19)", 15.0, 19.99),
    ("4. Low (10-14)", 10.0, 14.99),
)
LOWEST_TIER = "5. Critical Low (<10)"
TIER_LABELS = (*(label for label, _, _ in RISK_BANDS), LOWEST_TIER)
NO_DATA = "No data"


def round_metric(value: Cell, places: int = 2) -> Column:
    """Round half away from zero, first rounding to 9 places to remove floating-point error from summation order."""
    return F.round(F.round(column(value), 9), places)


def risk_tier(
    value: Cell, bands: Sequence[Band] = RISK_BANDS, otherwise: str = LOWEST_TIER
) -> Column:
    """Return the label of the first band containing the value. Nulls and values outside all bands get `otherwise`."""
    value = column(value)
    matches = [F.when(value.between(low, high), label) for label, low, high in bands]
    return F.coalesce(*matches, F.lit(otherwise))


def tier_or_no_data(value: Cell) -> Column:
    """Return the risk tier, or `NO_DATA` for null so patients without readings are not reported as critically low."""
    return F.when(column(value).isNull(), NO_DATA).otherwise(risk_tier(value))
