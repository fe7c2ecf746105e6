"""Calendar labels and durations for UTC `timestamp_ntz` columns.

Unlike `date_format` and `unix_timestamp`, these expressions do not depend on the session time zone.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.cells import Cell, column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Default cutoff dates for jobs that load historical data in several batches.
DEFAULT_CUTOFFS = (date(2024, 1, 1),)


def start_of_day(day: date) -> Column:
    """Return the start of the given day as a timestamp literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def landed_before(cutoff: date) -> Column:
    """Return whether the row's `landed_at` is before the cutoff date."""
    return F.col("landed_at") < start_of_day(cutoff)


def build_batch_filters(
    time: Cell, cutoffs: Sequence[date], prefix: str = "wave"
) -> dict[str, Column]:
    """Build filters, keyed by `<prefix>-<number>`, that split a non-null timestamp into ranges at the cutoff dates."""
    sorted_cutoffs = sorted(cutoffs)
    lower_bounds = [
        F.lit(True),
        *(column(time) >= start_of_day(cutoff) for cutoff in sorted_cutoffs),
    ]
    upper_bounds = [
        *(column(time) < start_of_day(cutoff) for cutoff in sorted_cutoffs),
        F.lit(True),
    ]
    return {
        f"{prefix}-{number}": lower & upper
        for number, (lower, upper) in enumerate(zip(lower_bounds, upper_bounds), 1)
    }


def seconds_between(start: Cell, end: Cell) -> Column:
    """Return `end` minus `start` in seconds, as an exact decimal."""
    return (column(end) - column(start)).cast("decimal(18, 6)")


def epoch_seconds(time: Cell) -> Column:
    """Return the seconds since the Unix epoch, as an exact decimal."""
    return seconds_between(start_of_day(date(1970, 1, 1)), time)


def month_label(time: Cell) -> Column:
    """Format a timestamp as `yyyy-MM`."""
    return F.substring(column(time).cast("date").cast("string"), 1, 7)


def quarter_label(time: Cell) -> Column:
    """Format a timestamp as `yyyy-Qn`."""
    date_col = column(time).cast("date")
    return F.concat(
        F.year(date_col).cast("string"), F.lit("-Q"), F.quarter(date_col).cast("string")
    )


def age_in_years(birthdate: Cell, as_of: date) -> Column:
    """Return the age in completed years as of the given date."""
    birthdate_col = column(birthdate)
    is_before_birthday = (
        F.month(birthdate_col) * 100 + F.dayofmonth(birthdate_col)
        > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birthdate_col) - is_before_birthday.cast("int")
