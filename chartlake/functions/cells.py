"""Missing-value checks and type parsing (numbers, readings, dates, timestamps) for raw string columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that CSV exporters write for null. Matching is case-sensitive and does not trim whitespace.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Sentinel values that devices send when a measurement fails.
SENTINELS = ("-999", "-999.0")

_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
_ISO_DATE_FRAGMENT = r"(?:19|20)\d\d-\d\d-\d\d"
_DATE_PATTERN = rf"\A{_ISO_DATE_FRAGMENT}\z"
_TIMESTAMP_PATTERN = rf"\A{_ISO_DATE_FRAGMENT}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
_MAX_NULL_MARKER_LENGTH = max(map(len, NULL_MARKERS))

Cell = Column | str


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, since CSV headers may contain dots and backticks."""
    return "`{}`".format(name.replace("`", "``"))


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def column(cell: Cell) -> Column:
    """Resolve a string to the column with exactly that name, or return a Column unchanged."""
    return F.col(quoted(cell)) if isinstance(cell, str) else cell


def _is_missing_sql(name: str) -> str:
    """Build the missing-value predicate as a SQL string.

    Every job checks many columns, and a SQL string takes one JVM call instead of one per null marker.
    """
    identifier = quoted(name)
    return f"({identifier} IS NULL OR octet_length({identifier}) <= {_MAX_NULL_MARKER_LENGTH} AND {identifier} IN ({_NULL_MARKERS_SQL}))"


def is_missing(cell: Cell) -> Column:
    """Return whether the value is null or a null marker."""
    return (
        F.expr(_is_missing_sql(cell))
        if isinstance(cell, str)
        else cell.isNull() | cell.isin(*NULL_MARKERS)
    )


def present(cell: Cell) -> Column:
    """Replace null markers with null, leaving other values unchanged."""
    if isinstance(cell, str):
        return F.expr(f"if({_is_missing_sql(cell)}, NULL, {quoted(cell)})")
    return F.when(~is_missing(cell), cell)


def any_missing(column_names: Iterable[str]) -> Column:
    """Return whether any of the given string columns has a missing value."""
    return F.expr(" OR ".join(map(_is_missing_sql, column_names)) or "false")


def is_sentinel(cell: Cell, sentinels: Iterable[str] = SENTINELS) -> Column:
    """Return whether the value is a failed-measurement sentinel. Null gives false."""
    return F.coalesce(column(cell).isin(*sentinels), F.lit(False))


def to_number(cell: Cell) -> Column:
    """Parse a finite decimal number as a double, or return null. A plain cast would also accept `1d` and `Infinity`."""
    text = column(cell)
    number = text.try_cast("double")
    # Nest the conditions so only numeric strings are cast: a failed cast throws internally, which is slow.
    return F.when(
        text.rlike(_NUMBER_PATTERN), F.when(F.abs(number) < float("inf"), number)
    )


def to_reading(cell: Cell) -> Column:
    """Parse a numeric reading, returning null for sentinels and invalid values."""
    return F.when(~column(cell).isin(*SENTINELS), to_number(cell))


def to_integer(cell: Cell) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent, or return null."""
    text = column(cell)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_boolean(cell: Cell) -> Column:
    """Parse `true` or `false` case-insensitively, or return null."""
    text = column(cell)
    return F.when(
        (F.octet_length(text) <= len("false")) & text.rlike(_BOOLEAN_PATTERN),
        text.try_cast("boolean"),
    )


def to_date(cell: Cell) -> Column:
    """Parse a valid `yyyy-MM-dd` date in the years 1900 to 2099, or return null."""
    text = column(cell)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def to_time(cell: Cell) -> Column:
    """Parse a valid `yyyy-MM-ddTHH:mm:ssZ` value in the years 1900 to 2099 as a UTC `timestamp_ntz`, or return null."""
    text = column(cell)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )
