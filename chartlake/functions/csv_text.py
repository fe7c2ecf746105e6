"""Parse the full contents of a CSV file into header, records and fields.

Spark's CSV reader applies one header to every file in a scan and tolerates malformed quoting. Clinic
files each have their own header and must be rejected when malformed, so they are parsed with
regular expressions. The quantifiers never backtrack, so matching takes linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.cells import Cell, column

_FIELD = r'(?>"(?:[^"]++|"")*+"|(?!")[^,\r\n]*)'
_UNQUOTED_LINE = r'(?>[^"\r\n]*)(?!")'
_LINE_END = r"(?:[\r\n]|\z)"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_BLANK_LINES = r"(?: *+[\r\n])*+(?! *+\z)"
_NEXT_LINE = rf"\G{_BYTE_ORDER_MARK}{_BLANK_LINES}({_UNQUOTED_LINE}|{_FIELD}(?:,{_FIELD})*+){_LINE_END}"
_NEXT_FIELD = rf"\G({_FIELD}),"


def extract_header_line(content: Cell) -> Column:
    """Return the first non-blank line, or an empty string if there is none or its quoting is malformed."""
    return F.regexp_extract(column(content), _NEXT_LINE, 1)


def extract_record_lines(content: Cell) -> Column:
    """Return the non-blank lines after the header. Line breaks inside quoted fields do not split a record."""
    lines = F.regexp_extract_all(column(content), F.lit(_NEXT_LINE), 1)
    return F.filter(lines, lambda _, index: index > 0)


def split_fields(line: Cell) -> Column:
    """Split a well-formed line into fields and unquote them."""
    line = column(line)
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD), 1)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def is_well_formed_csv(content: Cell, max_fields: Column) -> Column:
    """Return whether every quoted field is properly closed and no line has more than `max_fields` fields."""
    pattern = F.concat(
        F.lit(rf"\A{_BYTE_ORDER_MARK}(?:{_FIELD}(?:,{_FIELD}){{0,"),
        (max_fields - 1).cast("string"),
        F.lit(rf"}}+{_LINE_END})*+\z"),
    )
    return F.rlike(column(content), pattern)


def has_unclosed_quote(text: Cell) -> Column:
    """Return whether the text ends inside a quoted field. It must start at a record boundary."""
    return column(text).rlike(rf'\A(?:{_FIELD}[,\r\n])*+"(?:[^"]++|"")*+\z')


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
