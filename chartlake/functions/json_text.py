"""Strict parsing of JSON payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from chartlake.functions.cells import Cell, column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*+\{"
_NON_STRING_PATTERN = r"\A(?:[\[{]|(?:-?\d[-+.\deE]*+|true|false)\z)"
_END_MARKER = "_end"


def is_single_json_object(text: Cell) -> Column:
    """Return whether the text is exactly one valid JSON object.

    `from_json` ignores anything after the first value and tolerates errors inside the fields it
    extracts. The text is therefore wrapped in an array and followed by an end marker, which the parser
    must skip over the text to reach. The marker is the text's own digest, so the text cannot contain it.
    """
    text = column(text)
    digest = F.md5(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f',{{"{_END_MARKER}":"'), digest, F.lit('"}]')
    )
    items = F.from_json(
        wrapped_json, f"array<struct<{_END_MARKER}: string>>", _STRICT_JSON_OPTIONS
    )
    return F.coalesce(
        text.rlike(_OBJECT_START_PATTERN) & (F.get(items, 1)[_END_MARKER] == digest),
        F.lit(False),
    )


def parse_json_object(text: Cell, schema: StructType) -> Column:
    """Parse the text with the given schema, or return null unless it is exactly one valid JSON object."""
    return F.when(is_single_json_object(text), F.from_json(column(text), schema))


def get_string_field(text: Cell, field_name: str, parsed_value: Column) -> Column:
    """Return a field that `parse_json_object` read as a string, or null if it has another JSON type in `text`.

    The JSON is only re-parsed when the value looks like a number, boolean, array or object.
    """
    variant_value = F.from_json(
        column(text), StructType().add(field_name, VariantType())
    )[field_name]
    return F.when(
        ~parsed_value.rlike(_NON_STRING_PATTERN)
        | (F.schema_of_variant(variant_value) == "STRING"),
        parsed_value,
    )
