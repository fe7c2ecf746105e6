"""Parse home-monitor JSON payloads into typed observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chartlake.functions.cells import to_number
from chartlake.functions.json_text import parse_json_object, get_string_field
from chartlake.operators.columns import with_computed_once

LANDED = "landed"
REJECTED = "rejected"

# Every field is read as a string, since `value` may arrive as a JSON number or string.
PAYLOAD_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in ("id", "observed_at", "patient", "code", "value", "units")
    ]
)


def parse_payloads(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse `payload`, returning `passthrough_cols`, `status`, the schema's fields and the `raw` text if rejected."""
    parsed_df = with_computed_once(
        raw_df, _object=parse_json_object("payload", PAYLOAD_SCHEMA)
    )
    body = F.col("_object")

    def extract_field(name: str) -> Column:
        return (
            to_number(body[name])
            if name == "value"
            else get_string_field("payload", name, body[name])
        )

    return parsed_df.select(
        *passthrough_cols,
        F.when(body.isNull(), REJECTED).otherwise(LANDED).alias("status"),
        *(extract_field(name).alias(name) for name in PAYLOAD_SCHEMA.names),
        F.when(body.isNull(), F.col("payload")).alias("raw"),
    )
