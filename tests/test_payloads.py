"""Compare JSON payload parsing with Python's `json` module. All payloads and corruptions are synthetic."""

import json
import math
import random
import re

from chartlake.operators.payloads import LANDED, REJECTED, parse_payloads

STRING_FIELDS = ("id", "observed_at", "patient", "code", "units")
SAMPLES = [
    '{"id": "OB1", "patient": "p\\u00e9\\n", "code": "7", "value": -1.5e2, "units": null}',
    '{\n "value": "12",\n "more": {"id": [1, true, "x"]},\n "observed_at": "t"\n}',
    '{"note": "a\\"b", "value": {"a": [0.5]}, "code": false}',
]


def as_numeral(text):
    return (text,)


def refuse(text):
    raise ValueError(text)


def reference_parse_payload(payload):
    """Return a payload's expected status and fields. JSON numbers are tuple-wrapped to distinguish them from strings."""
    try:
        body = json.loads(
            payload, parse_constant=refuse, parse_int=as_numeral, parse_float=as_numeral
        )
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return REJECTED, *[None] * len(STRING_FIELDS), None
    value = body.get("value")
    value_str = (
        value[0]
        if isinstance(value, tuple)
        else value if isinstance(value, str) else ""
    )
    is_number = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value_str
    ) and math.isfinite(float(value_str))
    string_values = (
        field_value if isinstance(field_value := body.get(name), str) else None
        for name in STRING_FIELDS
    )
    return LANDED, *string_values, float(value_str) if is_number else None


def parse(spark, payloads):
    df = spark.createDataFrame(list(enumerate(payloads)), "n int, payload string")
    return list(
        map(
            tuple,
            parse_payloads(df, "n")
            .orderBy("n")
            .select("status", *STRING_FIELDS, "value")
            .collect(),
        )
    )


def test_fuzzed_payloads_match_reference_parser(spark):
    rng = random.Random(11)
    insertions = ["", *'{}[]",:\\ \n\t\x01-+.0e/xé', "NaN", "true", "/**/", "'"]

    def mutate(text, position, insertion, delete_count):
        return text[:position] + insertion + text[position + delete_count :]

    payloads = [
        mutate(sample, position, insertion, delete_count)
        for sample in SAMPLES
        for position in range(len(sample) + 1)
        for insertion in insertions
        for delete_count in (0, 1)
    ]
    payloads += [
        mutate(text, rng.randrange(len(text)), rng.choice(insertions), 1)
        for text in payloads
    ]
    payloads += [sample[:length] for sample in SAMPLES for length in range(len(sample))]
    assert [
        (text, actual)
        for text, actual in zip(payloads, parse(spark, payloads))
        if actual != reference_parse_payload(text)
    ] == []


def test_string_field_accepts_only_json_strings_including_those_resembling_other_types(
    spark,
):
    non_strings = [5, -1.5e30, True, [1], {"a": 1}]
    strings = [json.dumps(value) for value in non_strings]
    parsed = parse(
        spark, [json.dumps({"id": value}) for value in (*non_strings, *strings)]
    )
    assert [row[1] for row in parsed] == [*[None] * len(non_strings), *strings]
