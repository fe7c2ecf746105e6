"""Test whole-file CSV parsing against a character-by-character reference parser. The corrupted text is synthetic."""

import random
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F

from chartlake.functions.cells import NULL_MARKERS
from chartlake.operators.files import flatten_records, parse_file_records
from chartlake.operators.pieces import split_on_record_boundaries


def reference_parse_csv(text):
    """Return the header and records of a CSV file, or None if it is malformed."""
    lines, fields, field, state = [], [], "", "start"
    for char in text.removeprefix("\ufeff") + "\n":
        if state == "quoted":
            state, field = (
                ("closed", field) if char == '"' else ("quoted", field + char)
            )
        elif char == '"' and state != "plain":
            state, field = "quoted", field + '"' * (state == "closed")
        elif char in ",\r\n":
            is_blank = (
                char != ","
                and not fields
                and state != "closed"
                and not field.strip(" ")
            )
            fields.append(field)
            if char != ",":
                lines += [] if is_blank else [fields]
                fields = []
            field, state = "", "start"
        elif state == "closed":
            return None
        else:
            state, field = "plain", field + char
    if state == "quoted" or not lines:
        return None
    header, *records = lines
    has_invalid_header = "" in header or len({name.lower() for name in header}) < len(
        header
    )
    if has_invalid_header or any(len(line) > len(header) for line in records):
        return None
    padded = ((line + [""] * len(header))[: len(header)] for line in records)
    return header, [
        [None if cell in NULL_MARKERS else cell for cell in line] for line in padded
    ]


def parse(spark, texts):
    files_df = spark.createDataFrame(
        [(str(index), text) for index, text in enumerate(texts)],
        "file_key string, content string",
    )
    parsed = {}
    for row in parse_file_records(files_df).collect():
        result = parsed.setdefault(
            int(row.file_key), None if row.problem else (row.header, [])
        )
        if row.cells is not None:
            result[1].append(row.cells)
    return [parsed[index] for index in range(len(texts))]


def test_parser_matches_reference_on_all_short_inputs(spark):
    bodies = [
        "".join(chars)
        for size in range(6)
        for chars in product('a,"\n\r ', repeat=size)
    ]
    texts = [prefix + body for prefix in ("", "\ufeff", "x,Y\r\n") for body in bodies]
    assert [
        (text, actual)
        for text, actual in zip(texts, parse(spark, texts))
        if actual != reference_parse_csv(text)
    ] == []


def test_splitting_preserves_records_for_any_block_boundary(spark):
    rng = random.Random(7)
    bodies = [
        "".join(chars) for size in range(6) for chars in product('a,"\n', repeat=size)
    ]
    fields = [
        "a",
        "",
        "5'11\"",
        '"\n"',
        '"\n\n"',
        '"a\r\n,"',
        '"\n""\n"',
        '"\n,""\n"',
        '""',
        '"',
        '"a"a',
    ]
    for _ in range(1_500):
        records = [
            rng.choices(fields, [9] * 9 + [1] * 2, k=rng.randint(1, 2))
            for _ in range(5)
        ]
        bodies.append(rng.choice(["\n", "\r\n"]).join(map(",".join, records)))
    texts = [rng.choice(["", "\n \n"]) + 'x,"Y\n""z"""\n' + body for body in bodies]

    blocks = []
    for index, text in enumerate(texts):
        lines, size = [f"{line}\n" for line in text.split("\n")], rng.randint(1, 3)
        blocks += [
            (str(index), offset, "".join(lines[offset : offset + size]))
            for offset in range(0, len(lines), size)
        ]
    blocks_df = spark.createDataFrame(
        blocks, "file_key string, position int, text string"
    )
    chunks = defaultdict(list)
    for file_key, content in split_on_record_boundaries(blocks_df).collect():
        chunks[int(file_key)].append(reference_parse_csv(content))

    assert (
        0.2
        < sum(reference_parse_csv(text) is None for text in texts) / len(texts)
        < 0.8
    )
    for index, text in enumerate(texts):
        if (expected := reference_parse_csv(text)) is None:
            assert None in chunks[index], repr(text)
        else:
            assert all(
                chunk is not None and chunk[0] == expected[0] for chunk in chunks[index]
            ), repr(text)
            actual = [
                tuple(record) for _, records in chunks[index] for record in records
            ]
            assert Counter(actual) == Counter(map(tuple, expected[1])), repr(text)


def test_huge_fields_and_files_do_not_overflow_the_stack(spark):
    note = 'a ""quoted"",\nline ' * 50_000
    texts = [
        f'id,note\n1,"{note}"\n',
        "id,note\n" + '1,"x"\n' * 50_000,
        f'id,note\n1,"{note}',
    ]
    header = ["id", "note"]
    assert parse(spark, texts) == [
        (header, [["1", note.replace('""', '"')]]),
        (header, [["1", "x"]] * 50_000),
        None,
    ]

    unquoted = "é😀 " * 300_000
    texts = [f"id,note\n1,{unquoted}\n", f'id,note\n1,{unquoted}"\n']
    assert parse(spark, texts) == [
        (header, [["1", unquoted]]),
        (header, [["1", unquoted + '"']]),
    ]


def test_reports_each_parse_error_type(spark):
    files_df = spark.createDataFrame(
        [("a", ""), ("b", "x,X\n"), ("c", "x\n1,2"), ("d", "x\n")],
        "file_key string, content string",
    )
    problems = dict(
        parse_file_records(files_df).select("file_key", "problem").collect()
    )
    assert problems == {
        "a": "no_header",
        "b": "bad_header",
        "c": "bad_record",
        "d": None,
    }


def test_columns_are_resolved_by_name_not_position(spark):
    files_df = spark.createDataFrame(
        [("1_patients", "a,b,c\n1,2,3"), ("2_patients", "X,A\n4,5")],
        "file_key string, content string",
    )
    records_df = parse_file_records(files_df)
    rows = (
        flatten_records(records_df, ["a", "b", "x"], F.col("file_key"))
        .orderBy("file_key")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        ("1", "2", None, "1_patients"),
        ("5", None, "4", "2_patients"),
    ]
