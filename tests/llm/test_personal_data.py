"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.llm.jobs import BASE_PII_KINDS, personal_data_report
from chartlake.llm.personal_data import (
    PARSERS,
    find_all_spans,
    build_anchor_automaton,
    find_personal_data,
    find_spans,
    redact_personal_data,
)
from tests.llm.corpus import assert_other_columns_preserved, documents
from tests.support import read_table

ANCHOR_AUTOMATON = build_anchor_automaton()
FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "1",
    "0",
    "25",
    "256",
    "4111",
    "1111",
    "x.y",
    "é",
    "😀",
    "1.2.",
    "٣",
]


def reference_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(
                n if i % 2 == 0 else 2 * n - 9 * (n > 4)
                for i, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "4111 1111 1111 1111", "a@b.c", "+1 555"]),
        max_size=25,
    ).map("".join)
)
@settings(max_examples=1500, deadline=None, database=None)
def test_anchor_expansion_equals_leftmost_regex_matching(text):
    assert find_spans(text, ANCHOR_AUTOMATON) == reference_spans(text)
    assert [
        span[:3] for span in find_all_spans(text, ANCHOR_AUTOMATON) if not span[3]
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("see https://ann:hunter2@host/x", [("login", "ann:hunter2")]),
        ("see https://example.org:8080/licenses", []),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32.",
            [("account", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83 WEST 1234 5698 7654 32.", []),
        ("Account no. 123-456-789 is mine", [("account", "123-456-789")]),
        ("on account of 2 things", []),
        ('token = "0a1b2c3d4e5f"', [("secret", "0a1b2c3d4e5f")]),
        ("the secret: kindness", []),
    ],
)
def test_url_schemes_and_keywords_add_only_validated_spans(text, expected):
    assert [
        (kind, text[start:end])
        for kind, start, end in find_spans(text, ANCHOR_AUTOMATON)
    ] == expected


def test_identifiers_are_redacted_at_exact_boundaries(spark):
    redactions = {
        "IBAN: BE68 5390 0754 7034 EUR": "IBAN: [ACCOUNT] EUR",
        "IBAN: BE68 5390 0754 7034 with more text": "IBAN: [ACCOUNT] with more text",
        "my iban is GB82WEST12345698765432": "my iban is [ACCOUNT]",
        "iban gb82 west 1234 5698 7654 32": "iban [ACCOUNT]",
        "SSN is 123-45-6789": "SSN is [ACCOUNT]",
        "password=abc12345^xyz!": "password=[SECRET]",
        "password: correct(horse)9battery next": "password: [SECRET] next",
        '{"password": "two words 4 me", "n": 1}': '{"password": "[SECRET]", "n": 1}',
        "the password is hunter2hunter2": "the password is [SECRET]",
        "token='never-closed-1234 rest": "token='[SECRET] rest",
        "from 2001:db8::1.": "from [IPV6].",
        "source:2001:db8:0:0:0:0:2:1: down": "source:[IPV6]: down",
        "at [2001:db8::a]:443 or ::ffff:192.0.2.1": "at [[IPV6]]:443 or [IPV6]",
    }
    non_pii_texts = [
        "at 12:30:45, a[1::2], std::add, 00:1a:2b:3c:4d:5e",
        "the secret is kindness",
        "account is 2 days old",
    ]
    docs = documents(spark, enumerate([*redactions, *non_pii_texts]))
    redacted = [
        row.text for row in redact_personal_data(docs).orderBy("doc_id").collect()
    ]
    assert redacted == [*redactions.values(), *non_pii_texts]


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "a@",
        "@a",
        "+1",
        "a",
        "token=",
        'token="',
        "http://",
        "iban ",
        "iban AA00 ",
        "+1 0.0.0.0 ",
        ":",
        "x:",
    ],
)
def test_adversarial_inputs_take_linear_time(unit):
    assert all(
        end <= 100_000 * len(unit)
        for _, _, end, _ in find_all_spans(unit * 100_000, ANCHOR_AUTOMATON)
    )


def test_adjacent_numbers_are_split_into_separate_spans(spark, tmp_path):
    redactions = {
        "call +1 (555) 010-4477 203.0.113.250 now": "call [PHONE] [IP] now",
        "4111111111111111 4111111111111112 5500005555555559": "[CARD] 4111111111111112 [CARD]",
        "+44 20 7946 0958 4111111111111111": "[PHONE] [CARD]",
        "10.0.0.1 4111 1111 1111 1111": "[IP] [CARD]",
        "order 94111111111111111110 12": "order 94111111111111111110 12",
        "card 4111 1111 1111 1111 12/29": "card [CARD] 12/29",
        "item 7 5500-0055-5555-5559 4111 1111 1111 1111 123": "item 7 [CARD] [CARD] 123",
        "card 4111 1111 1111 1112 12/29": "card 4111 1111 1111 1112 12/29",
        "in 2001 2002 2003 2008 2009 2010": "in 2001 2002 2003 2008 2009 2010",
    }
    docs = documents(spark, enumerate(redactions))
    assert [
        row.text for row in redact_personal_data(docs).orderBy("doc_id").collect()
    ] == list(redactions.values())
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = personal_data_report(spark, str(tmp_path)).where("doc_id = 0").first()
    assert (report.n_ip, report.n_phone, report.spans) == (1, 0, "ip:23:36,phone:5:22")


def test_redaction_replaces_matches_with_tags_and_preserves_other_text(spark):
    filler = "word " * 100_000
    rows = [
        (1, None),
        (2, ""),
        (3, "😀 +15551234567@mail.example, 10.0.0.1"),
        (None, f"{filler}jo@x.example"),
    ]
    docs = documents(spark, [*rows, (5, "clean 999.1.1.1"), (5, "clean 999.1.1.1")])
    result = redact_personal_data(docs).collect()
    expected = {
        1: None,
        2: "",
        3: "😀 [EMAIL], [IP]",
        None: f"{filler}[EMAIL]",
        5: "clean 999.1.1.1",
    }
    assert len(result) == 6 and {row.doc_id: row.text for row in result} == expected
    assert_other_columns_preserved(result)
    spans = find_personal_data(docs).where("doc_id = 3").first().spans
    assert list(map(tuple, spans)) == [
        ("email", 2, 27, False),
        ("ip", 29, 37, False),
        ("phone", 2, 14, False),
    ]
    assert redact_personal_data(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, generated):
    texts = {row["doc_id"]: row["text"] for row in read_table(generated, "documents")}
    report = personal_data_report(spark, generated).collect()
    assert len(report) == len(texts) and all(
        sum(row[f"n_{kind}"] for row in report) for kind in BASE_PII_KINDS
    )
    for row in report:
        expected_spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        actual_spans = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row.spans)
        ]
        assert actual_spans == sorted(
            actual_spans, key=lambda span: (list(PARSERS).index(span[0]), span[1])
        )
        assert [
            span for span in actual_spans if span in expected_spans
        ] == expected_spans
        extra_matches = [
            (kind, texts[row.doc_id][start:end])
            for kind, start, end in set(actual_spans) - set(expected_spans)
        ]
        assert all(
            (kind, 0, len(match)) in reference_spans(match)
            for kind, match in extra_matches
            if kind in BASE_PII_KINDS
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected_spans)
            for kind in BASE_PII_KINDS
        )
