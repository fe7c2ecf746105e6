"""Detect and redact personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor: at-signs, plus signs, digits, colons, URL schemes and
identifier keywords. A parser for each PII kind then expands the anchor to the boundaries of a candidate
and validates it. Within a kind, candidates are leftmost and non-overlapping, and an invalid candidate
is discarded entirely. Adjacent numbers merge into one such candidate, so detected spans are then
masked and the remaining text is rescanned. Runtime is linear in the text length for any input.
"""

import re
import string
from collections.abc import Callable, Mapping
from ipaddress import AddressValueError, IPv6Address

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import decode_utf8, make_text_udf

# Keywords that precede an identifier. Capitalised and upper-case variants are also matched.
URL_SCHEMES = (
    "http://",
    "https://",
    "ftp://",
    "ssh://",
    "postgresql://",
    "mysql://",
    "mongodb://",
    "redis://",
)
ACCOUNT_KEYWORDS = ("iban", "account", "acct", "ssn")
SECRET_KEYWORDS = (
    "token",
    "password",
    "passwd",
    "secret",
    "api_key",
    "apikey",
    "api-key",
    "access_key",
)

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IPV4_REST = re.compile(r"(?:\.[0-9]+){3}")
_DIGIT_GROUPS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
# A formatted card number: four groups of four digits, starting with a payment network prefix.
_PRINTED_CARD = re.compile(
    r"(?:2[2-7]|[3-6][0-9])[0-9]{2}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
)
_PHONE_NUMBER = re.compile(r"[0-9][ ().0-9-]*")
_URL_CREDENTIALS = re.compile(r"[^\s/:@]+:[^\s/@]+(?=@)")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_IPV6_REST = re.compile(r"[0-9A-Fa-f:]*(?:(?:\.[0-9]{1,3}){3})?")
_ACCOUNT_PREFIX = re.compile(
    r"(?i: ?(?:number|no\.?|#))?(?i: (?:is|was)\b)?[ :=#]{1,3}"
)
_IBAN = re.compile(
    r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    re.ASCII | re.IGNORECASE,
)
_MIN_IBAN_LENGTH = 15
# A value ends at its closing quote or, if there is none, at the next whitespace.
_SECRET_ASSIGNMENT = re.compile(
    r"""(?:["']? {0,3}[:=] {0,3}| (?:is|was):? )(?:"([^"\n]{1,256})"|'([^'\n]{1,256})'|["']?(\S+))"""
)
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("crowded", pa.bool_()),
    ]
)

# A parser takes the text, the anchor's start and end offsets, and the offset already consumed for its kind.
# It returns the candidate's start and end offsets, and whether it is valid.
Candidate = tuple[int, int, bool]
Parser = Callable[[str, int, int, int], Candidate]
Span = tuple[str, int, int]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and `end` (in code points) of each PII match.

    Spans are sorted by kind in `PARSERS` order, then by start. A span is `crowded` if it had to be
    separated from an adjacent value, such as a phone number directly before an IP address. Spans of
    different kinds may overlap. Null and empty texts have no spans, texts are never truncated, rows
    are processed independently, and empty input returns no rows.
    """
    automaton = build_anchor_automaton()
    find_spans_udf = make_text_udf(
        lambda texts: pa.array(
            [find_all_spans(decode_utf8(text), automaton) for text in texts],
            pa.list_(_SPAN_TYPE),
        ),
        "array<struct<kind: string, start: int, end: int, crowded: boolean>>",
    )
    return docs.withColumn("spans", find_spans_udf(F.col("text")))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each `find_personal_data` match in `text` with a tag such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged and tagged with the kind that starts first. Null texts and texts
    without matches are unchanged.
    """
    automaton = build_anchor_automaton()
    redact_udf = make_text_udf(
        lambda texts: pa.array(
            [_redact_text(decode_utf8(text), automaton) for text in texts], pa.string()
        ),
        "string",
    )
    return docs.withColumn("text", F.coalesce(redact_udf(F.col("text")), F.col("text")))


def find_all_spans(text: str, automaton: Automaton) -> list[tuple[str, int, int, bool]]:
    """Return the `find_spans` matches, plus those found only by masking and rescanning, flagged as crowded."""
    initial_spans = find_spans(text, automaton)
    crowded_spans = find_spans(
        _mask_spans(text, initial_spans), automaton, {"card": _parse_card_block}
    )
    if initial_spans or crowded_spans:
        crowded_spans += find_spans(
            _mask_spans(text, initial_spans + crowded_spans), automaton
        )
    flagged_spans = [(*span, False) for span in initial_spans] + [
        (*span, True) for span in crowded_spans
    ]
    return sorted(
        flagged_spans, key=lambda span: (list(PARSERS).index(span[0]), span[1])
    )


def find_spans(
    text: str, automaton: Automaton, parsers: Mapping[str, Parser] | None = None
) -> list[Span]:
    """Return the valid spans from one pass of anchor expansion, using all `PARSERS` by default."""
    parsers = parsers or PARSERS
    spans_by_kind = {kind: [] for kind in parsers}
    consumed_until = dict.fromkeys(parsers, 0)
    for last_idx, (length, kinds) in automaton.iter(text):
        for kind in kinds:
            if kind in parsers and last_idx - length + 1 >= consumed_until[kind]:
                start, end, is_valid = parsers[kind](
                    text, last_idx - length + 1, last_idx + 1, consumed_until[kind]
                )
                consumed_until[kind] = max(end, consumed_until[kind])
                if is_valid:
                    spans_by_kind[kind].append((kind, start, end))
    return [span for spans in spans_by_kind.values() for span in spans]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _parse_email(text: str, at: int, after: int, floor: int) -> Candidate:
    start = at
    while start > floor and text[start - 1] in _EMAIL_LOCAL_CHARS:
        start -= 1
    domain = _DOMAIN.match(text, after) if start < at else None
    return (start, domain.end(), True) if domain else (at, after, False)


def _parse_ipv4(text: str, start: int, after: int, floor: int) -> Candidate:
    end = _DIGITS.match(text, start).end()
    if not (rest := _IPV4_REST.match(text, end)):
        return start, end, False
    octets = [octet.lstrip("0") for octet in text[start : rest.end()].split(".")]
    return start, rest.end(), all((len(octet), octet) <= (3, "255") for octet in octets)


def _parse_ipv6(text: str, colon: int, after: int, floor: int) -> Candidate:
    """Parse a standalone IPv6 address of at least three groups. Shorter ones are usually slices or scoped names."""
    start = colon
    while start > floor and text[start - 1] in _IPV6_CHARS:
        start -= 1
    if text[start - 1 : start].isalnum():
        start = after
    end = _IPV6_REST.match(text, after).end()
    if text.endswith(":", start, end) and not text.endswith("::", start, end):
        end -= 1
    address = text[start:end]
    if (
        text[end : end + 1].isalnum()
        or len(address.replace(":", " ").replace(".", " ").split()) < 3
    ):
        return start, end, False
    try:
        return start, end, bool(IPv6Address(address))
    except AddressValueError:
        return start, end, False


def _parse_card(text: str, start: int, after: int, floor: int) -> Candidate:
    end = _DIGIT_GROUPS.match(text, start).end()
    return start, end, _is_valid_card(_extract_digits(text[start:end]))


def _parse_card_block(text: str, start: int, after: int, floor: int) -> Candidate:
    """Parse a formatted or separator-free card number, ignoring adjacent numbers such as its expiry date."""
    if (formatted := _PRINTED_CARD.match(text, start)) and _is_valid_card(
        _extract_digits(formatted[0])
    ):
        return *formatted.span(), True
    digit_run = _DIGITS.match(text, start)
    return *digit_run.span(), _is_valid_card(digit_run[0])


def _is_valid_card(digits: str) -> bool:
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _parse_phone(text: str, start: int, after: int, floor: int) -> Candidate:
    phone_match = _PHONE_NUMBER.match(text, after)
    number = phone_match[0].rstrip(" ().-") if phone_match else ""
    return start, after + len(number), 8 <= len(_extract_digits(number)) <= 15


def _parse_login(text: str, scheme: int, after: int, floor: int) -> Candidate:
    """Parse the `user:password` of a web or database URL. A URL without credentials is not treated as PII."""
    credentials = _URL_CREDENTIALS.match(text, after)
    return (after, credentials.end(), True) if credentials else (scheme, after, False)


def _parse_account(text: str, cue: int, after: int, floor: int) -> Candidate:
    """Parse an IBAN with a valid checksum, or a number of 8 to 18 digits, after a standalone keyword."""
    if text[cue - 1 : cue].isalpha() or not (
        prefix := _ACCOUNT_PREFIX.match(text, after)
    ):
        return cue, after, False
    if iban := _IBAN.match(text, prefix.end()):
        # A short trailing word, such as a currency code, matches as an extra group, so also try dropping groups.
        groups = iban[0].split(" ")
        for candidate in (
            " ".join(groups[:n_groups]) for n_groups in range(len(groups), 0, -1)
        ):
            if _is_valid_iban(candidate.replace(" ", "")):
                return iban.start(), iban.start() + len(candidate), True
        return cue, after, False
    number = _DIGIT_GROUPS.match(text, prefix.end())
    return (
        (*number.span(), 8 <= len(_extract_digits(number[0])) <= 18)
        if number
        else (cue, after, False)
    )


def _is_valid_iban(iban: str) -> bool:
    rotated = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return len(iban) >= _MIN_IBAN_LENGTH and int(rotated) % 97 == 1


def _parse_secret(text: str, cue: int, after: int, floor: int) -> Candidate:
    """Parse the value assigned to a secret keyword. It needs at least eight characters, with letters and digits."""
    if not (assignment := _SECRET_ASSIGNMENT.match(text, after)):
        return cue, after, False
    value = assignment[assignment.lastindex]
    span = assignment.span(assignment.lastindex)
    return *span, len(value) >= 8 and any(map(str.isdigit, value)) and any(
        map(str.isalpha, value)
    )


PARSERS: dict[str, Parser] = {
    "email": _parse_email,
    "ip": _parse_ipv4,
    "card": _parse_card,
    "phone": _parse_phone,
    "login": _parse_login,
    "account": _parse_account,
    "secret": _parse_secret,
    "ipv6": _parse_ipv6,
}


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def build_anchor_automaton() -> Automaton:
    """Build an Aho-Corasick automaton that maps each anchor to its length and the PII kinds it triggers."""
    automaton = Automaton()
    kinds_by_anchors = {
        ("@",): ("email",),
        tuple(string.digits): ("ip", "card"),
        ("+",): ("phone",),
        (":",): ("ipv6",),
        URL_SCHEMES: ("login",),
        ACCOUNT_KEYWORDS: ("account",),
        SECRET_KEYWORDS: ("secret",),
    }
    for anchors, kinds in kinds_by_anchors.items():
        for anchor in anchors:
            for variant in (anchor, anchor.capitalize(), anchor.upper()):
                automaton.add_word(variant, (len(variant), kinds))
    automaton.make_automaton()
    return automaton


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each character in the spans with a newline, which every parser treats as a boundary."""
    parts, cursor = [], 0
    for _, start, end in sorted(spans, key=lambda span: span[1]):
        if end > cursor:
            parts += [text[cursor:start], "\n" * (end - max(start, cursor))]
            cursor = end
    return "".join(parts) + text[cursor:]


def _redact_text(text: str, automaton: Automaton) -> str | None:
    """Return the text with PII matches replaced by tags, or None if there are no matches."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        find_all_spans(text, automaton), key=lambda span: span[1]
    ):
        if start >= cursor:
            parts.append(f"{text[cursor:start]}[{kind.upper()}]")
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:] if parts else None
