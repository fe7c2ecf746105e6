"""BPE token counting without materializing token ids.

The tokenizer file is broadcast. Each task pre-tokenizes its texts into pieces that no merge can cross,
computes each piece's token count as symbols minus merges, and keeps the counts in a bounded cache.
"""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import decode_utf8, make_text_udf
from chartlake.llm.documents import text_or_empty
from chartlake.llm.merging import Merges, TokenCountCache, count_bpe_merges
from chartlake.llm.sentence_pieces import SentencePieceCounter
from chartlake.llm.tokenizer import SPLIT_PATTERN

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# Latin and common punctuation: these need no Unicode composition and are classified the same in every Unicode version.
_COMMON_CHARS = "\t\n\r -~\xa0-\u012f\u0131-\u024f\u2010-\u2027"
_UNCOMMON_CHAR_PATTERN = re.compile(f"[^{_COMMON_CHARS}]")

# Safe split point: no piece spans the boundary between a printable ASCII character and a following space.
_BEFORE_SPACE = re.compile("(?<=[!-~])(?= )")

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "byte_fallback",
    "ignore_merges",
    "continuing_subword_prefix",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add `n_bytes` and `n_tokens`, matching how the tokenizer's own library encodes `text` without adding special tokens.

    A `.model` file is loaded as a SentencePiece BPE model, which treats special token strings in the text
    as ordinary text. Any other file is loaded as the JSON config of a byte-level BPE tokenizer (with or
    without an end-of-word suffix), which counts each such string as one token. Defaults to
    `DEFAULT_TOKENIZER_FILE` in `TOKENIZER_DIR`. Raises if the tokenizer cannot be counted exactly.

    Null and empty texts have zero tokens, texts are never truncated, rows are counted independently,
    other columns are preserved, and empty input returns no rows.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    counter_cls = SentencePieceCounter if path.suffix == ".model" else TokenCounter
    content = path.read_bytes()
    counter_cls(lambda: content).check_supported()
    broadcast_content = docs.sparkSession.sparkContext.broadcast(content)
    counter = counter_cls(lambda: broadcast_content.value)
    count_udf = make_text_udf(
        lambda texts: pa.array(map(counter.count, texts), pa.int64()), "long"
    )
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_tokens": count_udf(F.col("text")),
        }
    )


class TokenCounter:
    """Counts tokens in UTF-8 texts. The tokenizer JSON is loaded lazily so that instances are cheap to serialize."""

    def __init__(self, description: Callable[[], bytes | str]):
        self._description = description

    def check_supported(self) -> None:
        """Raise unless this is a byte-level BPE tokenizer without options that change the count."""
        config = json.loads(self._description())
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or _get_split_pattern(config["pre_tokenizer"]) is None
        ):
            raise ValueError(
                "only byte-level BPE tokenizers that split by a pattern and add no space can be counted"
            )
        unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
        unsupported += [
            name
            for name in _UNSUPPORTED_TOKEN_OPTIONS
            if any(token[name] for token in added_tokens)
        ]
        if unsupported:
            raise ValueError(
                f"tokenizers with {', '.join(unsupported)} cannot be counted"
            )

    @cached_property
    def count(self) -> Callable[[bytes], int]:
        config = json.loads(self._description())
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        split_on_special_tokens = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split
        pre_tokenize = _make_splitter(config)
        count_piece = TokenCountCache(_make_piece_counter(config["model"])).__getitem__

        def count(text: bytes) -> int:
            parts = split_on_special_tokens(decode_utf8(text))
            return (
                len(parts)
                - 1
                + sum(sum(map(count_piece, pre_tokenize(part))) for part in parts)
            )

        return count


def _make_piece_counter(model: dict) -> Callable[[str], int]:
    vocab = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    merges = Merges.of(
        (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ),
        vocab,
    )
    byte_ids, final_byte_ids = (
        [vocab[char + suffix] for char in _build_byte_alphabet()]
        for suffix in ("", word_suffix)
    )

    def count(piece: str) -> int:
        raw = piece.encode()
        return len(raw) - count_bpe_merges(
            [*map(byte_ids.__getitem__, raw[:-1]), final_byte_ids[raw[-1]]], merges
        )

    return count


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: Latin-1 if visible, otherwise the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _get_split_pattern(pre_tokenizer: dict | None) -> str | None:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return SPLIT_PATTERN
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    return None


def _make_splitter(config: dict) -> Callable[[str], list[str]]:
    """Return a function that normalizes text and pre-tokenizes it into pieces.

    The `tokenizers` package has its own Unicode tables, so words with uncommon characters are delegated to it.
    Other text takes a regex fast path that is several times faster, provided both paths agree on a probe string.
    """
    minimal_config = {
        "normalizer": config["normalizer"],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    normalizer = tokenizers.Tokenizer.from_str(json.dumps(minimal_config)).normalizer
    pattern = _get_split_pattern(config["pre_tokenizer"])
    pre_tokenizer = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(pattern), "removed", invert=True
    )

    def split_slow(text: str) -> list[str]:
        return [
            piece
            for piece, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
        ]

    find_pieces = regex.compile(pattern).findall
    probe = "".join(
        f"a{char}{char}1 {char}'S  "
        for char in _UNCOMMON_CHAR_PATTERN.sub("", "".join(map(chr, range(0x2100))))
    )
    normalize = next(
        (fn for fn in (str, str.lower) if find_pieces(fn(probe)) == split_slow(probe)),
        None,
    )

    def split_fast(text: str) -> list[str]:
        if not _UNCOMMON_CHAR_PATTERN.search(text):
            return find_pieces(normalize(text))
        words = _BEFORE_SPACE.split(text)
        return (
            split_slow(text)
            if len(words) == 1
            else [piece for word in words for piece in split_fast(word)]
        )

    return (
        split_fast
        if normalize and split_fast(f"{probe}\0") == split_slow(f"{probe}\0")
        else split_slow
    )
