"""A byte-level BPE tokenizer that is loaded once from a rank file and broadcast."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that public byte-level BPE vocabularies expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The regex engine overflows its stack on a million consecutive whitespace characters. This matches the piece that
# `SPLIT_PATTERN` would produce for a long run: the whole run, minus its last character if more text follows.
_LONG_WHITESPACE_LENGTH = 100_000
_WHITESPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_WHITESPACE})({_WHITESPACE}{{{_LONG_WHITESPACE_LENGTH},}})(?={_WHITESPACE}|\Z)"
)
_WHOLE_TEXT_PATTERN = r"[\s\S]+"


class Vocabulary(NamedTuple):
    """Token bytes indexed by id. The id after the last token is the end-of-text marker."""

    tokens: list[bytes]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a `.tiktoken` rank file. Defaults to `DEFAULT_RANK_FILE` in `TOKENIZER_DIR`."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        tokens_by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        return cls([tokens_by_rank[rank] for rank in range(len(tokens_by_rank))])

    @property
    def end_of_text(self) -> int:
        return len(self.tokens)

    def encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self.tokens)}
        return tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encoder(self) -> Callable[[str], Iterator[np.ndarray]]:
        """Return a function that yields a text's token ids in one or more chunks. Special tokens are encoded as plain text."""
        get_encoding = cache(self.encoding)

        def encode(text: str) -> Iterator[np.ndarray]:
            for i, part in enumerate(
                _LONG_WHITESPACE_PATTERN.split(text)
                if len(text) >= _LONG_WHITESPACE_LENGTH
                else [text]
            ):
                yield get_encoding(
                    _WHOLE_TEXT_PATTERN if i % 2 else SPLIT_PATTERN
                ).encode_to_numpy(part, disallowed_special=())

        return encode
