"""Vectorized splitting of text batches into dictionary-encoded words, without allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# With this seed, `hashed` matches Spark's `xxhash64`.
SPARK_HASH_SEED = 42

_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


class TokenizedWords(NamedTuple):
    """The `distinct` words of a batch, plus the word id, row index and segment id (`pieces`) of each occurrence, in order."""

    distinct: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    pieces: np.ndarray


def split_words(
    texts: pa.Array, word_delimiters: bytes, segment_delimiters: bytes = b""
) -> TokenizedWords:
    """Split non-null binary texts on the ASCII bytes in `word_delimiters` and `segment_delimiters`, lowercasing A-Z.

    Two words have the same segment id if they are in the same text with no segment delimiter between them.
    """
    delimiters = word_delimiters + segment_delimiters
    joined = word_delimiters[:1].join(texts.to_pylist())
    boundaries = np.flatnonzero(
        np.diff(_byte_membership_mask(joined, delimiters), prepend=True, append=True)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    word_bytes = joined.translate(_LOWERCASE_TABLE, delimiters)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)],
    )
    encoded = pc.dictionary_encode(words)

    def count_preceding(positions: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.arange(len(positions) + 1),
            np.diff(starts.searchsorted(positions), prepend=0, append=len(starts)),
        )

    rows = count_preceding(np.cumsum(pc.binary_length(texts).to_numpy() + 1) - 1)
    segments = (
        rows
        + count_preceding(
            np.flatnonzero(_byte_membership_mask(joined, segment_delimiters))
        )
        if segment_delimiters
        else rows
    )
    return TokenizedWords(
        encoded.dictionary, encoded.indices.to_numpy(), rows, segments
    )


def hashed(words: pa.Array, seed: int = SPARK_HASH_SEED) -> np.ndarray:
    """Return the unsigned XXH64 hash of each binary word."""
    return np.array(
        [xxh64_intdigest(word, seed) for word in words.to_numpy(zero_copy_only=False)],
        np.uint64,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _byte_membership_mask(text: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        text.translate(bytes(byte in byte_set for byte in range(256))), bool
    )
