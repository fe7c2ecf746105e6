"""Count-only byte-pair encoding (BPE) for any vocabulary with integer symbol ids.

A piece's symbols are stored in a linked list, and its adjacent pairs in a min-heap keyed by merge rank.
The lowest-ranked pair is merged until none remain, so the token count is the number of symbols minus
the number of merges. This takes O(n log n) time for a piece of any length.
"""

from collections.abc import Callable, Iterable
from heapq import heapify, heappop, heappush
from itertools import pairwise
from typing import NamedTuple

# Sentinel symbol that is never merged.
UNMERGEABLE = -1

_REMEMBERED_PIECES = 1 << 20
_MAX_CACHED_PIECE_LENGTH = 32


class Merges(NamedTuple):
    """Lookup tables for the rank and resulting symbol of each merge, indexed as `[left][right]`."""

    ranks: list[dict[int, int]]
    results: list[dict[int, int]]

    @classmethod
    def of(
        cls, pairs: Iterable[tuple[str, str]], symbol_ids: dict[str, int]
    ) -> "Merges":
        """Build the merge tables from pairs listed in rank order."""
        return cls.ranked(enumerate(pairs), symbol_ids)

    @classmethod
    def ranked(
        cls,
        ranked_pairs: Iterable[tuple[int, tuple[str, str]]],
        symbol_ids: dict[str, int],
    ) -> "Merges":
        """Build the merge tables from `(rank, pair)` tuples. Ranks need not be unique."""
        size = max(symbol_ids.values()) + 2
        merges = cls([{} for _ in range(size)], [{} for _ in range(size)])
        for rank, (left, right) in ranked_pairs:
            merges.ranks[symbol_ids[left]][symbol_ids[right]] = rank
            merges.results[symbol_ids[left]][symbol_ids[right]] = symbol_ids[
                left + right
            ]
        return merges


def count_bpe_merges(symbols: list[int], merges: Merges) -> int:
    """Count the merges applied, taking the lowest-ranked pair first and the leftmost on ties. Mutates `symbols`."""
    ranks, results = merges
    symbols.append(UNMERGEABLE)
    size = len(symbols)
    pair_ranks = [ranks[left].get(right) for left, right in pairwise(symbols)]
    heap = [
        rank * size + pos for pos, rank in enumerate(pair_ranks) if rank is not None
    ]
    heapify(heap)
    next_links = [*range(1, size)]
    prev_links = [*range(-1, size)]
    n_merges = 0
    while heap:
        rank, left = divmod(heappop(heap), size)
        if pair_ranks[left] != rank:
            continue
        n_merges += 1
        prev_pos, right = prev_links[left], next_links[left]
        symbols[left] = merged = results[symbols[left]][symbols[right]]
        next_links[left] = next_pos = next_links[right]
        prev_links[next_pos], pair_ranks[right] = left, None
        pair_ranks[left] = rank = ranks[merged].get(symbols[next_pos])
        if rank is not None:
            heappush(heap, rank * size + left)
        if prev_pos >= 0:
            pair_ranks[prev_pos] = rank = ranks[symbols[prev_pos]].get(merged)
            if rank is not None:
                heappush(heap, rank * size + prev_pos)
    return n_merges


class TokenCountCache(dict):
    """A cache of token counts per piece, computed on demand. It stores only short pieces and is cleared when full."""

    def __init__(self, count: Callable[[str], int]):
        self._count = count

    def __missing__(self, piece: str) -> int:
        count = self._count(piece)
        if len(self) >= _REMEMBERED_PIECES:
            self.clear()
        if len(piece.encode()) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = count
        return count
