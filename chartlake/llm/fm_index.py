"""A compressed FM-index over integer symbols that computes matching statistics for a batch of texts.

Backward search follows Ferragina and Manzini (2000), and matching statistics follow Ohlebusch, Gog
and Kügel (2010). The index stores neither the text nor its suffix array.
"""

import numpy as np

SEPARATOR = 0
NO_POSITION = np.iinfo(np.int32).max


class BitVector:
    """A packed bit vector with constant-time `rank` queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view(np.int64)
        popcounts = np.bitwise_count(self.words.view(np.uint64))
        self.ones_before = np.cumsum(popcounts, dtype=np.int32) - popcounts

    def rank(self, ends: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position in `ends`."""
        word_idx = ends >> 6
        return self.ones_before.take(word_idx) + np.bitwise_count(
            self.words.take(word_idx) & ~(-1 << (ends & 63))
        )


class WaveletTree:
    """A frequency-balanced wavelet tree. Common symbols get short paths, so its size is near the zero-order entropy."""

    def __init__(self, sequence: np.ndarray, n_symbols: int):
        counts = np.bincount(sequence, minlength=n_symbols)
        self.smaller = np.concatenate([[0], np.cumsum(counts)])
        cum_weights = self.smaller + np.arange(n_symbols + 1)
        bits, splits, sizes, children = [], [], [], []
        low = np.array([0])
        high = np.array([n_symbols])
        n_nodes = 1
        while len(low):
            split = np.searchsorted(
                cum_weights, (cum_weights[low] + cum_weights[high]) // 2
            ).clip(low + 1, high - 1)
            size = self.smaller[high] - self.smaller[low]
            goes_right = sequence >= np.repeat(split.astype(np.int32), size)
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            keep_mask = np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            sequence = np.concatenate([sequence[~goes_right], sequence[goes_right]])[
                keep_mask
            ]
            bits.append(goes_right)
            splits.append(split)
            sizes.append(size)
            children.append(
                np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T.ravel()
            )
            low = low[is_internal]
            high = high[is_internal]
            n_nodes = n_nodes + is_internal.sum()
        self.bits = BitVector(np.concatenate(bits))
        self.split, self.children, size = (
            np.concatenate(parts) for parts in (splits, children, sizes)
        )
        self.offset = np.cumsum(size) - size
        self.ones_before = self.bits.rank(self.offset)

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[i]` before each position in `ends[:, i]`."""
        ranks = np.empty_like(ends)
        active, node = np.arange(len(symbols)), np.zeros(len(symbols), np.int64)
        while len(active):
            ones = self.bits.rank(
                self.offset.take(node) + ends
            ) - self.ones_before.take(node)
            goes_right = symbols >= self.split.take(node)
            ends, node = np.where(goes_right, ones, ends - ones), self.children.take(
                2 * node + goes_right
            )
            if len(done := np.flatnonzero(node < 0)):
                ranks[:, active.take(done)] = ends.take(done, axis=1)
                pending = np.flatnonzero(node >= 0)
                active, node, symbols, ends = (
                    arr.take(pending, axis=-1) for arr in (active, node, symbols, ends)
                )
        return ranks


class FMIndex:
    """An FM-index for matches of up to `depth` symbols, over texts that each end with `SEPARATOR`.

    Suffixes are sorted by their first `depth` symbols only, since matching never compares more than that.
    """

    def __init__(self, text: np.ndarray, n_symbols: int, depth: int):
        self.size, self.depth = len(text), depth
        suffix_array = _build_suffix_array(text, depth)
        self.transform = WaveletTree(text[suffix_array - 1], max(n_symbols, 2))
        lcp = _build_lcp_array(text, suffix_array, depth)
        self.shared = _build_min_tree(lcp)

        # Rows with the same `depth`-symbol prefix are adjacent. Store only the earliest text position of each group.
        group_starts = np.flatnonzero(lcp[:-1] < depth)
        first_pos = np.minimum.reduceat(suffix_array, group_starts)
        separators = np.flatnonzero(text == SEPARATOR)
        is_full_depth = (
            np.repeat(separators, np.diff(separators, prepend=-1))[first_pos]
            - first_pos
            >= depth
        )
        is_group_start = np.zeros(self.size, bool)
        is_group_start[group_starts[is_full_depth]] = True
        self.heads = BitVector(is_group_start)
        self.first = first_pos[is_full_depth].astype(np.int32)

    def matching_statistics(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length, capped at `depth`, starting at each position of the separator-delimited
        `texts`, and the first position of each full-depth match in the indexed text (otherwise `NO_POSITION`).
        """
        match_lengths = np.zeros(len(texts), np.int32)
        first_pos = np.full(len(texts), NO_POSITION, np.int32)
        cursor = np.flatnonzero(texts == SEPARATOR) - 1
        length = np.zeros_like(cursor)
        intervals = np.repeat([[0], [self.size]], len(cursor), axis=1)
        while len(active := np.flatnonzero(texts[cursor] != SEPARATOR)):
            cursor = cursor.take(active)
            length = length.take(active)
            intervals = intervals.take(active, axis=1)
            symbols = texts[cursor]
            extended = self.transform.smaller[symbols] + self.transform.rank(
                symbols, intervals
            )
            matched = extended[0] < extended[1]
            intervals = np.where(matched, extended, intervals)
            length = length + matched
            match_lengths[cursor] = length
            full = np.flatnonzero(length == self.depth)
            failed = np.flatnonzero(~matched & (length > 0))
            first_pos[cursor[full]] = self.first[self.heads.rank(intervals[0, full])]

            # Shorten full-depth matches by one symbol. Retry failed matches from their parent LCP interval.
            cursor -= 1
            cursor[failed] += 1
            length[full] -= 1
            length[failed] = self.shared[
                len(self.shared) // 2 + intervals[:, failed]
            ].max(axis=0)
            shortened = np.concatenate([full, failed])
            intervals[:, shortened] = self._widened(
                intervals[:, shortened], length[shortened]
            )
        return match_lengths, first_pos

    def _widened(self, intervals: np.ndarray, prefix_length: np.ndarray) -> np.ndarray:
        """Expand each suffix array interval to all rows that share its first `prefix_length` symbols."""
        min_lcp = np.maximum(prefix_length, 1)
        low = _find_nearest_below(self.shared, intervals[0], min_lcp, -1)
        high = _find_nearest_below(self.shared, intervals[1], min_lcp, 1)
        return np.where(prefix_length > 0, [low, high], [[0], [self.size]])


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling, up to `depth` symbols. Each pass packs as many ranks as fit into a sort key."""
    key, prefix_len = text.astype(np.int64), 1
    while prefix_len < depth:
        rank = key if prefix_len == 1 else np.unique(key, return_inverse=True)[1]
        rank_bits = max(int(rank.max()).bit_length(), 1)
        stride = prefix_len
        key = rank
        rank = np.pad(rank, (0, depth))
        for _ in range(63 // rank_bits - 1):
            if prefix_len < depth:
                shift = min(prefix_len, depth - stride)
                key = key << rank_bits | rank[shift : shift + len(text)]
                prefix_len = shift + stride
    return np.argsort(key)


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Build the longest common prefix (LCP) array, capped at `depth`, with a zero sentinel at each end."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(depth))
    rows = np.arange(1, len(text))
    left = suffix_array[:-1]
    right = suffix_array[1:]
    for _ in range(depth):
        symbols = text.take(left)
        matching = np.flatnonzero(
            (symbols == text.take(right)) & (symbols != SEPARATOR)
        )
        rows = rows.take(matching)
        left = left.take(matching) + 1
        right = right.take(matching) + 1
        lcp[rows] += 1
    return lcp


def _build_min_tree(values: np.ndarray) -> np.ndarray:
    """Build a range-minimum segment tree as an array whose second half holds the zero-padded values."""
    levels = [np.pad(values, (0, (1 << len(values).bit_length()) - len(values)))]
    while len(levels[-1]) > 1:
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    return np.concatenate([values[:1], *reversed(levels)])


def _find_nearest_below(
    tree: np.ndarray, starts: np.ndarray, limits: np.ndarray, step: int
) -> np.ndarray:
    """Find the first position with a value below the limit, from each start (inclusive) in direction `step`."""
    n_leaves = len(tree) // 2
    near_child = int(step < 0)
    node = starts + n_leaves
    active = np.arange(len(starts))
    while len(active := active[tree[node[active]] >= limits[active]]):
        neighbour = node[active] + step
        node[active] = np.where(neighbour & 1 == near_child, neighbour >> 1, neighbour)
    active = np.arange(len(starts))
    while len(active := active[node[active] < n_leaves]):
        child = 2 * node[active] + near_child
        node[active] = np.where(tree[child] < limits[active], child, child + step)
    return node - n_leaves
