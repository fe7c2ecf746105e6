"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, stored as flat arrays that fit in a table row."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from chartlake.llm.batches import concat_ranges

_NUM_DISTANCES = 65
_PROBE_BATCH_SIZE = 256


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """A forest with one BK-tree per bucket. Children are keyed by their Hamming distance to the parent.

    Nodes are numbered in breadth-first order, starting with the roots in bucket order. `edges`
    stores `parent * 65 + distance` for every non-root node, and is therefore sorted.
    """

    fingerprints: np.ndarray
    buckets: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, buckets: np.ndarray) -> "BKForest":
        """Build all trees together, level by level. The first fingerprint to reach an empty slot becomes its node."""
        levels, slots, n_nodes = [], buckets, 0
        while len(fingerprints):
            unique_slots, first_idx, slot_idx = np.unique(
                slots, return_index=True, return_inverse=True
            )
            levels.append(
                (
                    fingerprints[first_idx],
                    buckets[first_idx],
                    unique_slots if levels else unique_slots[:0],
                )
            )
            distance = hamming_distance(fingerprints, fingerprints[first_idx][slot_idx])
            slots = (n_nodes + slot_idx) * _NUM_DISTANCES + distance
            fingerprints, buckets, slots = (
                values[distance > 0] for values in (fingerprints, buckets, slots)
            )
            n_nodes += len(unique_slots)
        return cls(*map(np.concatenate, zip(*levels)))

    def within(
        self, radius: int, probes: np.ndarray, buckets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, fingerprint) pairs that share a bucket and differ in 1 to `radius` bits.

        By the triangle inequality, only edges within `radius` of the probe's distance to the node can lead to a match.
        """
        n_roots = len(self.fingerprints) - len(self.edges)
        roots = np.searchsorted(self.buckets[:n_roots], buckets).clip(max=n_roots - 1)
        has_tree = self.buckets[roots] == buckets
        probes, roots = probes[has_tree], roots[has_tree]
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            active_probes = probes[start : start + _PROBE_BATCH_SIZE]
            nodes = roots[start : start + _PROBE_BATCH_SIZE]
            while len(active_probes):
                distance = hamming_distance(active_probes, self.fingerprints[nodes])
                if (is_match := (distance > 0) & (distance <= radius)).any():
                    yield active_probes[is_match], self.fingerprints[nodes[is_match]]
                low = np.searchsorted(
                    self.edges, nodes * _NUM_DISTANCES + (distance - radius).clip(min=0)
                )
                high = np.searchsorted(
                    self.edges,
                    nodes * _NUM_DISTANCES + (distance + radius).clip(max=64),
                    "right",
                )
                active_probes = np.repeat(active_probes, high - low)
                nodes = n_roots + concat_ranges(low, high - low)
