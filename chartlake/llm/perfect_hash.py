"""Minimal perfect hashing by hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, ESA 2009), with stored keys.

The first hash assigns n keys to n buckets. In descending order of size, each bucket gets a *pilot*: the
first integer that, mixed into the second hash, maps all of its keys to free slots. A single-key bucket
stores a remaining free slot directly. Unknown keys also hash to some slot, so the keys are stored in
slot order and each lookup is verified by comparing bytes.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartlake.llm.words import SPARK_HASH_SEED, hashed, mix64

NOT_FOUND = -1


def hash_keys(keys: pa.Array) -> np.ndarray:
    """Return a row of two independent hashes per binary key. The first matches Spark's `xxhash64`."""
    return np.column_stack([hashed(keys), hashed(keys, SPARK_HASH_SEED + 1)])


class PerfectHash(NamedTuple):
    """One pilot per bucket and the keys in slot order. A negative pilot is the bitwise complement of a slot."""

    pilots: np.ndarray
    keys: pa.Array

    @classmethod
    def build(cls, keys: pa.Array) -> "PerfectHash":
        """Assign each of n >= 1 distinct keys a unique slot in `range(n)`, independent of input order."""
        hashes, size = hash_keys(keys), len(keys)
        if len(np.unique(hashes, axis=0)) < size:
            raise ValueError("the keys must be distinct")
        bucket_ids = _get_bucket_ids(hashes, size)
        by_bucket = np.argsort(bucket_ids)
        bucket_sizes = np.bincount(bucket_ids)[bucket_ids[by_bucket]]
        pilots = np.zeros(size, np.int32)
        slot_to_key = np.full(size, NOT_FOUND)

        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = by_bucket[bucket_sizes == bucket_size].reshape(-1, bucket_size)
            pilot_candidates = count()
            while len(pending):
                pilots[bucket_ids[pending]] = next(pilot_candidates)
                slots = _get_displaced_slots(
                    hashes[pending], pilots[bucket_ids[pending]], size
                )
                placed = (
                    (np.bincount(slots.ravel())[slots] == 1)
                    & (slot_to_key[slots] == NOT_FOUND)
                ).all(axis=1)
                slot_to_key[slots[placed]] = pending[placed]
                pending = pending[~placed]

        singletons = by_bucket[bucket_sizes == 1]
        free_slots = np.flatnonzero(slot_to_key == NOT_FOUND)
        pilots[bucket_ids[singletons]], slot_to_key[free_slots] = (
            ~free_slots,
            singletons,
        )
        return cls(pilots, keys.take(slot_to_key))

    def slots(self, keys: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or `NOT_FOUND` if it is absent. `hashes` must be `hash_keys(keys)`."""
        pilots = self.pilots[_get_bucket_ids(hashes, len(self.keys))]
        slots = np.where(
            pilots < 0, ~pilots, _get_displaced_slots(hashes, pilots, len(self.keys))
        )
        return np.where(
            pc.equal(self.keys.take(slots), keys).to_numpy(zero_copy_only=False),
            slots,
            NOT_FOUND,
        )


def _get_bucket_ids(hashes: np.ndarray, size: int) -> np.ndarray:
    return (mix64(hashes[..., 0]) % size).astype(np.int64)


def _get_displaced_slots(
    hashes: np.ndarray, pilots: np.ndarray, size: int
) -> np.ndarray:
    return (mix64(hashes[..., 1] + pilots.astype(np.uint64)) % size).astype(np.int64)
