"""Minimal perfect hashing of byte strings using hash and displace (Belazzougui et al., 2009)."""

from collections.abc import Sequence

import numpy as np
import xxhash

from ebbline.llm.arrays import splitmix64


class MinimalPerfectHash:
    """Maps `n` distinct keys to slots 0 to `n - 1` without collisions.

    Unknown keys also map to a slot, so callers must compare against the key assigned to that slot.
    Keys are hashed into buckets. A multi-key bucket stores a seed that maps all its keys to free
    slots; a single-key bucket stores a remaining slot directly, encoded as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes = _hash_keys(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs one or more keys, all distinct")
        self._size = np.uint64(len(keys))
        self._seeds = np.zeros(len(keys), np.int64)
        buckets = (hashes % self._size).astype(np.int64)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupied = np.zeros(len(keys), bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == bucket_size)
            while len(pending):
                self._seeds[buckets[pending]] += 1
                slots = self._displace(hashes[pending], self._seeds[buckets[pending]])
                has_collision = occupied[slots] | (np.bincount(slots)[slots] > 1)
                needs_retry = np.isin(buckets[pending], buckets[pending[has_collision]])
                occupied[slots[~needs_retry]] = True
                pending = pending[needs_retry]
        self._seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)

    def _displace(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (splitmix64(hashes + seeds.view(np.uint64)) % self._size).astype(
            np.int64
        )

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot index for each key."""
        hashes = _hash_keys(keys)
        seeds = self._seeds[hashes % self._size]
        return np.where(seeds < 0, ~seeds, self._displace(hashes, seeds))


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
