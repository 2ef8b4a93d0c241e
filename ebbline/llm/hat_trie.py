"""A HAT-trie for counting phrases within a single task (Askitis and Sinha, 2007).

A phrase is encoded as an integer key that packs up to three word ids, with the first in the highest
bits and 0 for a missing word. Keys are stored in small hash tables (containers), each covering a
range of a trie node's children. A container that grows too large bursts: its range is split, and
any word that prefixes many keys gets its own node, which branches on the next word. The trie is
therefore deep only below frequent words, and the table being updated stays in the CPU cache.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from ebbline.llm.arrays import run_bounds

KEY_WORDS = 3
WORD_BITS = 21
BURST_KEYS = 40_000

_SHIFTS = tuple(WORD_BITS * position for position in reversed(range(KEY_WORDS)))
_EMPTY_SLOT = 0


def to_keys(*ids: np.ndarray) -> np.ndarray:
    """Pack the ids of each phrase's first, second and third words into an integer key."""
    return sum(
        word_ids.astype(np.int64) << shift for word_ids, shift in zip(ids, _SHIFTS)
    )


def to_ids(keys: np.ndarray) -> np.ndarray:
    """Unpack keys into word ids, with one row per word position. The inverse of `to_keys`."""
    return np.array(
        [(keys >> shift & (1 << WORD_BITS) - 1).astype(np.int32) for shift in _SHIFTS]
    )


class HatTrie:
    """A counter for positive keys. A container bursts once it has more than `burst_keys` keys."""

    def __init__(self, burst_keys: int = BURST_KEYS) -> None:
        self._root = _Node(0, 0, max(burst_keys, 2))

    def __len__(self) -> int:
        return sum(container.size for container in self._root.containers())

    def add(self, keys: np.ndarray) -> None:
        """Count a batch of keys, sorting them so that each container receives a single slice."""
        keys = np.sort(keys)
        bounds = run_bounds(keys)
        self._root.add(keys[bounds[:-1]], np.diff(bounds))

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys and their counts, in container order."""
        keys, counts = zip(
            *(container.items() for container in self._root.containers())
        )
        return np.concatenate(keys), np.concatenate(counts)

    def depth(self) -> int:
        """Return the number of nodes on the longest path."""
        return self._root.depth()


class _Container:
    """A hash table with linear probing. Keys are added in batches and must be distinct per batch."""

    def __init__(self) -> None:
        self._allocate(1)

    def _allocate(self, n_keys: int) -> None:
        self._bits, self.size = (n_keys * 3 // 2).bit_length(), 0
        self._keys, self._counts = np.zeros((2, 1 << self._bits), np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        if (self.size + len(keys)) * 3 // 2 >= len(self._keys):
            existing_items = self.items()
            self._allocate(self.size + len(keys))
            self._insert(*existing_items)
        self._insert(keys, counts)

    def _insert(self, keys: np.ndarray, counts: np.ndarray) -> None:
        hashes = (keys ^ keys >> 29).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        slots = (hashes >> np.uint64(64 - self._bits)).view(np.int64)
        while len(keys):
            # If keys collide on an empty slot, the last write wins and the rest probe the next slot.
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            is_match = self._keys[slots] == keys
            self._counts[slots[is_match]] += counts[is_match]
            self.size += int(np.count_nonzero(is_match & is_empty))
            pending = np.flatnonzero(~is_match)
            keys = keys[pending]
            counts = counts[pending]
            slots = slots[pending] + 1 & len(self._keys) - 1

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        occupied_slots = np.flatnonzero(self._keys != _EMPTY_SLOT)
        return self._keys[occupied_slots], self._counts[occupied_slots]


class _Node:
    """A trie node that branches on the word at `position`.

    Each child covers the key range from its start key up to the next child's start key.
    """

    def __init__(self, position: int, first_key: int, burst_keys: int) -> None:
        self._place = position
        self._burst_keys = burst_keys
        self._starts = [first_key]
        self._children = [_Container()]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        bounds = [*np.searchsorted(keys, self._starts), len(keys)]
        # Iterate in reverse, because a burst inserts children and shifts the later indices.
        for index, (start, stop) in reversed([*enumerate(pairwise(bounds))]):
            if start < stop:
                child = self._children[index]
                child.add(keys[start:stop], counts[start:stop])
                if isinstance(child, _Container) and child.size > self._burst_keys:
                    self._burst(index)

    def _burst(self, index: int) -> None:
        keys, counts = self._children[index].items()
        order = np.argsort(keys)
        target_size = self._burst_keys // 2
        shift = _SHIFTS[self._place]
        keys, counts = keys[order], counts[order]
        prefixes = keys >> shift << shift
        bounds = run_bounds(prefixes)
        hot_prefixes = set(
            prefixes[bounds[:-1][np.diff(bounds) > target_size]].tolist()
        )
        split_keys = {
            *prefixes[target_size::target_size].tolist(),
            *hot_prefixes,
            *(start + (1 << shift) for start in hot_prefixes),
        }
        end = self._starts[index + 1] if index + 1 < len(self._starts) else 1 << 63
        starts = sorted(
            {self._starts[index], *(key for key in split_keys if key < end)}
        )
        self._starts[index : index + 1] = starts
        self._children[index : index + 1] = [
            (
                _Node(self._place + 1, start, self._burst_keys)
                if start in hot_prefixes
                else _Container()
            )
            for start in starts
        ]
        self.add(keys, counts)

    def containers(self) -> Iterator[_Container]:
        for child in self._children:
            yield from child.containers() if isinstance(child, _Node) else [child]

    def depth(self) -> int:
        nodes = (child for child in self._children if isinstance(child, _Node))
        return 1 + max((node.depth() for node in nodes), default=0)
