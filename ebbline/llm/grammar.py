"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from ebbline.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    flatten,
    splitmix64,
    sort_with_indices,
)

# A rule is stored as two symbols and a length, so it only saves space with four or more uses.
MIN_PAIR_COUNT = 4


@dataclass(frozen=True)
class Grammar:
    """A compressed `sequence` of symbols and the rules that expand it to token ids.

    Symbols below `terminals` are token ids. Symbol `terminals + r` stands for the symbols `left[r]`
    and `right[r]`, and expands to `lengths[r]` ids.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _spans(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    @cached_property
    def _bounds(self) -> np.ndarray:
        return lengths_to_bounds(self._spans[self.sequence])

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in `[start, stop)`, expanding only the symbols that overlap the range."""
        if not 0 <= start <= stop <= self._bounds[-1]:
            raise IndexError(f"{start} to {stop} is not within {self._bounds[-1]} ids")
        first_idx = np.searchsorted(self._bounds, start, side="right") - 1
        symbols = self.sequence[first_idx : np.searchsorted(self._bounds, stop)]
        is_used = np.zeros(len(self._spans), bool)
        is_used[symbols] = True
        ids, _ = flatten(self._expansions(is_used).take(symbols), np.uint32)
        return ids[start - self._bounds[first_idx] : stop - self._bounds[first_idx]]

    def _expansions(self, is_used: np.ndarray) -> pa.Array:
        """Expand each used symbol to ids. Expansion lengths give the offsets of a rule's halves."""
        bounds = lengths_to_bounds(self._spans * is_used)
        ids = np.empty(bounds[-1], np.uint32)
        symbols = np.flatnonzero(is_used)
        offsets = bounds[symbols]
        while len(symbols):
            is_terminal = symbols < self.terminals
            ids[offsets.compress(is_terminal)] = symbols.compress(is_terminal)
            rules = symbols.compress(~is_terminal) - self.terminals
            offsets = offsets.compress(~is_terminal)
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            offsets = np.concatenate([offsets, offsets + self._spans[left]])
        return binary_array(ids, bounds)


def compress(ids: np.ndarray, min_count: int = MIN_PAIR_COUNT) -> Grammar:
    """Replace pairs that occur at least `min_count` times with new symbols until none remain.

    Each pass handles all pairs that are frequent at its start, the most frequent first. Only pairs
    adjacent to a new symbol can have become frequent, so the next pass counts only those.
    """
    terminals = int(ids.max(initial=0)) + 1
    sequence = ids.astype(np.int32)
    symbol_lengths = np.ones(terminals, np.int64)
    left_chunks = [np.empty(0, np.int64)]
    right_chunks = [np.empty(0, np.int64)]
    candidates = np.arange(len(ids) - 1)
    while True:
        pairs, ranks = _rank_pairs(sequence, candidates, len(symbol_lengths), min_count)
        if not len(pairs):
            rules = np.concatenate(left_chunks), np.concatenate(right_chunks)
            return Grammar(terminals, *rules, symbol_lengths[terminals:], sequence)
        selected = _resolve_overlaps(candidates, ranks)
        pair_idx = ranks.take(selected).astype(np.int64) - 1
        is_repeated = np.bincount(pair_idx, minlength=len(pairs)) >= 2
        new_symbols = (
            len(symbol_lengths) - 1 + np.cumsum(is_repeated, dtype=np.int32)
        ) * is_repeated
        replacements = new_symbols.take(pair_idx)
        positions = candidates.take(selected.compress(replacements > 0))
        sequence[positions] = replacements.compress(replacements > 0)
        sequence, candidates = _compact_sequence(sequence, positions)

        left, right = np.divmod(pairs[is_repeated], len(symbol_lengths))
        left_chunks.append(left)
        right_chunks.append(right)
        symbol_lengths = np.concatenate(
            [symbol_lengths, symbol_lengths[left] + symbol_lengths[right]]
        )


def _rank_pairs(
    sequence: np.ndarray, candidates: np.ndarray, n_symbols: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs by ascending count, and the rank of each candidate's pair.

    Ranks start at 1. Candidates whose pair is not frequent get rank 0.
    """
    codes = sequence.take(candidates) * np.int64(n_symbols)
    codes += sequence[1:].take(candidates)
    representatives = _find_representatives(codes)
    counts = np.bincount(representatives)
    frequent_idx = np.flatnonzero(counts >= min_count)
    # Break ties by hash: with monotonic ranks, overlaps would be resolved only one per iteration.
    tie_break = (splitmix64(codes[frequent_idx].view(np.uint64)) >> np.uint64(48)).view(
        np.int64
    )
    _, frequent_idx = sort_with_indices(
        counts[frequent_idx] << 16 | tie_break, frequent_idx
    )
    ranks = np.zeros(len(codes), np.int32)
    ranks[frequent_idx] = np.arange(1, len(frequent_idx) + 1)
    return codes[frequent_idx], ranks.take(representatives)


def _find_representatives(codes: np.ndarray) -> np.ndarray:
    """Map each code to the index of one representative occurrence of that code.

    Every occurrence writes its index into a hash table. Codes overwritten in a collision are
    rehashed and retried.
    """
    bits = len(codes).bit_length()
    slots = codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    slots >>= np.uint64(64 - bits)
    table = np.empty(1 << bits, np.int32)
    table[slots.view(np.int64)] = np.arange(len(codes), dtype=np.int32)
    representatives = table.take(slots.view(np.int64)).astype(np.int64)
    if len(collisions := np.flatnonzero(codes.take(representatives) != codes)):
        representatives[collisions] = collisions[
            _find_representatives(splitmix64(codes[collisions].view(np.uint64)))
        ]
    return representatives


def _resolve_overlaps(candidates: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the indices of non-overlapping ranked candidates, greedily preferring higher ranks.

    In a run of one symbol all ranks are equal, so every other candidate is selected.
    """
    priority = 2 * ranks
    priority[::2] += 1
    overlaps = np.diff(candidates) == 1
    next_is_higher = priority[1:] > priority[:-1]
    blocked_by_next = overlaps & next_is_higher
    blocked_by_previous = overlaps & ~next_is_higher
    pending = ranks > 0
    selected = np.zeros(len(ranks), bool)
    while pending.any():
        is_local_max = pending.copy()
        is_local_max[:-1] &= ~(blocked_by_next & pending[1:])
        is_local_max[1:] &= ~(blocked_by_previous & pending[:-1])
        selected |= is_local_max
        pending &= ~is_local_max
        pending[:-1] &= ~(overlaps & is_local_max[1:])
        pending[1:] &= ~(overlaps & is_local_max[:-1])
    return np.flatnonzero(selected)


def _compact_sequence(
    sequence: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Remove the symbol after each of the ascending `positions`.

    Returns the compacted sequence and the start indices of the pairs that contain a new symbol.
    """
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:][positions] = False
    is_new_symbol = np.zeros(len(sequence) - len(positions), bool)
    is_new_symbol[positions - np.arange(len(positions))] = True
    return sequence[keep_mask], np.flatnonzero(is_new_symbol[:-1] | is_new_symbol[1:])
