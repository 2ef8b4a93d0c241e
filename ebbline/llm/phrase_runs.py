"""Sorted runs of phrase counts, and their serialization to rows for shuffling.

Each run carries its own sorted dictionary, and a word's id is its index in that dictionary. Runs
therefore merge exactly, with no global vocabulary to build or broadcast.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ebbline.llm.arrays import (
    to_bytes_array,
    binary_array,
    lengths_to_bounds,
    flatten,
    pack,
    run_bounds,
    splitmix64,
    unpack,
)
from ebbline.llm.hat_trie import KEY_WORDS, WORD_BITS, to_keys

RUN_COLUMNS = (
    "n_keys bigint, word_lengths binary, word_bytes binary, ids binary, counts binary"
)


@dataclass(frozen=True)
class Run:
    """Dictionary-encoded phrases and their `counts`.

    `ids` indexes into `words` and has one row per word position in a phrase. The first entry of
    `words` is the empty string, which pads shorter phrases.
    """

    words: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def merged(cls, runs: Sequence["Run"]) -> "Run":
        """Merge `runs` into one sorted run, summing the counts of each phrase."""
        words = pa.concat_arrays([run.words for run in runs]).dictionary_encode()
        word_order = pc.sort_indices(words.dictionary).to_numpy()
        ranks = np.empty(len(word_order), np.int32)
        ranks[word_order] = np.arange(len(ranks))
        split_points = lengths_to_bounds([len(run.words) for run in runs])[1:-1]
        id_maps = np.split(ranks[words.indices.to_numpy()], split_points)
        ids = np.concatenate(
            [id_map.take(run.ids) for id_map, run in zip(id_maps, runs)], axis=1
        )
        if len(ranks) > 1 << WORD_BITS:
            order = np.lexsort(ids[::-1])
        else:
            # Remapping ids preserves each run's order, and the stable sort merges presorted runs.
            order = np.argsort(to_keys(*ids), stable=len(runs) > 1)
        ids = ids.take(order, axis=1)
        group_starts = run_bounds(*ids)[:-1]
        totals = np.add.reduceat(
            np.concatenate([run.counts for run in runs])[order], group_starts
        )
        return cls(
            words.dictionary.take(word_order), ids.take(group_starts, axis=1), totals
        )

    def cut(
        self, prefix_words: int, n_partitions: int, seed: int, max_keys: int
    ) -> Iterator[tuple[int, "Run"]]:
        """Hash-partition the phrases by their first `prefix_words` words.

        Yields (partition id, run) pairs with at most `max_keys` phrases per run. All phrases with
        the same prefix go to the same partition.
        """
        word_hashes = (
            xxhash.xxh64_intdigest(word, seed) for word in to_bytes_array(self.words)
        )
        word_hashes = np.fromiter(word_hashes, np.uint64)
        prefix_hashes = np.uint64(0)
        for position, ids in enumerate(self.ids[:prefix_words]):
            prefix_hashes = prefix_hashes ^ splitmix64(
                word_hashes + np.uint64(position)
            ).take(ids)
        partition_ids = (prefix_hashes % np.uint64(n_partitions)).astype(np.uint16)
        order = np.argsort(partition_ids, stable=True)
        for partition_id, (start, stop) in enumerate(
            pairwise(lengths_to_bounds(np.bincount(partition_ids)).tolist())
        ):
            for offset in range(start, stop, max_keys):
                yield partition_id, self._subset(
                    order[offset : min(offset + max_keys, stop)]
                )

    def _subset(self, indices: np.ndarray) -> "Run":
        ids = self.ids.take(indices, axis=1)
        is_used = np.zeros(len(self.words), bool)
        is_used[0] = is_used[ids] = True
        used_ids = np.flatnonzero(is_used)
        id_map = np.empty(len(self.words), np.int32)
        id_map[used_ids] = np.arange(len(used_ids))
        return Run(self.words.take(used_ids), id_map.take(ids), self.counts[indices])

    def to_row(self) -> dict:
        """Serialize a sorted run to a compressed row with the `RUN_COLUMNS` schema."""
        data, bounds = flatten(self.words)
        return {
            "n_keys": len(self.counts),
            "word_lengths": pack(np.diff(bounds)),
            "word_bytes": pack(data),
            "ids": pack(
                np.concatenate([np.diff(self.ids[0], prepend=0), *self.ids[1:]])
            ),
            "counts": pack(self.counts),
        }

    @classmethod
    def from_row(cls, row: dict) -> "Run":
        """Deserialize a row produced by `to_row`."""
        bounds = lengths_to_bounds(unpack(row["word_lengths"]))
        ids = unpack(row["ids"], np.int32).reshape(KEY_WORDS, -1)
        ids[0] = np.cumsum(ids[0])
        words = binary_array(unpack(row["word_bytes"], np.uint8), bounds)
        return cls(words, ids, unpack(row["counts"]))
