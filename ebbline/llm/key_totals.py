"""Aggregate key counts across the corpus and return the totals to each block containing the key.

A row-based version would need a `groupBy` and a join back, shuffling one row per key in each
direction. Instead, each block's sorted keys are shuffled as compressed slices, one per key range,
and only the totals are returned, in the same order. This costs about seven bytes per key.

Each task aggregates one key range over a group of blocks (the `team` column). With multiple groups,
their partial sums are treated as blocks and aggregated recursively. This bounds the work per task
at any scale and limits skew: even the hottest key appears only once per block in a group.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.arrays import (
    lengths_to_bounds,
    pack,
    run_bounds,
    sort_with_indices,
    unpack,
)
from ebbline.llm.frames import stage_blobs

# Each aggregation level partitions keys into at most 2 ** RANGE_BITS ranges.
RANGE_BITS = 9
# Target task size: roughly this many blocks' worth of keys.
_BLOCKS_PER_TASK = 2

_COUNTS_SCHEMA = "block bigint, range bigint, keys binary, counts binary"
_TOTALS_SCHEMA = "block bigint, range bigint, totals binary, n_distinct bigint"


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress sorted unsigned 64-bit keys."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    """Decode keys compressed by `pack_keys`."""
    return np.cumsum(unpack(packed, np.uint64))


def unpack_totals(slices: list[bytes]) -> np.ndarray:
    """Decompress and concatenate a block's totals, in key order."""
    return np.concatenate([*map(unpack, slices)])


def compute_key_totals(
    counts_df: DataFrame, n_blocks: int, range_bits: int = RANGE_BITS
) -> DataFrame:
    """Sum `counts_df` (`block`, `keys`, `counts`) by key and return each block's `totals`.

    Keys must be uniformly distributed hashes, unique within a block. Summing `n_distinct` over all
    blocks gives the number of keys with a positive total.
    """
    single_range_df = counts_df.withColumn("range", F.lit(0).cast("bigint"))
    return _aggregate_ranges(single_range_df, n_blocks, 0, range_bits).drop("range")


def _aggregate_ranges(
    counts_df: DataFrame, n_blocks: int, depth: int, range_bits: int
) -> DataFrame:
    """Compute totals for rows whose `range` is the `depth`-bit prefix shared by all their keys."""
    split_bits = min(
        range_bits, max(1, ((n_blocks - 1) // _BLOCKS_PER_TASK).bit_length())
    )
    n_groups = max(1, ceil(n_blocks / (_BLOCKS_PER_TASK << split_bits)))
    slices_df = counts_df.mapInArrow(
        partial(_split_by_key_range, depth=depth + split_bits), _COUNTS_SCHEMA
    )
    slices_df = slices_df.withColumn(
        "team", F.pmod(F.xxhash64("block"), F.lit(n_groups))
    )
    if n_groups == 1:
        totals_df = slices_df.groupBy("range").applyInArrow(
            lambda team: _lookup_block_totals(team, None), _TOTALS_SCHEMA
        )
    else:
        grouped = stage_blobs(slices_df).groupBy("range", "team")
        partial_sums_df = grouped.applyInArrow(_sum_group_counts, _COUNTS_SCHEMA)
        global_totals_df = stage_blobs(
            _aggregate_ranges(partial_sums_df, n_groups, depth + split_bits, range_bits)
        )
        totals_df = grouped.cogroup(
            global_totals_df.groupBy("range", "block")
        ).applyInArrow(_lookup_block_totals, _TOTALS_SCHEMA)
    ordered_totals = F.sort_array(F.collect_list(F.struct("range", "totals")))["totals"]
    return totals_df.groupBy(
        "block", F.shiftright("range", split_bits).alias("range")
    ).agg(ordered_totals.alias("totals"), F.sum("n_distinct").alias("n_distinct"))


def _split_by_key_range(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, keys, counts in zip(batch["block"], batch["keys"], batch["counts"]):
            keys, counts = unpack_keys(keys.as_py()), unpack(counts.as_py())
            ranges = (keys >> np.uint64(64 - depth)).view(np.int64)
            bounds = run_bounds(ranges)
            yield pa.record_batch(
                {
                    "block": pa.repeat(block, len(bounds) - 1),
                    "range": ranges[bounds[:-1]],
                    "keys": [
                        pack_keys(keys[start:stop]) for start, stop in pairwise(bounds)
                    ],
                    "counts": [
                        pack(counts[start:stop]) for start, stop in pairwise(bounds)
                    ],
                }
            )


def _merge_group_counts(
    team: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a group's distinct keys, their summed counts, and each block's indices into them."""
    slices = [*map(unpack_keys, team["keys"].to_pylist())]
    keys, sort_order = sort_with_indices(np.concatenate(slices))
    bounds = run_bounds(keys)
    sums = np.diff(
        lengths_to_bounds(unpack_totals(team["counts"].to_pylist())[sort_order])[bounds]
    )
    key_indices = np.empty(len(keys), np.int32)
    key_indices[sort_order] = np.repeat(
        np.arange(len(sums), dtype=np.int32), np.diff(bounds)
    )
    return (
        keys[bounds[:-1]],
        sums,
        np.split(key_indices, lengths_to_bounds([*map(len, slices)])[1:-1]),
    )


def _sum_group_counts(team: pa.Table) -> pa.Table:
    keys, sums, _ = _merge_group_counts(team)
    group_columns = {"block": team["team"][:1], "range": team["range"][:1]}
    return pa.table(group_columns | {"keys": [pack_keys(keys)], "counts": [pack(sums)]})


def _lookup_block_totals(team: pa.Table, overall: pa.Table | None) -> pa.Table:
    """Return each block's totals from `overall` if provided, otherwise from the group's sums."""
    _, totals, indices_by_block = _merge_group_counts(team)
    n_distinct = np.zeros(len(indices_by_block), np.int64)
    n_distinct[0] = np.count_nonzero(totals)
    if overall is not None:
        totals = unpack_totals(overall["totals"][0].as_py())
        n_distinct[0] = overall["n_distinct"][0].as_py()
    result_columns = {
        "totals": [pack(totals[indices]) for indices in indices_by_block],
        "n_distinct": n_distinct,
    }
    return pa.table({"block": team["block"], "range": team["range"]} | result_columns)
