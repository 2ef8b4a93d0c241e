"""A self-join of 64-bit codes by Hamming distance, using a binary trie.

The trie is traversed in pairs of nodes. A pair and all its descendants are pruned as soon as the
Hamming distance between the two prefixes exceeds the budget.

Spark traverses the top levels as a DataFrame of node pairs, descending further wherever a node has
too many codes. Each remaining pair of subtries, both of bounded size, is then traversed to its
leaves in a single task.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.operators.components import find_component_roots
from ebbline.workspace import stage

MAX_SUBTRIE = 1 << 18
# Spark descends this many levels at once, so a pair of nodes has at most 256 pairs of children.
_STRIDE = 4
# Approximate number of node pairs that a task holds in memory per trie level.
_MAX_FRONTIER_SIZE = 1 << 15


def find_spanning_edges(
    codes: DataFrame, budget: int, max_subtrie: int = MAX_SUBTRIE
) -> DataFrame:
    """Return edges (`left`, `right`) between the distinct values of the `code` column.

    Two codes are in the same connected component if and only if a chain of codes joins them with a
    Hamming distance of at most `budget` per step. Redundant edges may be omitted.
    """
    if budget < 0 or max_subtrie < 1:
        raise ValueError(
            "the budget must not be negative, and a subtrie must hold a code"
        )
    subtries, pairs = _traverse_top_levels(codes, budget, max_subtrie)
    for side in ("a", "b"):
        pairs = pairs.join(subtries.toDF(side, f"codes_{side}"), side)
    tasks = pairs.select(
        "codes_a", F.when(F.col("a") != F.col("b"), F.col("codes_b")).alias("b")
    )
    return tasks.mapInArrow(
        partial(_link_subtries, budget=budget), "left bigint, right bigint"
    )


def _node_at_depth(code: Column, depth: int) -> Column:
    """Return the trie node of `code` at `depth`, as its prefix bits (`path`) and their `mask`."""
    mask = F.lit(-1 << (64 - depth) if depth else 0).cast("bigint")
    return F.struct(code.bitwiseAND(mask).alias("path"), mask.alias("mask"))


def _traverse_top_levels(
    codes: DataFrame, budget: int, max_subtrie: int
) -> tuple[DataFrame, DataFrame]:
    """Return the subtries (`node`, `codes`) and the subtrie pairs (`a`, `b`) within `budget`."""
    root = _node_at_depth(F.col("id"), 0)
    pairs = codes.sparkSession.range(1, numPartitions=1).select(
        root.alias("a"), root.alias("b")
    )
    assigned_dfs = []
    for depth in range(_STRIDE, 65, _STRIDE):
        codes = codes.select("code", _node_at_depth(F.col("code"), depth).alias("node"))
        node_counts = stage(codes.groupBy("node").count())
        children = node_counts.select(
            _node_at_depth(F.col("node.path"), depth - _STRIDE), "node"
        )
        pairs = _expand_node_pairs(pairs, children, budget)
        oversized_nodes = node_counts.filter(F.col("count") > max_subtrie)
        if oversized_nodes.isEmpty():
            assigned_dfs.append(codes)
            break
        assigned_dfs.append(codes.join(oversized_nodes, "node", "left_anti"))
        codes = stage(codes.join(oversized_nodes, "node", "left_semi"))
        pairs = stage(pairs)
    # An explicit partition count stops AQE from coalescing these small but CPU-heavy partitions.
    n_partitions = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    subtrie_codes = reduce(DataFrame.unionByName, assigned_dfs).repartition(
        n_partitions, "node"
    )
    return subtrie_codes.groupBy("node").agg(F.collect_list("code")), pairs


def _expand_node_pairs(pairs: DataFrame, children: DataFrame, budget: int) -> DataFrame:
    """Replace each node with its children, if any, and prune mirrored and over-budget pairs."""
    pairs = pairs.withColumn("same", F.col("a") == F.col("b"))
    for side in ("a", "b"):
        joined = pairs.join(children.toDF(side, "child"), side, "left")
        pairs = joined.withColumn(side, F.coalesce("child", side)).drop("child")
    common_mask = F.col("a.mask").bitwiseAND(F.col("b.mask"))
    distance = F.bit_count(
        F.col("a.path").bitwiseXOR(F.col("b.path")).bitwiseAND(common_mask)
    )
    is_mirrored = F.col("same") & (F.col("a") > F.col("b"))
    return pairs.filter((distance <= budget) & ~is_mirrored).select("a", "b")


def _link_subtries(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for codes_a, codes_b in zip(*batch.columns):
            code_arrays = [
                side.values.to_numpy() for side in (codes_a, codes_b) if side.is_valid
            ]
            codes = np.sort(np.concatenate(code_arrays).view(np.uint64))
            roots = np.arange(len(codes))
            for left, right in find_close_pairs(
                codes, budget, across_root=codes_b.is_valid
            ):
                left, right = roots[left], roots[right]
                if (left != right).any():
                    roots = find_component_roots(len(codes), left, right)[roots]
            non_root_idx = np.flatnonzero(roots != np.arange(len(codes)))
            signed_codes = codes.view(np.int64)
            yield pa.record_batch(
                {
                    "left": signed_codes[non_root_idx],
                    "right": signed_codes[roots[non_root_idx]],
                }
            )


def find_close_pairs(
    codes: np.ndarray, budget: int, across_root: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all codes within Hamming distance `budget` of each other.

    `codes` must be sorted and distinct. With `across_root`, only pairs with one code in each half
    of the trie are searched.
    """
    first_idx, suffix_mask, left_child = _build_trie(codes)
    path = codes[first_idx]
    start_nodes = left_child[:1] if across_root else left_child[suffix_mask > 0]
    stack = [(start_nodes, start_nodes + 1)]
    while stack:
        a, b = stack.pop()
        if len(a) > _MAX_FRONTIER_SIZE:
            stack.extend(zip(np.array_split(a, 2), np.array_split(b, 2)))
            continue
        mask_a, mask_b = suffix_mask[a], suffix_mask[b]
        combined_mask = mask_a | mask_b
        within_budget = np.bitwise_count((path[a] ^ path[b]) & ~combined_mask) <= budget
        if (is_match := within_budget & (combined_mask == 0)).any():
            yield first_idx[a[is_match]], first_idx[b[is_match]]
        if (should_expand := within_budget & ~is_match).any():
            shallower = np.where(mask_a >= mask_b, a, b)
            deeper = (a + b - shallower).compress(should_expand)
            children = left_child[shallower.compress(should_expand)]
            stack.append((np.concatenate([children, children + 1]), np.tile(deeper, 2)))


def _build_trie(codes: np.ndarray) -> list[np.ndarray]:
    """Build the path-compressed trie of sorted, distinct codes, with the root as node 0.

    Returns three per-node arrays: the index of the node's first code, the mask of the bits after
    its common prefix (0 for a leaf), and its left child. The right child is the left child plus 1.
    """
    levels = []
    low = np.array([0])
    high = np.array([len(codes)])
    n_nodes = 1
    while len(low):
        suffix_mask = codes[low] ^ codes[high - 1]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> np.uint64(shift)
        is_internal = suffix_mask > 0
        levels.append((low, suffix_mask, n_nodes + 2 * (np.cumsum(is_internal) - 1)))
        low, high = low[is_internal], high[is_internal]
        middle = np.searchsorted(
            codes, codes[high - 1] & ~(suffix_mask[is_internal] >> np.uint64(1))
        )
        low = np.column_stack([low, middle]).ravel()
        high = np.column_stack([middle, high]).ravel()
        n_nodes += len(low)
    return [np.concatenate(column) for column in zip(*levels)]
