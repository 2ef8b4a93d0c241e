"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many virtual nodes on the ring, and a row maps to the first node at or after the
hash of its key. Each shard is capped at an even share of the rows; overflow moves clockwise to the
next node whose shard has spare capacity (Mirrokni, Thorup and Zadimoghaddam, 2018).

Spark numbers the rows in ring order and counts them per node. The driver uses those counts, whose
number depends only on the ring size, to assign ranges of row numbers to each shard.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.grids import array_literal
from ebbline.functions.names import unique_column_name
from ebbline.llm.frames import count_below
from ebbline.operators.ranking import with_global_row_number

VIRTUAL_NODES = 256


class _ShardRange(NamedTuple):
    """A contiguous range of rows in ring order, starting at `first_row`, assigned to one shard."""

    first_row: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    shards: int,
    *,
    key_col: str = "doc_id",
    id_col: str = "doc_id",
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add a `shard` column and a `slot` column that numbers each shard's rows consecutively from 0.

    Shard row counts differ by at most one. Adding a shard moves roughly that shard's share of the
    rows, plus a few percent of overflow. Rows with equal keys are adjacent and ordered by id, and
    are split only when a shard reaches capacity, so a hot key skews neither shards nor tasks. Null
    keys and ids are treated as ordinary values, and duplicate rows each get a slot. Existing
    `shard` or `slot` columns are overwritten. Empty input returns an empty DataFrame.
    """
    if shards < 1 or virtual_nodes < 1:
        raise ValueError("shards and virtual_nodes must be at least 1")
    node_hashes, node_shards = build_hash_ring(df.sparkSession, shards, virtual_nodes)
    hash_col, row_num_col, range_col = (
        unique_column_name(df, name) for name in ("angle", "number", "run")
    )
    hashed = df.withColumn(hash_col, F.xxhash64(key_col))
    numbered = with_global_row_number(hashed, [hash_col, id_col], row_num_col)

    arc_counts_df = numbered.groupBy(
        count_below(node_hashes, F.col(hash_col)).alias("arc")
    ).count()
    arc_counts = dict(arc_counts_df.collect())
    ranges = _assign_ring_ranges(
        [arc_counts.get(arc, 0) for arc in range(len(node_hashes) + 1)],
        node_shards,
        shards,
    )

    with_range = numbered.withColumn(
        range_col, count_below([r.first_row for r in ranges], F.col(row_num_col)) - 1
    )
    shard = array_literal((r.shard for r in ranges), "int")[F.col(range_col)]
    slot_offset = array_literal(
        (r.first_slot - r.first_row - 1 for r in ranges), "bigint"
    )[F.col(range_col)]
    assigned = with_range.withColumns(
        {"shard": shard, "slot": F.col(row_num_col) + slot_offset}
    )
    return assigned.drop(hash_col, row_num_col, range_col)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet table partitioned by shard.

    A large shard is split across several files, each holding a sorted range of slots.
    """
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def build_hash_ring(
    spark: SparkSession, shards: int, virtual_nodes: int
) -> tuple[list[int], list[int]]:
    """Return the sorted virtual node hashes and their shards. Adding shards only adds nodes."""
    nodes = spark.range(shards * virtual_nodes).select(
        F.xxhash64("id", F.lit("ring")), "id"
    )
    sorted_nodes = sorted(nodes.collect())
    return [node_hash for node_hash, _ in sorted_nodes], [
        node_id // virtual_nodes for _, node_id in sorted_nodes
    ]


def _assign_ring_ranges(
    arc_counts: Sequence[int], node_shards: Sequence[int], shards: int
) -> list[_ShardRange]:
    """Assign each arc's rows to shards. The last arc follows the last node and wraps around.

    Every arc fills its primary shard first, so overflow never displaces a row from its primary shard.
    """
    base_capacity, remainder = divmod(sum(arc_counts), shards)
    capacity = [base_capacity + (shard < remainder) for shard in range(shards)]
    load = [0] * shards
    unassigned = list(arc_counts)
    arc_ends = list(accumulate(arc_counts))
    ranges = []

    def assign_to_node(arc: int, node: int) -> None:
        shard = node_shards[node % len(node_shards)]
        if num_rows := min(unassigned[arc], capacity[shard] - load[shard]):
            ranges.append(
                _ShardRange(arc_ends[arc] - unassigned[arc], shard, load[shard])
            )
            load[shard] += num_rows
            unassigned[arc] -= num_rows

    for arc in range(len(arc_counts)):
        assign_to_node(arc, arc)
    for arc in range(len(arc_counts)):
        node = arc
        while unassigned[arc]:
            node += 1
            assign_to_node(arc, node)
    return sorted(ranges)
