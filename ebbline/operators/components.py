"""Connected components of a graph given as a table of edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators.skew import join_salted, lookup_salted
from ebbline.workspace import materialize

# Distributed contraction runs until at most this many edges remain, few enough for a single task.
MAX_TASK_EDGES = 200_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each `node` in the edges (`left`, `right`) with a representative of its `component`.

    Nodes are strings or integers. Nodes that have only self-loops are omitted.

    Each iteration merges every node into the neighbor with the smallest hash, which shrinks the
    graph by a constant fraction regardless of its diameter (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Salted joins spread the edges of high-degree nodes across
    tasks.
    """
    edges = _deduplicate_edges(edges)
    leader_mappings = []
    while edges.count() > max_task_edges:
        leader_mappings.append(_select_leaders(edges, salt=len(leader_mappings)))
        left_contracted = materialize(
            _contract_edges(edges, leader_mappings[-1], "left", "right")
        )
        edges = _deduplicate_edges(
            _contract_edges(left_contracted, leader_mappings[-1], "right", "left")
        )

    node_type = edges.schema["left"].dataType.simpleString()
    labels = edges.coalesce(1).mapInArrow(
        _label_components, f"node {node_type}, component {node_type}"
    )
    for leaders in reversed(leader_mappings):
        joined = lookup_salted(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "node"
        )
        labels = materialize(
            joined.select("node", F.coalesce("component", "leader").alias("component"))
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return materialize(
        edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, endpoint: str, other_endpoint: str
) -> DataFrame:
    """Replace one `endpoint` of each edge with its leader and deduplicate the result."""
    joined = join_salted(
        edges, leaders.withColumnRenamed("node", endpoint), [endpoint], other_endpoint
    )
    return joined.select(F.col("leader").alias(endpoint), other_endpoint).distinct()


def _select_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node to its leader: the node with the smallest hash among itself and its neighbors."""
    left, right = (
        F.struct(
            F.xxhash64(endpoint, F.lit(salt)).alias("rank"),
            F.col(endpoint).alias("leader"),
        )
        for endpoint in ("left", "right")
    )
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.least(left, right).alias("offer"),
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = [
            batch[endpoint] for endpoint in ("left", "right") for batch in batches
        ]
        encoded = pa.concat_arrays(endpoints).dictionary_encode()
        nodes = encoded.dictionary
        roots = find_component_roots(
            len(nodes), *np.split(encoded.indices.to_numpy(), 2)
        )
        yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's component, for an in-memory graph indexed from 0."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
