"""Approximate nearest-neighbor search for stocks with similar recent chart shapes."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.numeric import TOLERANCE, fraction_true
from ebbline.operators.ranking import with_global_row_number
from ebbline.operators.skew import join_skewed
from ebbline.workspace import stage

BLOCK_SHAPES = 256
TARGET_RECALL = 0.9
MAX_PASSES = 64

_HASH_TABLES_PER_PASS = 4
_HASH_BITS = 40
_RECALL_SAMPLE_SIZE = 400
_NEIGHBOR_SCHEMA = "ticker string, neighbor string, distance double"


def build_chart_shapes(bars: DataFrame, length: int = 60) -> DataFrame:
    """Return each ticker's last `length` closes in one lookback as a z-score normalized `shape`.

    Tickers with fewer closes, or with a constant close, are dropped.
    """
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("date"))
    closes = F.sort_array(F.collect_list(F.struct("date", "close")))["close"]
    z_scores = F.transform(
        "closes", lambda close: (close - F.col("mean")) / F.col("deviation")
    )
    return (
        bars.filter(F.col("close").isNotNull())
        .withColumn("age", F.row_number().over(newest_first))
        .filter(F.col("age") <= length)
        .groupBy("ticker")
        .agg(
            closes.alias("closes"),
            F.avg("close").alias("mean"),
            F.stddev_pop("close").alias("deviation"),
        )
        .filter((F.size("closes") == length) & (F.col("deviation") > 0))
        .select("ticker", z_scores.alias("shape"))
    )


def find_nearest_shapes(
    shapes: DataFrame,
    k: int = 5,
    block_shapes: int = BLOCK_SHAPES,
    target_recall: float = TARGET_RECALL,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Find each ticker's approximate `k` nearest neighbors, with their exact Euclidean `distance`.

    Tickers are sorted by a random-hyperplane locality-sensitive hash (LSH), which puts similar
    shapes close together, and searched within blocks of that order. Blocks are split by row number,
    so they stay balanced even if many shapes are identical. Later passes add new hash tables and
    two-hop neighbors, until an exact search for a sample of tickers confirms `target_recall`. Each
    pass takes linear work, and the number of passes grows slowly with the number of tickers.
    Raises `RuntimeError` if the target is not reached within `max_passes`.
    """
    if block_shapes < 2 * (k + 1):
        raise ValueError(
            f"blocks of {block_shapes} shapes are too small for {k} neighbors"
        )
    shapes = stage(shapes)
    num_shapes = max(shapes.count(), 1)
    radii = stage(_sample_exact_radii(shapes, k))
    top_k = recall = None
    for pass_no in range(max_passes):
        candidates = _search_blocks(
            _assign_blocks(shapes, num_shapes, block_shapes, seed=pass_no), k
        )
        if top_k is not None:
            candidates = candidates.union(top_k.drop("place")).union(
                _find_two_hop_neighbors(top_k, shapes)
            )
        top_k = stage(_select_top_neighbors(candidates, k))
        is_true_neighbor = F.col("distance") <= F.col("radius") + TOLERANCE
        recall = (
            top_k.join(radii, "ticker").agg(fraction_true(is_true_neighbor)).first()[0]
        )
        if recall is None or recall >= target_recall:
            return top_k
    raise RuntimeError(
        f"the shape search ended at a recall of {recall}, short of {target_recall}"
    )


def _find_two_hop_neighbors(top_k: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute distances to each ticker's two-hop neighbors. Popular neighbors can skew the joins."""
    edges = top_k.select("ticker", "neighbor")
    first_hops = edges.toDF("ticker", "via")
    second_hops = edges.toDF("via", "neighbor")
    paths = join_skewed(first_hops, second_hops, ["via"], "ticker")
    pairs = (
        paths.filter(F.col("ticker") != F.col("neighbor"))
        .select(*edges.columns)
        .distinct()
    )
    diffs = F.zip_with("shape", "other", lambda x, y: x - y)
    distance = F.sqrt(
        F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    return (
        join_skewed(pairs, shapes.toDF("neighbor", "other"), ["neighbor"], "ticker")
        .join(shapes, "ticker")
        .select("ticker", "neighbor", distance.alias("distance"))
    )


def _assign_blocks(
    shapes: DataFrame, num_shapes: int, block_shapes: int, seed: int
) -> DataFrame:
    """Return one row per shape and hash table, with the shape's `block` in that table."""

    @F.arrow_udf("array<bigint>")
    def compute_lsh_codes(shape: pa.Array) -> pa.Array:
        vectors = _shapes_to_matrix(shape)
        size = (vectors.shape[1], _HASH_TABLES_PER_PASS, _HASH_BITS)
        sign_bits = (
            np.tensordot(vectors, np.random.default_rng(seed).normal(size=size), 1) > 0
        )
        return pa.array(list(sign_bits @ (1 << np.arange(_HASH_BITS))))

    hashed = shapes.withColumn("codes", compute_lsh_codes("shape")).select(
        "ticker", F.posexplode_outer("codes").alias("order", "code")
    )
    # Every hash table has exactly `num_shapes` rows, so no block spans two tables.
    scaled_position = (F.col("position") - 1) * math.ceil(num_shapes / block_shapes)
    block = F.call_function("div", scaled_position, F.lit(num_shapes))
    numbered = with_global_row_number(hashed, ["order", "code", "ticker"], "position")
    return numbered.select("ticker", block.alias("block")).join(shapes, "ticker")


def _search_blocks(shapes: DataFrame, k: int) -> DataFrame:
    def search(block: pa.Table) -> pa.Table:
        return _brute_force_knn(block, block, k)

    return shapes.groupBy("block").applyInArrow(search, _NEIGHBOR_SCHEMA)


def _select_top_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy("distance", "neighbor")
    )
    return (
        candidates.repartition("ticker")
        .groupBy("ticker", "neighbor")
        .agg(F.min("distance").alias("distance"))
        .select("ticker", rank.alias("place"), "neighbor", "distance")
        .filter(F.col("place") <= k)
    )


def _sample_exact_radii(shapes: DataFrame, k: int) -> DataFrame:
    """Compute the exact distance to the k-th nearest neighbor for a fixed-size sample of tickers."""
    sample = shapes.orderBy(F.xxhash64("ticker")).limit(_RECALL_SAMPLE_SIZE).toArrow()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _brute_force_knn(sample, pa.table(batch), k).to_batches()

    nearest = _select_top_neighbors(shapes.mapInArrow(search, _NEIGHBOR_SCHEMA), k)
    return nearest.groupBy("ticker").agg(F.max("distance").alias("radius"))


def _shapes_to_matrix(shapes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(shapes).to_numpy().reshape(len(shapes), -1)


def _brute_force_knn(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return at least the `k` nearest `candidates` for each query, excluding self-matches."""
    query_matrix = _shapes_to_matrix(queries["shape"])
    candidate_matrix = _shapes_to_matrix(candidates["shape"])
    top_n = min(k + 1, len(candidate_matrix))
    # All shape vectors have the same norm, so the nearest have the largest dot products.
    candidate_idx = np.argpartition(query_matrix @ candidate_matrix.T, -top_n, axis=1)[
        :, -top_n:
    ].ravel()
    query_idx = np.repeat(np.arange(len(query_matrix)), top_n)
    pairs = pa.table(
        {
            "ticker": queries["ticker"].take(query_idx),
            "neighbor": candidates["ticker"].take(candidate_idx),
            "distance": np.linalg.norm(
                query_matrix[query_idx] - candidate_matrix[candidate_idx], axis=1
            ),
        }
    )
    return pairs.filter(pc.not_equal(pairs["ticker"], pairs["neighbor"]))
