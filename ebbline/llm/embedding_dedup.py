"""Near-duplicate detection for vectors by cosine similarity, using a product-quantised index.

Exact duplicates are collapsed into one node. Each node is encoded in the inverted list of its
nearest centroid and probes every list whose boundary is within a margin of it. In each list, lookup
tables give its approximate distance to every encoded member. The member's quantisation error bounds
the error of that distance, so this step has no false negatives, and the few remaining candidates
are reranked by exact cosine similarity.

A margin of half the maximum link distance finds every link, but for high-dimensional vectors it
probes nearly all lists. The margin is therefore the smallest that reaches the target recall, as
measured against brute force.

Large lists are split into blocks, and each pair of blocks (a tile) is compared separately. A task
emits per-node link counts and a spanning forest rather than the matching pairs.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from ebbline.llm.arrays import binary_array, lengths_to_bounds, flatten
from ebbline.llm.quantizer import (
    Quantizer,
    fit_quantizer,
    lossless_margin,
    l2_normalize,
)
from ebbline.operators.components import connected_components, find_component_roots
from ebbline.operators.skew import join_skewed, lookup_salted, with_group_totals
from ebbline.workspace import stage

MIN_COSINE = 0.93
RECALL = 0.99
SAMPLE_SIZE = 32_768
BLOCK_SIZE = 2048
AUDIT_QUERIES = 1024
_SAMPLE_PER_LIST = 8
_MARGIN_STEPS = 128


def find_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    sample_size: int = SAMPLE_SIZE,
    block_size: int = BLOCK_SIZE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (smallest reachable id) and `kept` for each row.

    Two rows are linked if their vectors have the same dimension and a cosine similarity of at least
    `min_cosine`, and their `label_col`, when given, is equal and not null. Vectors that are null,
    empty or zero, or that contain a null or non-finite element, are never linked.

    The index is trained on at most `sample_size` distinct vectors and then populated with all
    vectors. It has up to `sample_size / 8` lists, so increase the sample for labels with more than
    10^7 vectors. `AUDIT_QUERIES` sampled vectors are compared with all vectors by brute force, and
    enough lists are probed to find the fraction `recall` of their links. A `recall` of 1 finds
    every link.

    Duplicate rows are linked to each other. A row with a null id can be linked, but never supplies
    a `component_id` and is not kept. Other columns are ignored. Empty input returns empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall <= 1):
        raise ValueError("min_cosine and recall must be above 0 and at most 1")
    keyed_df = _add_vector_keys(vectors, id_col, vector_col, label_col)
    node_aggs = F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    nodes = (
        keyed_df.filter(F.col("key").isNotNull())
        .groupBy("key", "scope", "vector")
        .agg(*node_aggs)
    )
    nodes = stage(nodes.withColumn("node", F.monotonically_increasing_id()))

    quantizer = _fit_calibrated_quantizer(nodes, min_cosine, recall, sample_size)
    dtype = (
        np.float32
        if nodes.schema["vector"].dataType.elementType == FloatType()
        else np.float64
    )
    tiles = _build_tiles(nodes, quantizer, block_size, dtype)
    matches = stage(
        tiles.groupBy("scope", "list", "coded", "querying").applyInArrow(
            lambda tile: _search_tile(tile, quantizer, min_cosine, dtype),
            "node bigint, links bigint, root bigint",
        )
    )

    components = connected_components(
        matches.select("node", "root").toDF("left", "right")
    )
    link_counts = (
        matches.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    summary = nodes.join(link_counts, "node", "left").select(
        "key",
        "first_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    min_id_agg = {"component_id": (F.min("first_id"), F.min)}
    groups = with_group_totals(
        stage(summary.filter("n_links > 0")), ["component"], "key", min_id_agg
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_salted(
        stage(keyed_df.select("vec_id", "key")), groups, ["key"], "vec_id"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (F.col("vec_id") == component_id).eqNullSafe(True).alias("kept"),
    )


def _add_vector_keys(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Return `vec_id`, `vector`, its comparison `scope` and a 128-bit `key` (null if invalid)."""
    label = F.col(label_col).cast("string") if label_col else F.lit("")
    scoped_df = vectors.select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.concat(F.array_size(vector_col), F.lit(":"), label).alias("scope"),
        F.col(vector_col).alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("scope").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    key = F.struct(F.xxhash64("scope", "vector"), F.xxhash64("vector", "scope"))
    return scoped_df.withColumn("key", F.when(is_valid, key))


def _fit_calibrated_quantizer(
    nodes: DataFrame, min_cosine: float, recall: float, sample_size: int
) -> Quantizer:
    scope_sizes = nodes.groupBy("scope").count()
    n_nodes, max_scope_size = scope_sizes.agg(F.sum("count"), F.max("count")).first()
    if not n_nodes:
        return fit_quantizer(np.ones((1, 1)), 1, min_cosine, recall)
    key_hash = F.xxhash64("key")
    sampled_df = nodes.filter(F.pmod(key_hash, F.lit(n_nodes)) < sample_size)
    sample = (
        sampled_df.orderBy(key_hash)
        .limit(sample_size)
        .select("node", "scope", "vector")
        .toArrow()
    )
    unit_vectors = l2_normalize(
        _to_vector_matrix(max(_split_by_dimension(sample), key=len))
    )
    n_lists = max(1, min(isqrt(max_scope_size), len(unit_vectors) // _SAMPLE_PER_LIST))
    quantizer = fit_quantizer(unit_vectors, n_lists, min_cosine, recall)
    if recall == 1 or n_lists == 1:
        return quantizer
    margins = np.linspace(0, lossless_margin(min_cosine), _MARGIN_STEPS)
    recalls = _estimate_recall(
        nodes, sample[:AUDIT_QUERIES], quantizer, min_cosine, margins
    )
    # The queries are only a sample, so allow half the permitted miss rate to cover sampling error.
    required_margin = margins[np.argmax(recalls >= (1 + recall) / 2)]
    return replace(quantizer, margin=max(quantizer.margin, required_margin))


def _estimate_recall(
    nodes: DataFrame,
    queries: pa.Table,
    quantizer: Quantizer,
    min_cosine: float,
    margins: np.ndarray,
) -> np.ndarray:
    """Estimate the recall at each of `margins` against the brute-force links of `queries`.

    Returns the lower of the micro average (over all links) and the macro average (over queries that
    have links), so that large clusters and isolated pairs cannot mask each other's misses.
    """
    query_groups = [
        (
            group["node"].to_numpy(),
            group["scope"].to_pylist(),
            l2_normalize(_to_vector_matrix(group)),
        )
        for group in _split_by_dimension(queries)
    ]
    queries_by_dim = {
        vectors.shape[1]: (ids, scopes, vectors)
        for ids, scopes, vectors in query_groups
    }

    def count_links_by_margin(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            block_vectors = l2_normalize(_to_vector_matrix(block))
            if block_vectors.shape[1] not in queries_by_dim:
                continue
            ids, scopes, query_vectors = queries_by_dim[block_vectors.shape[1]]
            scope_codes = (
                pa.array(scopes + block["scope"].to_pylist())
                .dictionary_encode()
                .indices
            )
            is_linked = np.equal.outer(*np.split(scope_codes.to_numpy(), [len(ids)]))
            is_linked &= (query_vectors @ block_vectors.T >= min_cosine) & (
                ids[:, None] != block["node"].to_numpy()
            )
            query_mask = is_linked.any(axis=1)
            neighbor_mask = is_linked.any(axis=0)
            query_idx, neighbor_idx = np.nonzero(
                is_linked[query_mask][:, neighbor_mask]
            )
            min_margins = quantizer.margins_needed(
                query_vectors[query_mask], block_vectors[neighbor_mask]
            )[query_idx, neighbor_idx]
            counts = np.bincount(
                query_idx * len(margins) + np.searchsorted(margins[:-1], min_margins)
            )
            query_idx, margin_idx = np.divmod(np.flatnonzero(counts), len(margins))
            columns = {
                "query": ids[query_mask][query_idx],
                "step": margin_idx,
                "links": counts[counts > 0],
            }
            yield pa.record_batch(columns)

    counts_df = nodes.select("node", "scope", "vector").mapInArrow(
        count_links_by_margin, "query bigint, step bigint, links bigint"
    )
    totals = counts_df.groupBy("query", "step").sum("links").toArrow()
    if not len(totals):
        return np.ones(len(margins))
    query_ids, margin_idx, link_counts = map(np.asarray, totals.columns)
    distinct_ids, row_idx = np.unique(query_ids, return_inverse=True)
    hits = np.zeros((len(distinct_ids), len(margins)))
    hits[row_idx, margin_idx] = link_counts
    hits = hits.cumsum(axis=1)
    return np.minimum(
        hits.sum(axis=0) / link_counts.sum(), (hits / hits[:, -1:]).mean(axis=0)
    )


def _build_tiles(
    nodes: DataFrame, quantizer: Quantizer, block_size: int, dtype: type
) -> DataFrame:
    """Replicate each node to every (`coded`, `querying`) block pair that it belongs to.

    Within a list, member blocks are numbered first, followed by blocks of visitors (nodes that
    probe the list but are assigned to another). Members also act as queries. Vectors are serialised
    as bytes of `dtype`, which Spark copies faster than arrays.
    """
    nodes = nodes.select("scope", "node", "copies", "vector")
    index_fields = (
        "vector binary, lists array<int>, higher binary, codes binary, error float"
    )
    schema = f"{nodes.drop('vector').schema.toDDL()}, {index_fields}"
    indexed = stage(
        nodes.mapInArrow(
            partial(_index_vectors, quantizer=quantizer, dtype=dtype), schema
        )
    )
    entries = indexed.withColumn("home", F.col("lists")[0]).withColumn(
        "list", F.explode("lists")
    )
    is_member = F.col("list") == F.col("home")

    block_counts = entries.groupBy("scope", "list").agg(
        F.ceil(F.count_if(is_member) / block_size).alias("member_blocks"),
        F.ceil(F.count_if(~is_member) / block_size).alias("visitor_blocks"),
    )
    oversized_lists = stage(
        block_counts.filter(F.greatest("member_blocks", "visitor_blocks") > 1)
    )
    member_blocks, visitor_blocks = (
        F.greatest(name, F.lit(1)) for name in ("member_blocks", "visitor_blocks")
    )
    node_hash = F.xxhash64("node")
    block = F.when(is_member, F.pmod(node_hash, member_blocks)).otherwise(
        member_blocks + F.pmod(node_hash, visitor_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_member, member_blocks + visitor_blocks).otherwise(member_blocks) - 1,
    )
    replicated_df = join_skewed(
        entries, oversized_lists, ["scope", "list"], "node", "left"
    ).select(
        *nodes.columns,
        "list",
        "home",
        *(F.when(is_member, F.col(name)).alias(name) for name in ("higher", "codes")),
        "error",
        block.alias("block"),
        F.explode(paired_blocks).alias("partner"),
    )
    tile_keys = {
        "coded": F.least("block", "partner"),
        "querying": F.greatest("block", "partner"),
    }
    return replicated_df.withColumns(tile_keys).drop("partner")


def _split_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    dimensions = pc.list_value_length(rows["vector"])
    for dimension in pc.unique(dimensions):
        yield rows.filter(pc.equal(dimensions, dimension))


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_SIZE):
            yield from _split_by_dimension(batch.slice(start, BLOCK_SIZE))


def _to_vector_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["vector"])).reshape(len(rows), -1)


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    return binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _unpack_matrix(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return flatten(packed.combine_chunks(), dtype)[0].reshape(len(packed), -1)


def _index_vectors(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer, dtype: type
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        vectors = _to_vector_matrix(block)
        list_ids, codes, errors = quantizer.index(l2_normalize(vectors))
        list_ids = list_ids.astype(np.int32)
        is_probed = list_ids >= 0
        is_higher = list_ids > list_ids[:, :1]
        bounds = lengths_to_bounds(is_probed.sum(axis=1))
        index_columns = {
            "vector": _pack_matrix(vectors.astype(dtype)),
            "lists": pa.ListArray.from_arrays(bounds, list_ids[is_probed]),
            "higher": binary_array(
                list_ids[is_higher], lengths_to_bounds(is_higher.sum(axis=1))
            ),
            "codes": _pack_matrix(codes),
            "error": errors,
        }
        yield pa.record_batch(
            dict(zip(block.column_names, block.columns)) | index_columns
        )


def _is_compared_in_higher_list(
    tile: pa.Table, member_idx: np.ndarray, visitor_idx: np.ndarray
) -> np.ndarray:
    """Flag pairs where the member (row) probes the visitor's (column) higher-numbered home list."""
    home_lists = tile["home"].to_numpy()[visitor_idx]
    higher_lists, bounds = flatten(
        tile["higher"].take(member_idx).combine_chunks(), np.int32
    )
    is_probed = np.zeros(
        (len(member_idx), higher_lists.max(initial=home_lists.max()) + 1), bool
    )
    is_probed[np.repeat(np.arange(len(member_idx)), np.diff(bounds)), higher_lists] = (
        True
    )
    return is_probed[:, home_lists]


def _search_tile(
    tile: pa.Table, quantizer: Quantizer, min_cosine: float, dtype: type
) -> pa.Table:
    """Return each linked `node`, its linked row count in this tile (`links`) and its tree `root`."""
    columns = {
        name: tile[name].to_numpy() for name in ("node", "copies", "block", "error")
    }
    member_idx, query_idx = (
        np.flatnonzero(columns["block"] == tile[side][0].as_py())
        for side in ("coded", "querying")
    )
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    if len(member_idx) and len(query_idx):
        unit_vectors = l2_normalize(_unpack_matrix(tile["vector"], dtype))
        codes = _unpack_matrix(tile["codes"].take(member_idx), np.uint8)
        list_id = tile["list"][0].as_py()
        distances = quantizer.asymmetric_distances(
            codes, list_id, unit_vectors[query_idx]
        )
        # The last term is a tolerance for single-precision rounding error.
        max_distance = (
            np.sqrt(2 - 2 * min_cosine) + columns["error"][member_idx, None] + 2e-3
        )
        candidates = distances <= max_distance
        if member_idx[0] == query_idx[0]:
            candidates = np.triu(candidates, 1)
        else:
            # If two nodes probe each other's lists, count the pair only in the higher-numbered one.
            candidates &= ~_is_compared_in_higher_list(tile, member_idx, query_idx)
        row_mask = candidates.any(axis=1)
        col_mask = candidates.any(axis=0)
        member_idx = member_idx[row_mask]
        query_idx = query_idx[col_mask]
        candidates = candidates[row_mask][:, col_mask]
        is_linked = candidates & (
            unit_vectors[member_idx] @ unit_vectors[query_idx].T >= min_cosine
        )
        link_counts[member_idx] += is_linked @ columns["copies"][query_idx]
        link_counts[query_idx] += columns["copies"][member_idx] @ is_linked
        for start in range(0, len(member_idx), 128):
            left, right = np.nonzero(is_linked[start : start + 128])
            endpoints = roots[member_idx[start + left]], roots[query_idx[right]]
            roots = find_component_roots(len(tile), *endpoints)[roots]
    result = {
        "node": columns["node"],
        "links": link_counts,
        "root": columns["node"][roots],
    }
    return pa.table(result).filter(link_counts > 0)
