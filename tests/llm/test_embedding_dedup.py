"""Test the product quantization search against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ebbline.llm.embedding_dedup import find_near_duplicate_vectors
from ebbline.llm.quantizer import fit_quantizer, l2_normalize
from ebbline.operators import skew
from tests.llm.samples import find_connected_components, get_min_id


def rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, ids, vectors, labels):
    clashing_cols = {
        name: [name] * len(ids)
        for name in ("key", "node", "scope", "vector", "n_links")
    }
    embeddings = pa.array(vectors, pa.list_(pa.float64()))
    columns = {"vec_id": ids, "embedding": embeddings, "label": labels}
    return spark.createDataFrame(pa.table(columns | clashing_cols))


def test_asymmetric_distance_error_is_bounded_by_quantization_error():
    unit_vectors = l2_normalize(np.random.default_rng(0).normal(size=(1500, 50)))
    quantizer = fit_quantizer(unit_vectors[:1000], 8, 0.93, 0.99)
    list_ids, codes, errors = quantizer.index(unit_vectors)
    in_list = list_ids[:, 0] == 3
    approx = quantizer.asymmetric_distances(codes[in_list], 3, unit_vectors[:200])
    exact = np.linalg.norm(unit_vectors[in_list, None] - unit_vectors[:200], axis=2)
    assert (
        errors.mean() < 0.4
        and (abs(approx - exact) <= errors[in_list, None] + 1e-3).all()
    )


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_one_vector_of_each_similar_pair_probes_the_others_inverted_list(dimensions):
    rng = np.random.default_rng(4)
    unit_vectors = l2_normalize(rng.normal(size=(5000, dimensions)))
    quantizer = fit_quantizer(unit_vectors[:400], 50, 0.93, 1)
    left, right = (
        quantizer.index(batch)[0]
        for batch in (unit_vectors, rotate_vectors(unit_vectors, 0.93, rng))
    )
    assert (
        (left == right[:, :1]).any(axis=1) | (right == left[:, :1]).any(axis=1)
    ).all()


@pytest.mark.parametrize("dimensions", [64, 384])
def test_few_probes_find_out_of_sample_pairs_at_threshold(dimensions):
    rng = np.random.default_rng(5)
    sample, held_out = l2_normalize(rng.normal(size=(4000, dimensions))).reshape(
        2, 2000, -1
    )
    quantizer = fit_quantizer(sample, 200, 0.93, 0.99)
    left, right = (
        quantizer.index(batch)[0]
        for batch in (held_out, rotate_vectors(held_out, 0.93, rng))
    )
    is_candidate = (left == right[:, :1]).any(axis=1) | (right == left[:, :1]).any(
        axis=1
    )
    assert is_candidate.mean() >= 0.97 and (left >= 0).sum(axis=1).mean() < 10


def test_cosine_threshold_is_inclusive(spark):
    vectors = [[1.0, 1.0, 1.0, 1.0], [2.0, 0.0, 0.0, 0.0], [-1e-9, 0.0, 0.0, 1.0]]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, range(3), vectors, [0] * 3), min_cosine=0.5
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_recall_of_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(1000, 64)))
    vectors = [
        *originals,
        *rotate_vectors(originals[:800], 0.9301, rng),
        *rotate_vectors(originals[800:], 0.9299, rng),
    ]
    actual = find_near_duplicate_vectors(
        make_embeddings_df(spark, range(2000), vectors, [0] * 2000)
    ).collect()
    matched = [row for row in actual if row.n_links]
    assert len(actual) == 2000 and len(matched) >= 0.95 * 1600
    assert all(
        row.n_links == 1 and row.component_id == row.vec_id % 1000 < 800
        for row in matched
    )


@pytest.fixture(scope="module")
def loose_group(spark):
    """Return ten tight clusters and one loose cluster, with each vector's true neighbor count.

    The loose cluster has pairwise cosine similarities near 0.94 and spans many inverted lists.
    """
    rng = np.random.default_rng(3)
    centers = l2_normalize(rng.normal(size=(11, 64)))
    tight_clusters = rotate_vectors(np.repeat(centers[1:], 150, axis=0), 0.999, rng)
    vectors = np.concatenate(
        [tight_clusters, rotate_vectors(np.tile(centers[0], (500, 1)), 0.968, rng)]
    )
    df = make_embeddings_df(spark, range(len(vectors)), [*vectors], [0] * len(vectors))
    return df, (vectors @ vectors.T >= 0.93).sum(axis=1) - 1


def test_exact_search_finds_all_pairs_in_cluster_spanning_many_lists(loose_group):
    df, n_links = loose_group
    actual = sorted(find_near_duplicate_vectors(df, recall=1).collect())
    assert sum(row.n_links for row in actual) // 2 == n_links.sum() // 2
    assert [row.n_links for row in actual] == n_links.tolist()
    assert [row.component_id for row in actual] == [
        min(i // 150, 10) * 150 for i in range(2000)
    ]


def test_default_recall_is_met_for_loose_cluster(loose_group):
    df, n_links = loose_group
    rows = sorted(find_near_duplicate_vectors(df).collect())
    actual = np.array([row.n_links for row in rows])
    assert (actual <= n_links).all() and actual.sum() >= 0.99 * n_links.sum()


@pytest.mark.parametrize("broadcast_bytes", [-1, skew.MAX_BROADCAST_BYTES])
def test_counts_are_exact_for_dense_clusters_duplicates_and_edge_cases(
    spark, many_partitions, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(2)
    unit_vectors = l2_normalize(rng.normal(size=(100, 20)))
    cluster = rotate_vectors(np.tile(unit_vectors[0], (90, 1)), 0.96, rng)
    unit_vectors = np.concatenate(
        [
            unit_vectors,
            cluster,
            cluster[:4],
            cluster[:4],
            unit_vectors[5:7],
            unit_vectors[5:7],
        ]
    )
    ids = [*rng.permutation(len(unit_vectors) - 3).tolist(), None]
    ids += [ids[5], ids[6]]
    labels = np.arange(len(unit_vectors)) % 2
    labels[-4:] = 1, 0, 1, 0
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = find_connected_components(
        len(unit_vectors), zip(*np.nonzero(adjacency))
    )
    component_ids = [get_min_id(ids[i] for i in component) for component in components]
    expected = [*zip(ids, adjacency.sum(axis=1) - 1, component_ids)]

    vectors = [
        *(unit_vectors * 10.0 ** rng.choice([-200, 0, 0, 200], (len(unit_vectors), 1)))
    ]
    invalid_vectors = [
        [value, *unit_vectors[0][1:]] for value in (None, np.nan, np.inf)
    ]
    edge_cases = [
        *[None, [], [0.0] * 20, *invalid_vectors] * 2,
        [*unit_vectors[0], 0.0],
        unit_vectors[0],
        unit_vectors[0],
    ]
    expected += [(i, 0, i) for i in range(1000, 1000 + len(edge_cases))] + [
        (-2, 1, -2),
        (-1, 1, -2),
    ]
    df = make_embeddings_df(
        spark,
        [row[0] for row in expected],
        [*vectors, *edge_cases, [1.0, 2.0], [1.0, 2.1]],
        [*labels.tolist(), *[0] * (len(edge_cases) - 2), None, None, 0, 0],
    )
    actual = find_near_duplicate_vectors(
        df, label_col="label", recall=1, block_size=16
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row, row[0] == row[2]) for row in expected
    )
