"""Test SimHash grouping and the trie join against brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ebbline.llm.hamming_trie import find_close_pairs, find_spanning_edges
from ebbline.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.samples import (
    find_connected_components,
    simhash,
    find_simhash_groups,
    get_min_id,
)


def generate_clustered_codes(n_centers: int, n_codes: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    codes = rng.choice(rng.integers(2**64, size=n_centers, dtype=np.uint64), n_codes)
    for _ in range(3):
        flip, bit = (
            rng.integers(high, size=n_codes, dtype=np.uint64) for high in (2, 64)
        )
        codes ^= flip << bit
    return np.unique(np.append(codes, np.array([0, 1, 2**63, 2**64 - 1], np.uint64)))


def find_close_pairs_brute_force(
    codes: np.ndarray, budget: int
) -> list[tuple[int, int]]:
    return [
        *zip(
            *np.nonzero(np.triu(np.bitwise_count(codes[:, None] ^ codes) <= budget, 1))
        )
    ]


@pytest.fixture(scope="module")
def expected(rows):
    codes = [simhash(text) for _, text in rows]
    groups = find_simhash_groups(codes)
    return [
        (doc_id, code, get_min_id(rows[n][0] for n in group), len(group))
        for (doc_id, _), code, group in zip(rows, codes, groups)
    ]


@pytest.mark.parametrize("budget", [0, 1, 2, 4])
def test_trie_finds_each_close_pair_once(budget):
    codes = generate_clustered_codes(200, 3000)
    actual = [
        tuple(sorted(pair))
        for batch in find_close_pairs(codes, budget)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == find_close_pairs_brute_force(codes, budget)


def test_splitting_oversized_subtries_preserves_connected_components(spark):
    codes = generate_clustered_codes(12, 400)
    codes_df = spark.createDataFrame(pa.table({"code": codes.view(np.int64)}))
    index = {code: n for n, code in enumerate(codes.view(np.int64).tolist())}
    edges = [
        (index[a], index[b])
        for a, b in find_spanning_edges(codes_df, 2, max_subtrie=26).collect()
    ]
    assert find_connected_components(len(codes), edges) == find_connected_components(
        len(codes), find_close_pairs_brute_force(codes, 2)
    )


def test_near_duplicate_groups_match_brute_force(docs, expected, many_partitions):
    actual = find_near_duplicate_groups(docs).collect()
    assert Counter((n, code % 2**64, *rest) for n, code, *rest in actual) == Counter(
        expected
    )
    assert (
        max(
            Counter(group_id for _, group_id in {row[1:3] for row in expected}).values()
        )
        > 1
    )


def test_deduplication_keeps_one_document_per_group(docs, expected):
    deduplicated_df = drop_near_duplicates(docs)
    group_ids = {group_id for _, _, group_id, _ in expected} - {None}
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*group_ids, None, None]
    )


def test_deduplicates_large_group_and_identical_rows(spark, many_partitions):
    near_duplicates = [
        (n, f"One and the{' ' * (1 + n % 3)}same text") for n in range(10, 3000)
    ]
    exact_duplicates = [
        (10, "one and the same text"),
        (5, "nothing is like these words"),
    ] * 2
    docs = spark.createDataFrame(
        near_duplicates[1:] + exact_duplicates, "doc_id bigint, text string"
    )
    assert sorted(drop_near_duplicates(docs).collect()) == sorted(exact_duplicates[:2])
