"""Test minimum bin slack packing against brute-force search and by reconstructing documents."""

from collections import Counter
from itertools import combinations
from math import ceil

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ebbline.llm.packing import (
    assemble_sequences,
    chunk_documents,
    minimum_slack_patterns,
    pack_pieces,
)
from ebbline.llm.tokens import get_tokenizer_path
from tests.llm.samples import as_ids


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.integers(1, 30) | strategies.integers(7, 9), max_size=12
    )
)
def test_each_bin_takes_longest_remaining_item_and_minimizes_slack(lengths):
    remaining = sorted(lengths)
    for (first, *others), repeats in minimum_slack_patterns(Counter(lengths), 30):
        for _ in range(repeats):
            assert remaining.pop() == first
            sums = (
                sum(subset)
                for n in range(len(remaining) + 1)
                for subset in combinations(remaining, n)
            )
            assert sum(others) == max(total for total in sums if total <= 30 - first)
            for length in others:
                remaining.remove(length)
    assert not remaining


def test_minimum_slack_uses_fewer_bins_than_first_fit_decreasing():
    assert (
        sum(n for _, n in minimum_slack_patterns(Counter([5, 4, 4, 3, 2, 2]), 10)) == 2
    )


def test_complementary_lengths_pack_without_slack_at_scale(spark, many_partitions):
    # A third of the pairs are identical. The extra columns reuse the operator's internal names.
    short_length = F.when(F.col("id") % 3 == 0, 77).otherwise(
        F.pmod(F.hash("id"), F.lit(2048)) + 1
    )
    conflicting_cols = {
        name: F.col("id") for name in ("number", "cell", "stretch", "count")
    }
    pieces_df = spark.range(32_768).withColumn(
        "length", F.explode(F.array(short_length, 4096 - short_length))
    )
    packed_df = pack_pieces(pieces_df.withColumns(conflicting_cols), 4096)
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length"), F.min("offset"), F.max(F.col("offset") + F.col("length"))
    )
    assert Counter(row[1:] for row in sequences_df.collect()) == {
        (4096, 0, 4096): 32_768
    }
    assert (
        packed_df.filter(
            F.least(*conflicting_cols) == F.greatest("id", *conflicting_cols)
        ).count()
        == 65_536
    )


def test_sequences_contain_all_pieces_with_bounded_slack(docs, rows, many_partitions):
    path = get_tokenizer_path("word_bpe_49k.json")
    capacity = 1024
    packed_df = pack_pieces(
        chunk_documents(docs, path, capacity, end_id=1), capacity, cell_pieces=10
    )
    pieces = packed_df.collect()
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, start // capacity, start, ids[start : start + capacity])
        for doc_id, ids in (
            (n, (*tokenizer.encode(text or "").ids, 1)) for n, text in rows
        )
        for start in range(0, len(ids), capacity)
    ]
    assert Counter((*row[:3], as_ids(row.ids)) for row in pieces) == Counter(expected)

    sequences = {
        row.sequence_id: as_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    for row in pieces:
        assert sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ] == as_ids(row.ids)
    assert max(map(len, sequences.values())) == capacity
    assert len(sequences) <= ceil(sum(row.length for row in pieces) / capacity) + 2


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.sql("SELECT explode(array(0, 5, 11, NULL)) AS length"), 10)
