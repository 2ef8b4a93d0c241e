"""Test lossless round trips through Re-Pair grammars and the token store."""

from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ebbline.llm.arrays import pack, sort_with_indices, unpack
from ebbline.llm.grammar import compress
from ebbline.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from ebbline.llm.tokens import get_tokenizer_path
from tests.llm.samples import as_ids


@settings(deadline=None)
@given(
    strategies.lists(strategies.integers(0, 2), min_size=0, max_size=200),
    strategies.data(),
)
def test_grammar_extracts_original_ids_for_any_range(ids, data):
    ids = ids * data.draw(strategies.integers(1, 5))
    grammar = compress(np.array(ids, np.uint32), data.draw(strategies.integers(2, 4)))
    start, stop = sorted(data.draw(strategies.integers(0, len(ids))) for _ in range(2))
    assert grammar.extract(0, len(ids)).tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("passage", [[7], [1, 2], range(500)])
def test_repetitive_input_compresses_to_small_grammar(passage):
    grammar = compress(np.resize(np.array(passage, np.uint32), 100_000))
    assert len(grammar.sequence) < 40 and len(grammar.left) < len(passage) + 40


def test_most_frequent_pair_is_replaced_first():
    grammar = compress(np.array([*[1, 2, 3, 9] * 4, 5, 2, 3, 6, 2, 3], np.uint32))
    rules = set(zip(grammar.left, grammar.right))
    assert (2, 3) in rules and (1, 2) not in rules


@given(
    strategies.lists(
        strategies.integers(0, 3) | strategies.integers(2**64 - 9, 2**64 - 1)
    )
)
def test_packing_and_sorting_preserve_all_64_bits(values):
    keys = np.array(values, np.uint64)
    indices = 3 * np.arange(len(values))
    assert unpack(pack(keys), np.uint64).tolist() == values
    assert [*zip(*sort_with_indices(keys, indices))] == sorted(zip(keys, indices))


def test_token_store_returns_all_ids_in_order(
    spark, docs, rows, tmp_path, many_partitions
):
    path = str(tmp_path / "store")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    write_token_store(docs, path, tokenizer_path, end_id=0, shard_tokens=3000)
    actual = sorted(read_token_store(spark, path).collect(), key=lambda row: row.start)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, (*tokenizer.encode(text or "").ids, 0)) for doc_id, text in rows
    ]
    assert Counter((row.doc_id, as_ids(row.ids)) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(n for n, _ in rows[:-2]),
    ]
    assert [row.start for row in actual[1:]] == [
        *accumulate(row.n_tokens for row in actual[:-1])
    ]

    subset = [actual[5], actual[40]]
    assert (
        sorted(read_token_store(spark, path, [row.doc_id for row in subset]).collect())
        == subset
    )
    all_ids = [*chain.from_iterable(as_ids(row.ids) for row in actual)]
    range_rows = sorted(read_token_range(spark, path, 1234, 9876).collect())
    assert len(range_rows) > 1 and range_rows[0].start == 1234
    assert [*chain.from_iterable(as_ids(row.ids) for row in range_rows)] == all_ids[
        1234:9876
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs, path, tokenizer_path, end_id=0)
