"""Test word-cached encoding and byte-level BPE against the reference library encoders."""

import sys
import tracemalloc
from collections import Counter
from functools import cache
from itertools import batched, pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, pre_tokenizers

from ebbline.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    TwoTierEncoder,
    merge_bytes,
    merge_long_run,
    read_ranks,
)
from ebbline.llm.perfect_hash import MinimalPerfectHash
from ebbline.llm.tokens import WordCache, cached_tokenizer, get_tokenizer_path
from tests.llm.samples import as_ids, edge_case_texts, generate_text

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

alphabetic_texts = strategies.text(strategies.characters(max_codepoint=0x600))


def encode_texts(encoder: WordCache, texts: list[str]) -> list[tuple[int, ...]]:
    return [*map(as_ids, encoder(pa.array(texts, pa.binary())).to_pylist())]


@cache
def both_encoders(name: str):
    if name.endswith(".json"):
        reference = Tokenizer.from_file(get_tokenizer_path(name))
        encoder = cached_tokenizer(
            Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
        )
        return (
            encoder,
            lambda text: reference.encode(text, add_special_tokens=False).ids,
        )
    ranks = read_ranks(get_tokenizer_path(name))
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return WordCache(TwoTierEncoder(ranks), max_bytes=50_000), reference.encode_ordinary


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", RANKS_FILE])
@settings(deadline=None, max_examples=150)
@given(strategies.lists(edge_case_texts | alphabetic_texts))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder, reference = both_encoders(name)
    assert encoder.by_words
    assert encode_texts(encoder, texts) == [tuple(reference(text)) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encodes_whitespace_around_special_tokens(name):
    encoder, reference = both_encoders(name)
    separators = {
        "".join(chars) for chars in product(["", " ", "\n", "\t", "\xa0"], repeat=3)
    }
    texts = [
        f"End.{a}<|endoftext|>{b}Next{b}<|endoftext|>"
        for a, b in product(separators, repeat=2)
    ]
    texts += ["End.\n\n<|endoftext|>", "<|endoftext|>", "a\n\n<|endof", "text|>"]
    assert encode_texts(encoder, texts) == [tuple(reference(text)) for text in texts]


def test_pretokenization_matches_tiktoken_for_every_character():
    # With only these ranks, "'s" merges unless the apostrophe is grouped with the prior character.
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([n]) for n in range(256)), b"'s"])
    }
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    code_points = (
        code for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    texts = [
        "".join(f"{chr(code)}'s\n" for code in batch)
        for batch in batched(code_points, 4096)
    ]
    encoder = TwoTierEncoder(ranks)
    expected = [reference.encode_ordinary(text).count(ranks[b"'s"]) for text in texts]
    assert [encoder._split(text).count("'s") for text in texts] == expected

    encoder, reference = both_encoders(RANKS_FILE)
    texts = [
        f"{char}'s a{char} 1{char}2 {char}."
        for char in "\u0c5c\U00011de0\U000323b0\U00013460"
    ]
    assert encode_texts(encoder, texts) == [tuple(reference(text)) for text in texts]


@pytest.mark.parametrize(
    "text", ["y" * 40_000, generate_text(5, 8000)], ids=["one letter", "many"]
)
def test_encoding_long_word_uses_bounded_memory(text):
    long_word, (_, reference) = "".join(filter(str.isalpha, text)), both_encoders(
        RANKS_FILE
    )
    encoder = TwoTierEncoder(read_ranks(get_tokenizer_path(RANKS_FILE)))
    tracemalloc.start()
    (ids,) = encoder([long_word])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids == reference(long_word) and peak < 30 * len(long_word.encode())


@settings(deadline=None, max_examples=300)
@given(
    strategies.text("ab", min_size=1, max_size=40).map(str.encode),
    strategies.lists(
        strategies.text("ab", min_size=2, max_size=5).map(str.encode), unique=True
    ),
)
def test_both_heap_merges_match_naive_bpe(piece, merged_tokens):
    ranks = {token: rank for rank, token in enumerate([*merged_tokens, b"a", b"b"])}
    parts = [bytes([byte]) for byte in piece]
    while candidates := [
        (ranks[a + b], n) for n, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    assert (
        merge_bytes(piece, ranks)
        == merge_long_run(piece, ranks)
        == [*map(ranks.get, parts)]
    )


def test_incompatible_pretokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = cached_tokenizer(tokenizer.to_str())
    texts = [generate_text(1, 80), "", "word"]
    assert not encoder.by_words
    assert encode_texts(encoder, texts) == [
        tuple(tokenizer.encode(text).ids) for text in texts
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 20_000])
def test_hash_is_minimal_and_perfect(size):
    keys = [b"key %d" % n for n in range(size)]
    table = MinimalPerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(size))
    assert 0 <= table.slots([b"another"])[0] < size


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        MinimalPerfectHash([b"a", b"a"])


def test_bpe_columns_encode_and_decode_every_row(spark, docs, rows):
    bpe, (_, reference) = ByteBpe(spark, get_tokenizer_path(RANKS_FILE)), both_encoders(
        RANKS_FILE
    )
    encoded_df = docs.withColumn("ids", bpe.encode("text"))
    actual = encoded_df.select("doc_id", "ids", bpe.decode("ids")).collect()
    expected = [
        (n, tuple(reference(text or "")), (text or "").encode()) for n, text in rows
    ]
    assert Counter((n, as_ids(ids), bytes(text)) for n, ids, text in actual) == Counter(
        expected
    )
