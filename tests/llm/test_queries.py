"""Test queries with production settings against reference implementations on a synthetic corpus."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate
from math import ceil, log10

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from ebbline.llm import queries
from ebbline.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from ebbline.llm.tokens import get_tokenizer_path
from tests.llm.samples import (
    find_connected_components,
    generate_text,
    simhash,
    find_simhash_groups,
    write_and_read_corpus,
    split_words,
)


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def tokenize_texts(
    texts: dict[int, str], tokenizer_name: str, end_id: int
) -> dict[int, list[int]]:
    encode = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode
    return {
        n: [*encode(text, add_special_tokens=False).ids, end_id]
        for n, text in texts.items()
    }


@pytest.fixture(scope="module")
def corpus(rows) -> dict[int, str | None]:
    # "grubworm" is a placeholder toxic term.
    toxic_docs = {
        5000 + n: f"{generate_text(n, 20)}grubworm {generate_text(-n, 20)}"
        for n in range(40)
    }
    base_docs = {doc_id: text for doc_id, text in rows if doc_id is not None}
    return dict(
        sorted((base_docs | toxic_docs | {-99: "End.\n\n<|endoftext|>"}).items())
    )


@pytest.fixture(scope="module")
def texts(corpus) -> dict[int, str]:
    return {doc_id: text or "" for doc_id, text in corpus.items()}


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    write_and_read_corpus(spark, [*corpus.items()], path / "documents.parquet")
    return path


@pytest.fixture(scope="module")
def run(spark, folder):
    return lambda query: sorted(query(spark, str(folder)).collect())


def test_simhash_groups(run, texts):
    ids = [*texts]
    codes = [*map(simhash, texts.values())]
    group_ids = [ids[min(group)] for group in find_simhash_groups(codes)]
    expected = [*zip(ids, (f"{code:016x}" for code in codes), group_ids)]
    assert [row[:3] for row in run(queries.simhash_groups)] == expected


def test_toxicity_scores_ignore_held_out_labels(run, texts, folder):
    def compute_scores(flipped_fold):
        labels = [
            int(("grubworm" in texts[n]) != (assign_fold(n, 4) == flipped_fold))
            for n in texts
        ]
        pq.write_table(
            pa.table({"doc_id": [*texts], "toxic": labels}), folder / "labels.parquet"
        )
        return run(queries.toxicity_scores)

    actual = compute_scores(None)
    assert [row.score for row in compute_scores(2)] == pytest.approx(
        [row.score for row in actual]
    )
    assert [row[:2] for row in actual] == [(n, assign_fold(n, 4) == 2) for n in texts]
    for row in actual:
        assert row.predicted == (row.score >= 0.3) == ("grubworm" in texts[row.doc_id])


def test_exact_duplicates(run, texts):
    group_sizes = Counter(texts.values())
    canonical_ids = {text: doc_id for doc_id, text in texts.items()}
    assert run(queries.exact_duplicates) == [
        (
            n,
            canonical_ids[text],
            group_sizes[text],
            n == canonical_ids[text],
            sha256(text.encode()).hexdigest(),
        )
        for n, text in texts.items()
    ]


def test_token_store_round_trip(run, texts):
    encoded = tokenize_texts(texts, "byte_bpe_50k.json", 0)
    starts = accumulate(map(len, encoded.values()), initial=0)
    assert run(queries.token_store_round_trip) == [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]


def test_language_model_scores(run, texts):
    tokens_by_doc = {
        doc_id: [*split_words(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for n, tokens in tokens_by_doc.items()
        if assign_fold(n, 10)
        for token in tokens
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    for row, (doc_id, tokens) in zip(
        run(queries.language_model_scores), tokens_by_doc.items(), strict=True
    ):
        assert (row.doc_id, row.held_out, row.n_tokens) == (
            doc_id,
            not assign_fold(doc_id, 10),
            len(tokens),
        )
        assert (row.n_known, row.train_tokens) == (
            sum(t in counts for t in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(log10((counts[t] + 0.1) / denominator) for t in tokens)
        )
        assert row.score < 0


def test_license_findings(spark, tmp_path):
    rows = [
        (1, f"{generate_text(1, 99)}\nLicensed under the Apache License, Version 2.0."),
        (2, None),
    ]
    write_and_read_corpus(spark, rows, tmp_path / "documents.parquet")
    actual = sorted(queries.license_findings(spark, str(tmp_path)).collect())
    assert [row.licenses for row in actual] == [["Apache-2.0"], []]
    assert actual[1].canonical_sha256 == sha256(b"").hexdigest()


def test_packed_sequences(run, texts):
    pieces = run(queries.packed_sequences)
    sequences = defaultdict(list)
    assert [row[:5] for row in pieces] == [
        (doc_id, start // 4096, start, len(piece), zlib.crc32(pack_token_ids(piece)))
        for doc_id, ids in tokenize_texts(texts, "word_bpe_49k.json", 1).items()
        for start in range(0, len(ids), 4096)
        for piece in [ids[start : start + 4096]]
    ]
    for row in pieces:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= 4096
    assert len(sequences) <= ceil(sum(row.length for row in pieces) / 4096) + 1


def test_byte_bpe_round_trip(run, texts):
    ranks = read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert run(queries.byte_bpe_round_trip) == [
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts.items()
        for ids in [reference.encode_ordinary(text)]
    ]


def test_ring_shards(run, texts):
    actual = run(queries.ring_shards)
    slots_by_shard = defaultdict(list)
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (n, len(data) + 1, zlib.crc32(data), "rows", None)
        for n, data in encoded.items()
    ]
    assert [(*row[:4], row.grown_shard) for row in actual] == expected
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
    assert (
        sorted(slots_by_shard) == [*range(8)]
        and np.ptp([*map(len, slots_by_shard.values())]) <= 1
    )
    assert all(
        sorted(slots) == [*range(len(slots))] for slots in slots_by_shard.values()
    )


def test_embedding_groups(run, folder):
    # Space unit vectors so adjacent cosine similarities fall just above or below the threshold.
    angles = np.cumsum(np.arccos([1, 0.931, 0.931, 0.929, 0.931, 0.929, 1]))
    unit_vectors = np.tile(np.column_stack([np.cos(angles), np.sin(angles)]), (2, 1))
    labels = np.array([0] * 9 + [1] * 5)
    table = pa.table(
        {"vec_id": range(14), "embedding": [*unit_vectors.astype("f")], "label": labels}
    )
    pq.write_table(table, folder / "embeddings.parquet")
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    group_ids = map(min, find_connected_components(14, zip(*np.nonzero(adjacency))))
    expected = [
        (n, adjacency[n].sum() - 1, group_id, n == group_id)
        for n, group_id in enumerate(group_ids)
    ]
    assert run(queries.embedding_groups) == expected
