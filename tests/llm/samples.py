"""Synthetic test data and pure-Python reference implementations for the corpus operators."""

import random
import re
from collections.abc import Iterable
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from hypothesis import strategies

CLASHING_COLUMNS = (
    "fingerprint component_id group_size keep_id kept digest length prefix count salt row present "
    "loser sieve_word score ids shard slot angle number run _id block training lines whole part a.b"
).split()
_SYLLABLES = ("ta", "ri", "mo", "sen", "ku", "la", "ñe", "vö", "pi", "do", "ga", "ne")
_FRAGMENTS = (
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    ".",
    ",",
    "'s",
    "'",
    "the",
)
_FRAGMENTS += (
    "Σ",
    "İ",
    "é",
    "É",
    "ß",
    "12",
    "日本",
    "🙂",
    "<|endoftext|>",
    "\0",
    "Word",
)

edge_case_texts = strategies.lists(
    strategies.sampled_from(_FRAGMENTS), max_size=12
).map("".join)


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text from a Markov chain where each word has a few likely successors."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(n_words):
        word_id = (
            (word_id * 7 + rng.randrange(3)) % 144
            if rng.random() < 0.7
            else rng.randrange(1728)
        )
        word = "".join(
            _SYLLABLES[word_id // 12**i % 12] for i in range(2 + (word_id >= 144))
        )
        words.append(word + rng.choices([" ", ", ", ".\n"], [30, 1, 1])[0])
    return "".join(words).capitalize()


def make_corpus_rows() -> list[tuple[int | None, str | None]]:
    """Build regular documents, exact and near duplicates, one large group, and edge cases."""
    texts = [generate_text(seed, 5 + seed * 7 % 300) for seed in range(90)]
    base_text = generate_text(1000, 900)
    texts += [f"{base_text} extra{i}" for i in range(12)]
    texts += [generate_text(1001, 60)] * 50
    texts += [
        texts[3].upper(),
        texts[4] + " ",
        "x" * 300 + "a",
        "x" * 300 + "b",
        "one",
        "one two",
    ]
    texts += [
        None,
        None,
        "",
        " \t\n\v\f\r",
        "a\0b \xa0 c d",
        "日本語 🙂 <|endoftext|> it's",
    ]
    texts += [generate_text(1002, 40_000), "y" * 20_000]
    ids = random.Random(0).sample(range(-20, 1000), len(texts))
    rows = list(zip(ids, texts))
    return [
        *rows,
        rows[7],
        (2**62, texts[8]),
        (None, texts[9]),
        (None, generate_text(1003, 50)),
    ]


def write_and_read_corpus(spark, rows: list[tuple], output_dir: Path):
    """Write (doc_id, text) rows to Parquet with extra columns, and read them as a DataFrame."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns["lang"] = pa.nulls(len(rows), pa.string())
    table = pa.table(
        columns | {name: pa.repeat(name, len(rows)) for name in CLASHING_COLUMNS}
    )
    output_dir.mkdir(exist_ok=True)
    for part in range(3):
        pq.write_table(
            table.take(np.arange(part, len(rows), 3)), output_dir / f"{part}.parquet"
        )
    return spark.read.parquet(str(output_dir))


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (
        sum(hash_value >> bit & 1 for hash_value in hashes) for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def find_connected_components(
    size: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each of the `size` nodes, given undirected `edges`."""
    components = [{node} for node in range(size)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def find_simhash_groups(fingerprints: list[int]) -> list[set[int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return find_connected_components(len(fingerprints), edges)


def get_min_id(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)


def as_ids(packed: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(packed, "<u4").tolist())
