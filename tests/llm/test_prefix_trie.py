"""Test the conversation trie against a reference built from full texts. All chats are synthetic."""

import random
import re
import zlib
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ebbline.llm import prefix_trie as module
from ebbline.llm import queries
from ebbline.llm.fingerprints import Fingerprints
from ebbline.llm.prefix_trie import PrefixRewrite, build_prefix_trie
from tests.llm.samples import generate_text

SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)


def shared_opening(conv_id):
    remainder = abs(conv_id) % 20 * (1 if conv_id > 0 else -1)
    return conv_id - remainder, zlib.crc32(str(conv_id).encode()) % 4


def reference_trie(rows, rewrite=lambda conv_id: (conv_id, 0)):
    numbered_turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            numbered_turns[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    turns = {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in numbered_turns.items()
    }
    members = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id in sorted(turns):
        base_id, prefix_len = rewrite(conv_id)
        path = tuple(turns.get(base_id, [])[:prefix_len] + turns[conv_id][prefix_len:])
        terminal_ids[path].append(str(conv_id))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]].update(path[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_words = defaultdict(int)
    for node, conv_ids in members.items():
        word_count = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_words[node[:depth]] += (len(conv_ids) - 1) * word_count
    return sorted(
        (
            conv_ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(conv_ids),
            len(children[node]),
            leaf_counts[node],
            saved_words[node],
            sha256(",".join(terminal_ids[node]).encode()).hexdigest(),
        )
        for node, conv_ids in members.items()
    )


def make_conversations_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    conflicting_cols = (
        "node",
        "last",
        "block",
        "tie",
        "tied",
        "count",
        "salt",
        "depth",
        "earlier",
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit(name) for name in conflicting_cols}
    )


def collect_nodes(trie_df):
    return sorted(row[:8] for row in trie_df.collect())


@pytest.fixture(scope="module")
def chats():
    """Return conversations with few distinct turns, so prefixes overlap, plus edge-case rows."""
    rng, rows = random.Random(0), []
    texts = ["hi", "hi there", " \t", "", None, "a\xa0b\vc", "É 日本", "Hi"]
    for conv_id in [
        *rng.sample(range(-45, 200), 150),
        2**40,
        2**40 + 4,
        5000,
        2**63 - 1,
    ]:
        for turn in range(rng.randrange(1, 7)):
            turn_number = rng.choices([turn * 3 - 4, None, 2], [12, 1, 2])[0]
            role = rng.choices(["user", None, "", "use"], [12, 1, 1, 1])[0]
            rows.append(
                (conv_id, turn_number, role, rng.choices(texts, [12, 6, *[1] * 6])[0])
            )
    duplicates = [
        (n * 1001, turn, "user", "same again")
        for n in range(10, 70)
        for turn in range(5)
    ]
    long_text = generate_text(1, 60_000)
    suffixes = {300: "a", 320: "a", 340: "b"}
    long_texts = [
        (conv_id, 0, "user", long_text + suffix) for conv_id, suffix in suffixes.items()
    ]
    long_chats = [
        (n, k, "user", f"{min(k, n - 130)}") for n in (400, 420) for k in range(300)
    ]
    return [
        *rows,
        *rows[:9],
        *duplicates,
        *long_texts,
        *long_chats,
        (None, 0, "user", "hi"),
    ]


def test_prefix_rewrite_with_small_blocks_matches_reference(
    spark, chats, many_partitions
):
    trie_df = build_prefix_trie(
        make_conversations_df(spark, chats),
        queries.SHARED_PREFIX_REWRITE,
        block_turns=4,
    )
    assert collect_nodes(trie_df) == reference_trie(chats, shared_opening)


def test_trie_query_on_sample_data_references_stored_turns(spark, small_dir):
    table = pq.read_table(f"{small_dir}/conversations.parquet", columns=SCHEMA.names)
    rows = [tuple(row.values()) for row in table.to_pylist()]
    actual = queries.conversation_trie(spark, small_dir).collect()
    assert sorted(row[:8] for row in actual) == reference_trie(rows, shared_opening)
    stored_keys = {row[:2] for row in rows}
    for node in actual:
        assert ((node.source_conv_id, node.source_turn) in stored_keys) == (
            node.depth > 0
        )
        assert node.source_conv_id in (
            None,
            node.conv_id,
            shared_opening(node.conv_id)[0],
        )


def test_collisions_trigger_retry_with_wider_fingerprints(spark, monkeypatch):
    rows = [
        (n, turn, "user", f"text {n % 12} {turn}")
        for n in range(15)
        for turn in range(2)
    ]
    check_results = []
    original_is_exact = module._Trie.is_exact

    def spy_is_exact(trie):
        check_results.append(original_is_exact(trie))
        return check_results[-1]

    monkeypatch.setattr(module._Trie, "is_exact", spy_is_exact)
    trie_df = build_prefix_trie(
        make_conversations_df(spark, rows), fingerprints=Fingerprints(lanes=1, prime=31)
    )
    assert collect_nodes(trie_df) == reference_trie(rows)
    assert not check_results[0] and check_results[-1]


def test_prefix_rewrite_handles_shared_base_and_emptied_conversations(spark):
    rows = [
        (n, turn, "user", f"{n} {turn}") for n in range(12) for turn in range(n % 4 + 1)
    ]
    rewrite = PrefixRewrite(
        lambda n: F.when(n < 8, F.lit(1).cast("bigint")), lambda n: F.lit(3)
    )
    actual = collect_nodes(
        build_prefix_trie(make_conversations_df(spark, rows), rewrite)
    )
    assert actual == reference_trie(rows, lambda n: (1 if n < 8 else None, 3))
    assert actual[0][-1] == sha256(b"8,9,10").hexdigest()


def test_empty_input_produces_no_root_node(spark):
    assert (
        build_prefix_trie(
            make_conversations_df(spark, []), queries.SHARED_PREFIX_REWRITE
        ).collect()
        == []
    )


def test_fingerprints_satisfy_concatenation_laws(spark):
    monoid = Fingerprints()
    a, b, c, ab, bc = map(F.col, ("a", "b", "c", "ab", "bc"))
    # Simulate long sequences with lengths far beyond the first power lookup table.
    fingerprint_cols = {
        name: monoid.of_item("id", F.lit(name)).withField("length", F.col("id") * scale)
        for name, scale in {"a": 3, "b": 70_001, "c": 2**33 + 5}.items()
    }
    df = spark.range(200).withColumns(fingerprint_cols)
    df = df.withColumns({"ab": monoid.joined(a, b), "bc": monoid.joined(b, c)})
    laws = [
        monoid.joined(ab, c) == monoid.joined(a, bc),
        monoid.joined(monoid.empty(), a) == a,
        monoid.without_head(bc, b) == c,
        monoid.without_tail(bc, c) == b,
        (monoid.joined(c, b) != bc) | (F.col("id") == 0),
    ]
    assert all(df.agg(*map(F.bool_and, laws)).first())
