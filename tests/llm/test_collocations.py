"""Test phrase counts and collocations against a Counter-based reference on synthetic text."""

import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from ebbline.llm import phrase_counts, phrase_runs, queries, sql
from ebbline.llm.collocations import mine_collocations, rank_collocations
from ebbline.llm.hat_trie import WORD_BITS, HatTrie, to_ids, to_keys
from ebbline.llm.phrase_counts import count_phrases
from ebbline.llm.phrase_runs import Run
from tests.helpers import assert_same_rows
from tests.llm.samples import edge_case_texts, generate_text

COUNTS_SCHEMA = "lang string, phrase string, n_words int, count bigint"


def reference_ngram_counts(rows):
    """Count n-grams of up to three words per language. The empty tuple holds the word total."""
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                stops = range(start, min(start + 3, len(words)) + 1)
                counts.update((lang, tuple(words[start:stop])) for stop in stops)
    return counts


def filter_frequent_ngrams(counts, min_count):
    return sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts.items()
        if count >= min_count or not words
    )


def reference_collocations(counts, min_count, top_k):
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    nested_bigrams = {
        (lang, bigram)
        for (lang, words), count in candidates.items()
        for bigram in (words[:2], words[1:])
        if len(words) == 3 and 100 * count >= 50 * counts[lang, bigram]
    }
    rows_by_lang = defaultdict(list)
    for lang, words in candidates.keys() - nested_bigrams:
        count = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        scores = [10**6 * count * count // (left * right) for left, right in splits]
        min_split = splits[scores.index(min(scores))]
        rows_by_lang[lang].append(
            (" ".join(words), count, *min_split, counts[lang, ()], min(scores))
        )
    for rows in rows_by_lang.values():
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return sorted(
        (lang, rank, *row)
        for lang, rows in rows_by_lang.items()
        for rank, row in enumerate(rows[:top_k], 1)
    )


@pytest.mark.parametrize("burst_keys", [2, 50, 10**6])
def test_trie_counts_exactly_and_bursts_only_above_threshold(burst_keys):
    rng = np.random.default_rng(0)
    trie = HatTrie(burst_keys)
    expected = Counter()
    for size in (0, 1, 3000, 40, 3000):
        ids = np.minimum(rng.zipf(1.3, (3, size)), (1 << WORD_BITS) - 1)
        ids[:2, : size // 9] = (1 << WORD_BITS) - 1
        trie.add(to_keys(*ids))
        expected.update(map(tuple, ids.T.tolist()))
    keys, counts = trie.items()
    assert dict(zip(map(tuple, to_ids(keys).T.tolist()), counts.tolist())) == expected
    assert len(trie) == len(keys) == len(expected)
    assert trie.depth() == (1 if burst_keys > len(keys) else 3)


@settings(deadline=None, max_examples=150)
@given(
    strategies.lists(
        strategies.tuples(strategies.sampled_from(["a", "a b", ""]), edge_case_texts)
    ),
    strategies.integers(1, 60),
    strategies.sampled_from([16, 1000]),
)
def test_counts_are_independent_of_window_size_and_spills(
    rows, window_bytes, task_keys
):
    rows = [*rows, ("a", "at least one word")]
    columns = [
        [lang.encode() for lang, _ in rows],
        [f"{text}\n".encode() for _, text in rows],
    ]
    batch = pa.record_batch(columns, names=["lang", "text"])
    runs = phrase_counts._count_partition(
        [batch[:1], batch[1:]], task_keys, window_bytes
    )
    actual = phrase_counts._select_frequent_phrases(
        phrase_counts._merge_runs(pa.Table.from_batches(runs)), 1
    )
    decoded = [
        (lang.decode(), phrase.decode(), *rest)
        for lang, phrase, *rest in zip(*actual.to_pydict().values())
    ]
    assert sorted(decoded) == filter_frequent_ngrams(reference_ngram_counts(rows), 1)


def test_spill_writes_sorted_runs_and_colocates_subtrees():
    batch = pa.record_batch(
        {"lang": [b"en"], "text": [f"{generate_text(0, 5000)}\n".encode()]}
    )
    partitions = defaultdict(set)
    for row in pa.Table.from_batches(
        phrase_counts._count_partition([batch], 10**6, 1000)
    ).to_pylist():
        run = Run.from_row(row)
        phrases = [*zip(*(run.words.take(ids).to_pylist() for ids in run.ids))]
        assert phrases == sorted(set(phrases))
        for phrase in phrases:
            partitions[phrase[:2]].add(row["partition"])
    assert {*map(len, partitions.values())} == {1} and len(
        set.union(*partitions.values())
    ) > 100


def test_merge_result_is_unchanged_when_vocabulary_overflows_packed_key(monkeypatch):
    words = pa.array([b"", b"c", b"a", b"b"])
    ids = np.random.default_rng(0).integers(0, 4, (2, 3, 50), np.int32)
    runs = [Run(words, word_ids, np.arange(50)) for word_ids in ids]
    expected = Run.merged(runs).to_row()
    monkeypatch.setattr(phrase_runs, "WORD_BITS", 1)
    assert Run.merged(runs).to_row() == expected


def test_skewed_partitions_are_split_to_fit_task_limit(spark, many_partitions):
    # Most phrases share one bigram prefix, which has far more continuations than fit in a task.
    rows = [
        ("en", " ".join(f"of the w{n * k % 700}" for k in range(99))) for n in range(60)
    ]
    rows += [
        (None, "la la la la"),
        ("und", "La\tla"),
        ("", "x; y"),
        ("zz", "..."),
        ("en", None),
    ]
    docs = spark.createDataFrame(rows, "lang string, text string")
    counts_df = count_phrases(docs, min_count=3, task_keys=256, window_bytes=500)
    assert sorted(counts_df.collect()) == filter_frequent_ngrams(
        reference_ngram_counts(rows), 3
    )
    assert len({file.split("/")[-3] for file in counts_df.inputFiles()}) > 1


def test_collocations_match_reference_on_edge_cases(docs, rows, many_partitions):
    expected = reference_collocations(
        reference_ngram_counts((None, text) for _, text in rows), 3, 40
    )
    assert sorted(mine_collocations(docs, min_count=3, top=40).collect()) == expected
    assert len(expected) == 40


def test_scores_are_exact_and_ties_break_deterministically(spark):
    large_count = 3_000_000_000_000_001
    counts = {
        "": 9 * large_count,
        "x": large_count,
        "y": large_count + 1,
        "x y": large_count,
    }
    # The splits of "a b c" tie only after rounding. Its count is 50% of "a b", just under for "b c".
    counts |= {
        "a": 10**6,
        "b": 10**6,
        "c": 1_050_001,
        "a b": 20,
        "b c": 21,
        "a b c": 10,
    }
    # In UTF-16, unlike UTF-8, the emoji would sort before the fullwidth letter.
    counts |= dict.fromkeys(["🙂", "ｚ", "🙂 🙂", "ｚ ｚ"], 10)
    count_rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    actual = sorted(
        rank_collocations(spark.createDataFrame(count_rows, COUNTS_SCHEMA)).collect()
    )
    ngram_counts = {
        ("en", tuple(phrase.split())): count for phrase, count in counts.items()
    }
    assert actual == reference_collocations(ngram_counts, 10, 2000)
    assert [row.phrase for row in actual] == ["ｚ ｚ", "🙂 🙂", "x y", "a b c", "b c"]
    assert (actual[2].score, actual[3].l, actual[3].r) == (999_999, 10**6, 21)


def test_query_matches_reference_sql(spark, small_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(sql.COLLOCATIONS_SQL).to_arrow_table()
    assert_same_rows(queries.collocations(spark, small_dir).toArrow(), expected)
    assert expected.num_rows


def test_empty_corpus_returns_no_collocations(no_docs):
    assert mine_collocations(no_docs, lang_col=None).collect() == []
