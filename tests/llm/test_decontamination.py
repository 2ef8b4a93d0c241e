"""Test phrase search and decontamination against a brute-force scan of synthetic text."""

import random
import re
from collections import Counter
from itertools import groupby

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ebbline.llm import queries, sql
from ebbline.llm.decontamination import compute_contamination
from ebbline.llm.positional_index import find_phrases, read_index, write_index
from tests.helpers import assert_same_rows
from tests.llm.samples import write_and_read_corpus
from tests.meters import measure_shuffle_write_bytes

ITEMS = "item_id bigint, text string"
PHRASES = "phrase_id bigint, terms array<string>"


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrase_matches(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for pos in range(start, min(start + len(phrase) + slop, len(words))):
            if words[pos] == remaining[0] and not (remaining := remaining[1:]):
                yield start, pos + 1
                break


def reference_contamination(rows, items, size=10, slop=0):
    windows = [
        (item_id, words[start : start + size])
        for item_id, text in items
        if (words := extract_terms(text))
        for start in range(max(len(words) - size + 1, 1))
    ]
    results = Counter()
    for doc_id, text in rows:
        words, hit_positions, matched_ids = extract_terms(text), set(), set()
        for item_id, window in windows:
            for span in find_phrase_matches(words, window, slop):
                hit_positions.update(range(*span))
                matched_ids.add(item_id)
        starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
        stops = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
        item_ids = tuple(sorted(map(str, matched_ids - {None})))
        results[
            doc_id, len(words), len(hit_positions), tuple(zip(starts, stops)), item_ids
        ] += 1
    return results


def count_report_rows(report):
    rows = report.collect()
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), tuple(row.item_ids)) for row in rows
    )


@pytest.fixture(scope="module")
def index(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    write_index(docs, path)
    return read_index(spark, path)


@pytest.fixture(scope="module")
def items(rows):
    def get_passage(row_idx, start, stop):
        return " ".join(extract_terms(rows[row_idx][1])[start:stop])

    longest_idx = max(range(len(rows)), key=lambda i: len(rows[i][1] or ""))
    return [
        (1, get_passage(20, 0, 14).title().replace("Ñ", "ñ").replace(" ", "_-\n")),
        (2, f"unseen {get_passage(21, 5, 15)} unseen {get_passage(21, 15, 24)}"),
        (9, get_passage(110, 3, 15)),
        (10, get_passage(110, 5, 15)),
        (10, get_passage(110, 15, 25)),
        (None, get_passage(7, 10, 21)),
        (3, get_passage(longest_idx, -11, None)),
        (4, get_passage(-1, 0, 9)),
        *[(5, "ONE two")] * 2,
        *enumerate(
            ["one", "two one", "日本語 🙂", "a b \xa0", "y" * 20_000, "", None, "?!"],
            20,
        ),
    ]


def test_shards_store_postings_contiguously_by_term(index, rows):
    shards = [
        pq.read_table(file.removeprefix("file://"))
        for file in index.postings.inputFiles()
    ]
    for terms in (shard["term"].to_pylist() for shard in shards):
        assert len([*groupby(terms)]) == len(set(terms))
    expected = Counter(term for _, text in rows for term in [*extract_terms(text), ""])
    assert (
        Counter(term for shard in shards for term in shard["term"].to_pylist())
        == expected
    )
    assert sorted(row.frequency for row in index.lexicon.collect()) == sorted(
        expected.values()
    )


def test_contamination_matches_reference_on_edge_cases(spark, index, rows, items):
    clashing_cols = {
        name: F.lit(name)
        for name in ("terms", "words", "first", "phrase_id", "item_ids")
    }
    report = compute_contamination(
        index, spark.createDataFrame(items, ITEMS).withColumns(clashing_cols)
    )
    expected = reference_contamination(rows, items)
    assert count_report_rows(report) == expected
    assert {("10", "9"), ("20", "5"), ("1",), ("2",), ("3",)} <= {
        row[-1] for row in expected
    }


def test_benchmark_above_broadcast_threshold_with_slop(
    spark, index, rows, items, many_partitions
):
    options = {"window_words": 4, "slop": 1, "max_broadcast_bytes": 0}
    report = compute_contamination(
        index, spark.createDataFrame(items, ITEMS), **options
    )
    assert count_report_rows(report) == reference_contamination(
        rows, items, size=4, slop=1
    )


@pytest.mark.parametrize(("slop", "zones_per_pass"), [(0, 40), (3, 10**6)])
def test_finds_overlapping_and_repeated_phrases(spark, tmp_path, slop, zones_per_pass):
    rng = random.Random(slop)
    texts = [rng.choices("abcd", [9, 5, 2, 1], k=rng.randrange(90)) for _ in range(50)]
    phrases = [
        rng.choices("abcde", [6, 4, 3, 2, 1], k=rng.randint(1, 6)) for _ in range(40)
    ]
    docs = write_and_read_corpus(
        spark, [*enumerate(map(" ".join, texts))], tmp_path / "docs"
    )
    index = write_index(docs, str(tmp_path))
    phrases_df = spark.createDataFrame([*enumerate([*phrases, [], None])], PHRASES)
    matches_df = find_phrases(index, phrases_df, slop, zones_per_pass=zones_per_pass)
    matches_df = matches_df.join(index.documents(), "row").select(
        "phrase_id", "doc_id", "start", "stop"
    )
    assert sorted(matches_df.collect()) == [
        (phrase_id, doc_id, *span)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for span in find_phrase_matches(words, phrase, slop)
    ]


def test_posting_lists_of_frequent_terms_are_not_shuffled(
    spark, tmp_path, many_partitions
):
    rows = [*((i, "the of " * 1000) for i in range(100)), (100, "the rare of word the")]
    index = write_index(
        write_and_read_corpus(spark, rows, tmp_path / "docs"), str(tmp_path)
    )
    phrases_df = spark.createDataFrame([(1, rows[-1][1].split())], PHRASES)
    matches = []
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: matches.extend(find_phrases(index, phrases_df).collect())
    )
    assert [(row.start, row.stop) for row in matches] == [
        (0, 5)
    ] and shuffle_bytes < 20_000


def test_query_matches_reference_sql_without_python_udfs(spark, small_dir, capsys):
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
    expected = conn.sql(sql.BENCHMARK_CONTAMINATION_SQL).to_arrow_table()
    report = queries.benchmark_contamination(spark, small_dir)
    assert_same_rows(report.toArrow(), expected)
    assert True in expected["contaminated"].to_pylist()
    report.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_empty_tables_produce_no_matches(spark, index, rows, no_docs, items, tmp_path):
    assert count_report_rows(
        compute_contamination(index, spark.createDataFrame([], ITEMS))
    ) == (reference_contamination(rows, []))
    empty_index = write_index(no_docs, str(tmp_path))
    assert (
        compute_contamination(
            empty_index, spark.createDataFrame(items, ITEMS)
        ).collect()
        == []
    )
