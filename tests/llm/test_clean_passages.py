"""Test removal of benchmark passages from documents against a word-by-word reference."""

import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ebbline.llm.decontamination import extract_clean_passages, compute_contamination
from ebbline.llm.positional_index import write_index
from tests.llm.samples import generate_text, write_and_read_corpus

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# The benchmark items and texts are synthetic.
ITEMS = ["red fox runs", "blue é𝒳 9"]
TEXTS = [
    "  “Look”: the RED fox, runs! Then it rests.\n",
    "red fox runs",
    "...red fox runs red fox runs Blue É𝒳 9; blue é𝒳 9 end",
    "red red fox runs fox runs",
    f"{generate_text(1, 40_000)} red\tfox\r\nruns {generate_text(2, 40_000)}",
    " and so red fox runs" * 3000,
    "A red fox walks.",
    " ?! ",
    "",
    None,
]
ROWS = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "Once a red fox runs off")]


def reference_passages(doc_id, text, min_words):
    text = text or ""
    word_matches = [*WORD_PATTERN.finditer(text)]
    words = [match[0].encode().lower().decode() for match in word_matches]
    hit_starts = [i for i in range(len(words)) if " ".join(words[i : i + 3]) in ITEMS]
    hit_positions = {start + i for start in hit_starts for i in range(3)}
    if not hit_positions:
        return [(doc_id, 0, text)]
    offsets = [0, *(match.start() for match in word_matches[1:]), len(text)]
    runs = [
        [*run]
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if not is_hit
    ]
    valid_runs = (run for run in runs if len(run) >= min_words)
    return [
        (doc_id, run[0], text[offsets[run[0]] : offsets[run[-1] + 1]])
        for run in valid_runs
    ]


def build_contamination_report(docs, output_dir):
    items_df = docs.sparkSession.createDataFrame(
        [*enumerate(ITEMS)], "item_id int, text string"
    )
    return compute_contamination(write_index(docs, str(output_dir / "index")), items_df)


@pytest.fixture(scope="module")
def searched(spark, tmp_path_factory):
    docs = write_and_read_corpus(spark, ROWS, tmp_path_factory.mktemp("leaky"))
    clashing_cols = {name: F.lit(name) for name in ("row", "spans", "start")}
    return docs.withColumns(clashing_cols), build_contamination_report(
        docs, tmp_path_factory.mktemp("index")
    )


@pytest.mark.parametrize("min_words", [1, 3])
def test_passages_are_uncontaminated_word_runs(searched, many_partitions, min_words):
    actual = extract_clean_passages(*searched, min_words=min_words).collect()
    expected = [
        passage for row in ROWS for passage in reference_passages(*row, min_words)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_clean_passages_have_no_contamination(searched, tmp_path):
    clean_report = build_contamination_report(
        extract_clean_passages(*searched), tmp_path
    )
    (n_clean_words,) = searched[1].agg(F.sum(F.col("n_words") - F.col("n_hit"))).first()
    assert clean_report.agg(F.sum("n_hit"), F.sum("n_words")).first() == (
        0,
        n_clean_words,
    )


def test_rows_with_duplicate_ids_share_spans(spark, searched):
    docs = spark.createDataFrame(
        [(3, "a b c d e"), (3, "a"), (3, None)], "doc_id int, text string"
    )
    actual = extract_clean_passages(docs, searched[1]).collect()
    assert sorted(actual) == [(3, 0, "a"), (3, 0, "a "), (3, 4, "e")]


def test_empty_tables(searched):
    docs, report = searched
    assert extract_clean_passages(docs.limit(0), report).collect() == []
    expected = Counter((doc_id, 0, text or "") for doc_id, text in ROWS)
    assert (
        Counter(map(tuple, extract_clean_passages(docs, report.limit(0)).collect()))
        == expected
    )
