"""Test exact deduplication against a reference that groups by the full text."""

from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from ebbline.llm import queries, sql
from ebbline.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from ebbline.operators.sieve import Sieve
from tests.helpers import assert_same_rows


def reference_exact_dedup(rows, select_id) -> dict[str, tuple[int | None, int]]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {
        text: (select_id(set(ids) - {None}, default=None), len(ids))
        for text, ids in groups.items()
    }


def test_marks_each_row_with_its_duplicate_group(docs, rows, many_partitions):
    marked_df = mark_exact_duplicates(docs)
    groups = reference_exact_dedup(rows, max)
    expected = [
        (doc_id, *groups[text or ""], doc_id == groups[text or ""][0], "digest")
        for doc_id, text in rows
    ]
    actual = marked_df.select(
        "doc_id", "keep_id", "group_size", "kept", "digest"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_keeps_one_unmodified_row_per_text(docs, rows):
    deduplicated = drop_exact_duplicates(docs, keep="smallest").collect()
    expected = [
        (text, doc_id) for text, (doc_id, _) in reference_exact_dedup(rows, min).items()
    ]
    assert Counter((row.text or "", row.doc_id) for row in deduplicated) == Counter(
        expected
    )
    assert set(deduplicated) <= set(docs.collect())


def test_query_matches_reference_sql(spark, small_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(sql.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, small_dir).toArrow(), expected)


@pytest.mark.parametrize(("words", "most"), [(1, 5000), (1024, 520)])
def test_sieve_has_no_false_negatives_even_when_saturated(spark, words, most):
    ids_df = spark.range(5000)
    candidates_df, _ = Sieve(
        ids_df.filter(F.col("id") % 10 == 0), "id", words=words
    ).split(ids_df, "id")
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(0, 5000, 10)) and len(candidate_ids) <= most
