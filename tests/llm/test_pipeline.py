"""Test the pipeline end to end, and every query on empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ebbline.llm import queries
from tests.llm.samples import (
    generate_text,
    simhash,
    find_simhash_groups,
    get_min_id,
    write_and_read_corpus,
)


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no-corpus")
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}").empty_table(), data_dir / name
        )
    return str(data_dir)


def test_pipeline_removes_toxic_and_duplicate_documents(spark, rows, tmp_path):
    # "grubworm" is a placeholder toxic term. Half of the documents containing it are unlabeled.
    toxic_rows = [
        (5000 + n, f"{generate_text(n, 20)}grubworm {generate_text(-n, 20)}")
        for n in range(60)
    ]
    write_and_read_corpus(spark, rows + toxic_rows, tmp_path / "documents.parquet")
    labels = {doc_id: 0 for doc_id, _ in rows[:90]} | {
        doc_id: 1 for doc_id, _ in toxic_rows[:30]
    }
    table = pa.table({"doc_id": [*labels], "toxic": [*labels.values()]})
    pq.write_table(table, tmp_path / "labels.parquet")

    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    id_by_text = {text or "": doc_id for doc_id, text in sorted_rows}
    ids = [*id_by_text.values()]
    groups = find_simhash_groups([*map(simhash, id_by_text)])
    expected = {get_min_id(ids[n] for n in group) for group in groups}

    pieces = corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0").collect()
    assert len(pieces) == len(expected) < len(id_by_text)
    assert {row.doc_id for row in pieces} == expected


def test_interrupted_job_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    write_and_read_corpus(
        spark,
        [(n, generate_text(n, 5)) for n in range(6)],
        tmp_path / "documents.parquet",
    )
    dirs = (str(tmp_path), str(tmp_path / "out"))
    calls = []

    def make_filter_stage(condition):
        def apply_stage(spark, docs, data_dir):
            calls.append(condition)
            return docs.filter(condition)

        return apply_stage

    stages = [
        ("first", make_filter_stage("doc_id > 0")),
        ("second", make_filter_stage("doc_id < 4")),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:1])
    corpus_pipeline.publish(spark, *dirs)
    # Simulate a second stage that was interrupted after a partial write.
    partial_output = tmp_path / "out" / "second" / "attempt-0"
    queries.documents(spark, dirs[0]).limit(1).write.parquet(str(partial_output))

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    paths = corpus_pipeline.publish(spark, *dirs)
    assert corpus_pipeline.publish(spark, *dirs) == paths
    assert calls == ["doc_id > 0", "doc_id < 4"] and partial_output.exists()
    assert sorted(
        row.doc_id for row in spark.read.parquet(paths["second"]).collect()
    ) == [1, 2, 3]


def test_publish_rejects_output_from_different_corpus(
    spark, small_dir, empty_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, data_dir: docs)]
    )
    corpus_pipeline.publish(spark, empty_dir, str(tmp_path))
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.publish(spark, small_dir, str(tmp_path))


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_stage_handles_empty_input(spark, no_docs, empty_dir, stage):
    result_df = stage[1](spark, no_docs, empty_dir)
    assert result_df.collect() == []
    assert result_df.dtypes == no_docs.dtypes or stage is corpus_pipeline.STAGES[-1]


@pytest.mark.parametrize(("chosen", "expected"), [(None, "2m"), ("16m", "16m")])
def test_arrow_batch_size_is_reduced_unless_configured(
    spark, empty_dir, chosen, expected
):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(conf_key)
    try:
        if chosen:
            spark.conf.set(conf_key, chosen)
        corpus_pipeline.remove_toxic(
            spark, queries.documents(spark, empty_dir), empty_dir
        )
        assert spark.conf.get(conf_key) == expected
    finally:
        spark.conf.unset(conf_key)


def test_pipeline_restores_session_config(spark, empty_dir, tmp_path, monkeypatch):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    spark.conf.unset(conf_key)
    corpus_pipeline.run(spark, empty_dir)
    corpus_pipeline.publish(spark, empty_dir, str(tmp_path))
    assert spark.conf.get(conf_key, None) is None


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.toxicity_scores,
        queries.exact_duplicates,
        queries.token_store_round_trip,
        queries.language_model_scores,
        queries.license_findings,
        queries.packed_sequences,
        queries.byte_bpe_round_trip,
        queries.ring_shards,
        queries.embedding_groups,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
