"""Test the toxicity classifier against a dict-based n-gram reference and on held-out texts."""

import os
import tracemalloc
from collections import Counter
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbline.llm import queries, toxicity
from ebbline.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, train_toxicity
from tests.llm.samples import generate_text, write_and_read_corpus

# Placeholder toxic terms made up for these tests.
INSULTS = ("grubworm", "blörkhead", "snivelwit")


def generate_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 30)}{INSULTS[seed % 3]} {generate_text(-seed, 30)}"


@pytest.fixture(scope="module")
def examples(spark, tmp_path_factory):
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 60))
        for n in range(400)
    ]
    return write_and_read_corpus(
        spark,
        [*rows, rows[0], (400, None), (None, "x")],
        tmp_path_factory.mktemp("tox"),
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark, examples):
    edge_case_labels = [(0, 0), (1, None), (2, 7), (400, 0), (None, 1), (999, 1)]
    valid_labels = [(n, int(n % 4 == 0)) for n in range(300)]
    return train_toxicity(
        examples, make_labels_df(spark, valid_labels + edge_case_labels)
    )


def reference_features(text: str | None) -> set[int]:
    padded = f" {text or ''} ".translate(dict.fromkeys(range(9, 14), " ")).lower()
    features = set()
    for start in range(len(padded)):
        ngram_hash = 1
        for size, character in enumerate(padded[start : start + 7], 1):
            ngram_hash = (ngram_hash ^ ord(character)) * 0x9E3779B1 % 2**32
            features.update([ngram_hash >> 10] * (size >= 4))
    return features


def test_log_ratios_and_scores_match_reference(examples, model):
    scored_df = examples.select(
        "doc_id", "text", model.score("text").alias("score")
    ).distinct()
    rows = scored_df.collect()
    clean_counts = Counter()
    toxic_counts = Counter()
    for doc_id, text, _ in rows:
        if doc_id in range(300):
            (clean_counts if doc_id % 4 else toxic_counts).update(
                reference_features(text)
            )
    toxic_share = toxic_counts.total() / (clean_counts.total() + toxic_counts.total())
    ratios = {}
    for feature, total in (clean_counts + toxic_counts).items():
        ratio = log1p(toxic_counts[feature] / toxic_share) - log1p(
            clean_counts[feature] / (1 - toxic_share)
        )
        cells = (toxic_counts[feature], toxic_share), (
            clean_counts[feature],
            1 - toxic_share,
        )
        if (
            abs(ratio) >= log(3)
            and 2 * sum(n * log(n / total / p) for n, p in cells if n) >= 15.1
        ):
            ratios[feature] = ratio
    assert dict(zip(model.features, model.log_ratios)) == pytest.approx(ratios)

    weights = dict(zip(model.features, model.coefficients))
    for _, text, score in rows:
        logit = sum(
            ratios[n] * weights[n] for n in reference_features(text) & ratios.keys()
        )
        assert score == pytest.approx(1 / (1 + exp(-logit - model.intercept)))


def test_model_includes_all_discriminative_ngrams(spark, tmp_path):
    noise = np.random.default_rng(0).integers(97, 123, (2, 12_000), np.uint8)
    rows = [(n, f"{noise[n % 2].tobytes().decode()} {n}") for n in range(30)]
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(30)])
    assert (
        len(
            train_toxicity(
                write_and_read_corpus(spark, rows, tmp_path), labels_df
            ).features
        )
        > 90_000
    )


def test_windowed_extraction_preserves_ngrams_and_bounds_memory(monkeypatch):
    long_text = pa.array([generate_text(0, 1000).encode() * 1000])
    tracemalloc.start()
    toxicity._extract_hashed_ngrams(long_text, toxicity.NGRAM_SIZES)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert long_text.nbytes > 5e6 and peak < 100e6

    monkeypatch.setattr(toxicity, "_WINDOW_CHARACTERS", 5)
    texts = [generate_toxic_text(1), "", "İß\t日本語 🙂", "ab"]
    row_indices, features = toxicity._extract_hashed_ngrams(
        pa.array(texts, pa.binary()), toxicity.NGRAM_SIZES
    )
    expected = [
        (n, feature)
        for n, text in enumerate(texts)
        for feature in sorted(reference_features(text))
    ]
    assert [*zip(row_indices.tolist(), features.tolist())] == expected


def test_drops_only_toxic_held_out_texts(examples, model):
    clean_df = drop_toxic(examples.filter("doc_id >= 300"), model)
    assert clean_df.dtypes == examples.dtypes
    assert {row.doc_id for row in clean_df.collect()} == {
        400,
        *(n for n in range(300, 400) if n % 4),
    }


def test_clean_texts_score_below_threshold(docs, rows, model):
    scores = [score for (score,) in docs.select(model.score("text")).collect()]
    assert len(scores) == len(rows) and all(0 < score < THRESHOLD for score in scores)


def test_scoring_covers_full_text_without_crossing_row_boundaries(spark, model):
    texts = [
        (generate_text(1, 50_000) + INSULTS[1].upper(),),
        ("gr",),
        ("ub",),
        ("wo",),
        ("rm",),
        (None,),
    ]
    df = spark.createDataFrame(texts, "text string").coalesce(1)
    toxic_score, *other_scores = (
        score for (score,) in df.select(model.score("text")).collect()
    )
    assert toxic_score > 0.9 and len(set(other_scores)) == 1


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert ToxicityModel.load(spark, str(tmp_path / "model")) == model


def test_model_trained_without_toxic_labels_drops_nothing(spark, examples):
    model = train_toxicity(
        examples, make_labels_df(spark, [(n, 0) for n in range(99)]), max_examples=5
    )
    assert model.intercept == pytest.approx(-4.094, abs=1e-3)
    assert drop_toxic(examples, model).count() == examples.count()


def test_accuracy_on_held_out_sample_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scored_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    positive_rates = dict(labeled_df.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert positive_rates[1] > 0.6 and positive_rates[0] < 0.05
