"""Test the deleted interpolation language model against a dictionary-based reference."""

from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbline.llm.language_model import fit_weights, maximize_likelihood, score_documents
from ebbline.llm.ngram_counts import count_ngrams
from tests.llm.samples import split_words


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [0, 0, *split_words(text), 1]
    return [*zip(tokens, tokens[1:], tokens[2:])]


def count_ngrams_and_contexts(text: str | None) -> Counter:
    """Count n-grams of each order and their contexts, keyed with None as the last token."""
    ngrams = [trigram[-n:] for trigram in extract_trigrams(text) for n in (1, 2, 3)]
    return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)


def is_training_doc(doc_id: int | None) -> bool:
    return doc_id is not None and doc_id % 5 != 0


class ReferenceModel:
    def __init__(self, rows) -> None:
        self.counts = Counter()
        for doc_id, text in rows:
            self.counts.update(
                count_ngrams_and_contexts(text) if is_training_doc(doc_id) else ()
            )
        self.vocabulary = [
            ngram[0] for ngram in self.counts if len(ngram) == 1 and ngram != (None,)
        ]

    def estimates(
        self, trigram: tuple, held_out_counts: Counter
    ) -> tuple[tuple[int, int], list[float]]:
        bucket = (0, 0)
        probs = [1 / (len(self.vocabulary) + 1)]
        for n in (1, 2, 3):
            ngram = trigram[-n:]
            context = (*trigram[-n:-1], None)
            context_count = self.counts[context] - held_out_counts[context]
            probs.append(
                (self.counts[ngram] - held_out_counts[ngram]) / max(context_count, 1)
            )
            if context_count and n > 1:
                bucket = n - 1, context_count.bit_length() - 1
        return bucket, probs

    def probability(self, trigram: tuple, weights: np.ndarray) -> float:
        bucket, probs = self.estimates(trigram, Counter())
        return weights[bucket] @ probs


@pytest.fixture(scope="module")
def plain(rows):
    return ReferenceModel(rows)


@pytest.fixture(scope="module")
def corpus(docs):
    """Count n-grams with many blocks and few ranges, so groups of blocks are pre-aggregated."""
    return count_ngrams(
        docs, F.col("doc_id") % 5 != 0, block_bytes=30_000, range_bits=2
    )


@pytest.fixture(scope="module")
def weights(corpus):
    return fit_weights(corpus)


def test_scores_match_reference_model(corpus, weights, plain, rows):
    assert corpus.blocks.count() > 8
    total, expected = plain.counts[(None,)], []
    for doc_id, text in rows:
        counts = [plain.counts[trigram[-1:]] for trigram in extract_trigrams(text)]
        base_score = sum(
            log10((n + 0.1) / (total + 0.1 * (len(plain.vocabulary) + 1)))
            for n in counts
        )
        score = sum(
            log10(plain.probability(trigram, weights))
            for trigram in extract_trigrams(text)
        )
        n_known = np.count_nonzero(counts)
        expected.append(
            (
                doc_id,
                not is_training_doc(doc_id),
                len(counts),
                n_known,
                total,
                base_score,
                score,
            )
        )
    actual = score_documents(corpus, weights).collect()
    sorted_tables = (
        sorted(table, key=lambda row: str(row[:3])) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables, strict=True):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )

    text_counts = Counter(text for _, text in rows)
    unseen_ids = {
        doc_id
        for doc_id, text in rows
        if text_counts[text] == 1 and not is_training_doc(doc_id)
    }
    score_ratios = [
        row.score / row.base_score for row in actual if row.doc_id in unseen_ids
    ]
    assert np.median(score_ratios) < 0.85


def test_weights_approximate_em_over_all_held_out_tokens(weights, plain, rows):
    held_out = defaultdict(list)
    for doc_id, text in rows:
        doc_counts = count_ngrams_and_contexts(text)
        for trigram in extract_trigrams(text) if is_training_doc(doc_id) else ():
            bucket, probs = plain.estimates(trigram, doc_counts)
            held_out[bucket].append(probs[: bucket[0] + 2])
    for bucket, probs in held_out.items():
        expected = maximize_likelihood(np.transpose(probs), np.ones(len(probs)))
        assert weights[bucket][: len(expected)] == pytest.approx(expected, abs=0.03)


def test_em_recovers_known_mixture_weights():
    component_probs = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    token_counts = 1e6 * np.array([0.25, 0.75]) @ component_probs
    assert maximize_likelihood(component_probs, token_counts) == pytest.approx(
        [0.25, 0.75], abs=1e-3
    )


def test_probabilities_sum_to_one_in_any_context(weights, plain, rows):
    first, second, _ = extract_trigrams(rows[20][1])[5]
    for context in ((0, 0), (first, second), ("unseen", second), ("unseen", "unseen")):
        words = [*plain.vocabulary, "unknown"]
        assert sum(
            plain.probability((*context, w), weights) for w in words
        ) == pytest.approx(1)


def test_scores_are_zero_without_training_rows(docs, rows):
    corpus = count_ngrams(docs, F.lit(False), order=1)
    actual = score_documents(corpus, fit_weights(corpus)).collect()
    assert [row[3:] for row in actual] == [(0, 0, 0, 0)] * len(rows)
