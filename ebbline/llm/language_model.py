"""An n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the maximum-likelihood estimates of each order with a uniform
distribution over the vocabulary plus one unknown token. The weights depend on the context's bucket,
defined by the length of the longest context seen in training and the floor of its log2 count.

The weights are fitted by expectation-maximisation (EM) on leave-one-out counts: each training
document's tokens are predicted from the counts of all other training documents.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.arrays import run_bounds, sort_with_indices
from ebbline.llm.frames import stage_blobs
from ebbline.llm.ngram_counts import Block, CountedCorpus

BASE_SMOOTHING = 0.1

# Number of log2 buckets used to group counts and probabilities.
_NUM_COUNT_BUCKETS = 64
_EM_MAX_ITERATIONS = 500
_EM_TOLERANCE = 1e-6


def fit_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit mixture weights, indexed by context length, log2 context count and n-gram order.

    Order 0 is the uniform component. All training tokens are used. Within a bucket, tokens are
    binned by their estimates in steps of 0.5 on a log2 scale and represented by the bin mean, which
    bounds the rows held in memory per fit. An empty bucket uses the weights of the nearest
    non-empty bucket with the same context length, or equal weights if there is none.
    """
    corpus_stats = replace(corpus, blocks=None)
    sum_cols = [f"sum_{n}" for n in range(corpus.order + 1)]

    def bin_estimates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.each(batches):
            _, buckets, estimates = _compute_estimates(
                block, corpus_stats, deleted=True
            )
            bin_ids = buckets
            for estimate in estimates[1:]:
                log_bin = (2 - np.frexp(np.square(estimate))[1]) * (estimate > 0)
                bin_ids = bin_ids * (2 * _NUM_COUNT_BUCKETS) + log_bin
            train_indices = np.flatnonzero(block.training)
            sorted_bin_ids, token_indices = sort_with_indices(
                bin_ids[train_indices], train_indices
            )
            bounds = run_bounds(sorted_bin_ids)
            first_indices = token_indices[bounds[:-1]]
            bin_sums = [
                np.add.reduceat(estimate[token_indices], bounds[:-1])
                for estimate in estimates
            ]
            columns = [
                buckets[first_indices],
                bin_ids[first_indices],
                np.diff(bounds),
                *bin_sums,
            ]
            yield pa.record_batch(
                columns, names=["bucket", "cell", "tokens", *sum_cols]
            )

    def fit_bucket(bins: pa.Table) -> pa.Table:
        bucket = bins["bucket"][0].as_py()
        token_counts = bins["tokens"].to_numpy()
        active_cols = sum_cols[: bucket // _NUM_COUNT_BUCKETS + 2]
        estimates = (
            np.array([bins[name].to_numpy() for name in active_cols]) / token_counts
        )
        return pa.table(
            {
                "bucket": [bucket],
                "weights": [maximize_likelihood(estimates, token_counts)],
            }
        )

    schema = "bucket bigint, cell bigint, tokens bigint, " + ", ".join(
        f"{s} double" for s in sum_cols
    )
    bins = (
        corpus.blocks.drop("doc_ids")
        .mapInArrow(bin_estimates, schema)
        .groupBy("bucket", "cell")
    )
    bins = stage_blobs(
        bins.agg(*(F.sum(name).alias(name) for name in ("tokens", *sum_cols)))
    )
    weights_df = bins.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket bigint, weights array<double>"
    )
    return _build_weight_table(dict(weights_df.collect()), corpus.order)


def maximize_likelihood(estimates: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit one mixture weight per row of `estimates` using EM.

    Column `i` is observed `token_counts[i]` times. Add-one smoothing keeps every weight above 0.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(_EM_MAX_ITERATIONS):
        expected_counts = (
            weights * (estimates @ (token_counts / (weights @ estimates))) + 1
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return weights


def score_documents(
    corpus: CountedCorpus, weights: np.ndarray, base_smoothing: float = BASE_SMOOTHING
) -> DataFrame:
    """Return the log10 probability of every training and held-out document as `score`.

    The output also includes `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens` and `base_score` (the log10 probability under a unigram model with additive
    smoothing). Training documents are scored with their own counts included, so their scores are
    only comparable with each other.

    Rows with null or duplicate ids are scored separately, and other columns are ignored. With no
    training rows, every token is unknown and all scores are 0. Null or empty text is scored on its
    end token only, and long text is not truncated. Empty input returns an empty DataFrame.
    """
    corpus_stats = replace(corpus, blocks=None)
    weights_by_order = weights.reshape(-1, corpus.order + 1).T.copy()
    base_total = corpus.train_tokens + base_smoothing * (corpus.vocabulary_size + 1)

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.each(batches):
            counts, buckets, estimates = _compute_estimates(
                block, corpus_stats, deleted=False
            )
            mixture_probs = sum(
                weight[buckets] * estimate
                for weight, estimate in zip(weights_by_order, estimates)
            )
            base_probs = (counts + base_smoothing) / base_total
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block.row["doc_ids"], pa.int64()),
                    "held_out": ~block.training[block.starts],
                    "n_tokens": block.lengths,
                    "n_known": np.add.reduceat(
                        counts > 0, block.starts, dtype=np.int64
                    ),
                    "train_tokens": np.full(
                        len(block.lengths), corpus_stats.train_tokens
                    ),
                    "base_score": np.add.reduceat(np.log10(base_probs), block.starts),
                    "score": np.add.reduceat(np.log10(mixture_probs), block.starts),
                }
            )

    return corpus.blocks.mapInArrow(
        score_blocks,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double",
    )


def _compute_estimates(
    block: Block, sizes: CountedCorpus, *, deleted: bool
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each token's unigram count, context bucket and probability estimate for each order.

    Every word is followed by a token, so a context's count equals the count of the n-gram ending
    at the previous token.
    """
    counts = [
        block.counts(n + 1, without_own_document=deleted) for n in range(sizes.order)
    ]
    n_excluded = np.repeat(block.lengths, block.lengths) if deleted else 0
    uniform = np.full(len(counts[0]), 1 / (sizes.vocabulary_size + 1))
    total = sizes.train_tokens - n_excluded
    estimates = [
        uniform,
        np.where(total > 0, counts[0] / np.maximum(total, 1), uniform),
    ]
    buckets = np.zeros(len(uniform), np.int64)
    for length in range(1, sizes.order):
        context_counts = np.roll(counts[length - 1], 1)
        context_counts[block.starts] = sizes.train_docs - deleted
        estimates.append(counts[length] / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0,
            length * _NUM_COUNT_BUCKETS + np.frexp(context_counts)[1] - 1,
            buckets,
        )
    return counts[0], buckets, estimates


def _build_weight_table(
    weights_by_bucket: dict[int, list[float]], order: int
) -> np.ndarray:
    table = np.zeros((order, _NUM_COUNT_BUCKETS, order + 1))
    for length, log2_count in np.ndindex(order, _NUM_COUNT_BUCKETS):
        bucket = length * _NUM_COUNT_BUCKETS + log2_count
        candidates = sorted(
            other
            for other in weights_by_bucket
            if other // _NUM_COUNT_BUCKETS == length
        )
        nearest = min(candidates, key=lambda other: abs(other - bucket), default=None)
        table[length, log2_count, : length + 2] = weights_by_bucket.get(
            nearest, 1 / (length + 2)
        )
    return table
