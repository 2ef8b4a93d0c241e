"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

Features are binary indicators of the hashed n-grams in a text. Each is scaled by its log-count
ratio between toxic and clean texts, and a logistic regression is fitted on the result (Wang and
Manning, 2012). N-grams whose ratio is not statistically significant are excluded, so that long
clean texts don't accumulate noise into a high score.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from ebbline.llm.arrays import (
    lengths_to_bounds,
    split_into_spans,
    flatten,
    run_bounds,
    split_batches_by_size,
)
from ebbline.llm.frames import select_text_rows
from ebbline.workspace import stage

NGRAM_SIZES = (4, 5, 6, 7)
THRESHOLD = 0.3
MAX_EXAMPLES = 50_000

# The hash width is the only bound on model size.
_HASH_BITS = 22
# Feature selection keeps an n-gram if it is at least three times as likely in one class and its
# G statistic is significant at p = 0.0001.
_MIN_LOG_RATIO = log(3)
_MIN_EVIDENCE = 15.1
_BATCH_BYTES = 1 << 17
_WINDOW_CHARACTERS = 1 << 18
# Each task sees most hash values, so counts are shuffled as dense blocks of this many features.
_FEATURES_PER_BLOCK = 1 << 16
_EXAMPLES_PER_FILE = 4_200
# The regression runs many short iterations, so smaller tasks would only add overhead.
_EXAMPLES_PER_TASK = 12_500
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


@dataclass(frozen=True)
class ToxicityModel:
    """The selected hashed n-grams, with their log-count ratios and regression coefficients."""

    ngram_sizes: list[int]
    features: list[int]
    log_ratios: list[float]
    coefficients: list[float]
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Empty and null texts use only the intercept.

        Long texts are not truncated. They are processed in overlapping windows to bound memory use.
        """
        sizes = self.ngram_sizes
        intercept = self.intercept
        features = np.array(self.features, int)
        weights = np.multiply(self.log_ratios, self.coefficients)

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_mask = _feature_mask(features)
            for texts in batches:
                logits = np.full(len(texts), intercept)
                for span in split_into_spans(flatten(texts)[1], _BATCH_BYTES):
                    rows, hashes = _extract_hashed_ngrams(
                        texts[span], sizes, feature_mask
                    )
                    np.add.at(
                        logits[span], rows, weights[np.searchsorted(features, hashes)]
                    )
                yield pa.array(np.exp(-np.logaddexp(0, -logits)))

        return toxicity(F.coalesce(text, F.lit("")).cast("binary"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new single-row Parquet table."""
        schema = (
            "ngram_sizes array<int>, features array<int>, log_ratios array<double>, "
            "coefficients array<double>, intercept double"
        )
        spark.createDataFrame([asdict(self)], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model."""
        return cls(**spark.read.parquet(path).first().asDict())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    ngram_sizes: tuple[int, ...] = NGRAM_SIZES,
    max_examples: int = MAX_EXAMPLES,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model on the texts of at most `max_examples` labelled ids, sampled by id hash.

    Features come only from the text. Null ids and labels other than 0 and 1 are ignored. Duplicate
    ids or texts become one example, which is toxic if any of its labels is. If either class is
    missing, as with empty input, the model predicts a constant, which rejects nothing if no example
    was toxic. Null texts are treated as empty, and long texts are not truncated.
    """
    examples = _sample_examples(
        select_text_rows(docs, id_col, text_col),
        labels,
        max_examples,
        id_col,
        label_col,
    )
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    ratios = (
        _log_count_ratios(examples, ngram_sizes) if 0 < n_toxic < n_examples else {}
    )
    if not ratios:
        prior_odds = (n_toxic + 0.1) / (n_examples - n_toxic + 1)
        return ToxicityModel([*ngram_sizes], [], [], [], log(prior_odds))
    # This L2 penalty is equivalent to a standard normal prior on each coefficient.
    regression = LogisticRegression(
        regParam=1 / n_examples, standardization=False, maxIter=60, tol=1e-5
    )
    vectors = stage(_build_scaled_vectors(examples, ngram_sizes, ratios))
    fitted = regression.fit(vectors.coalesce(ceil(n_examples / _EXAMPLES_PER_TASK)))
    coefficients = fitted.coefficients.toArray().tolist()
    return ToxicityModel(
        [*ngram_sizes], [*ratios], [*ratios.values()], coefficients, fitted.intercept
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score strictly below `threshold`, unchanged.

    Each row is scored independently on its full text, so duplicates are all kept or all dropped.
    Null texts are treated as empty, and empty input returns an empty DataFrame.
    """
    return docs.filter(model.score(text_col) < threshold)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, limit: int, id_col: str, label_col: str
) -> DataFrame:
    valid_labels = labels.filter(
        F.col(id_col).isNotNull() & F.col(label_col).cast("double").isin(0, 1)
    )
    id_hash = F.xxhash64(id_col)
    # Downsample first so the final aggregation and sort stay small for any number of labels.
    candidates = valid_labels.filter(
        F.pmod(id_hash, F.lit(max(valid_labels.count(), 1))) < 2 * limit
    )
    label_per_id = candidates.groupBy(id_col).agg(F.max(label_col).cast("int"))
    sampled_labels = label_per_id.orderBy(id_hash).limit(limit).toDF("doc_id", "label")
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    examples = labelled.groupBy("text").agg(F.max("label").alias("label"))
    return stage(examples.coalesce(1 + limit // _EXAMPLES_PER_FILE))


def _log_count_ratios(examples: DataFrame, sizes: tuple[int, ...]) -> dict[int, float]:
    """Return the log-count ratios of the n-grams that pass feature selection, ordered by hash."""
    schema = "first_feature bigint, clean bigint, toxic bigint, counts binary"
    blocks = stage(examples.mapInArrow(partial(_count_in_blocks, sizes=sizes), schema))
    total_clean, total_toxic = blocks.agg(F.sum("clean"), F.sum("toxic")).first()
    if not (total_clean and total_toxic):
        return {}
    counts = blocks.groupBy("first_feature").applyInArrow(
        _sum_block_counts, "feature bigint, clean bigint, toxic bigint"
    )
    toxic_share = total_toxic / (total_clean + total_toxic)
    clean, toxic = F.col("clean"), F.col("toxic")
    # Smooth with one pseudocount, split between the classes in proportion to their totals.
    log_ratio = F.log1p(toxic / toxic_share) - F.log1p(clean / (1 - toxic_share))
    g_statistic = 2 * sum(
        n * F.log(F.greatest(n, F.lit(1)) / ((clean + toxic) * expected_share))
        for n, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    significant = counts.filter(
        (F.abs(log_ratio) >= _MIN_LOG_RATIO) & (g_statistic >= _MIN_EVIDENCE)
    )
    return dict(sorted(significant.select("feature", log_ratio).collect()))


def _count_in_blocks(
    batches: Iterator[pa.RecordBatch], sizes: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-class document frequencies as compressed blocks with their totals."""
    counts = np.zeros(2 << _HASH_BITS, np.int32)
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        rows, hashes = _extract_hashed_ngrams(batch["text"], sizes)
        np.add.at(counts, 2 * hashes + batch["label"].to_numpy()[rows], np.int32(1))
    for index, block in enumerate(counts.reshape(-1, 2 * _FEATURES_PER_BLOCK)):
        if block.any():
            yield pa.record_batch(
                {
                    "first_feature": [index * _FEATURES_PER_BLOCK],
                    "clean": [block[0::2].sum(dtype=np.int64)],
                    "toxic": [block[1::2].sum(dtype=np.int64)],
                    "counts": [zstandard.compress(block.tobytes(), 1)],
                }
            )


def _sum_block_counts(blocks: pa.Table) -> pa.Table:
    """Sum one block's counts across partitions and return one row per observed feature."""
    counts = np.zeros(2 * _FEATURES_PER_BLOCK, np.int64)
    for block in blocks["counts"]:
        counts += np.frombuffer(zstandard.decompress(block.as_py()), np.int32)
    clean, toxic = counts[0::2], counts[1::2]
    nonzero = np.flatnonzero(clean | toxic)
    features = blocks["first_feature"][0].as_py() + nonzero
    return pa.table(
        {"feature": features, "clean": clean[nonzero], "toxic": toxic[nonzero]}
    )


def _build_scaled_vectors(
    examples: DataFrame, sizes: tuple[int, ...], ratios: dict[int, float]
) -> DataFrame:
    features = np.array([*ratios])
    scales = np.array([*ratios.values()])

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_mask = _feature_mask(features)
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            rows, hashes = _extract_hashed_ngrams(batch["text"], sizes, feature_mask)
            indices = np.searchsorted(features, hashes).astype(np.int32)
            offsets = lengths_to_bounds(np.bincount(rows, minlength=batch.num_rows))
            sparse_fields = {
                "type": np.zeros(batch.num_rows, np.int8),
                "size": np.full(batch.num_rows, len(features), np.int32),
                "indices": pa.ListArray.from_arrays(offsets, indices),
                "values": pa.ListArray.from_arrays(offsets, scales[indices]),
            }
            vectors = pa.record_batch(sparse_fields).to_struct_array()
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    schema = StructType().add("label", IntegerType()).add("features", VectorUDT())
    return examples.mapInArrow(vectorize, schema)


def _feature_mask(features: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << _HASH_BITS, bool)
    mask[features] = True
    return mask


def _extract_hashed_ngrams(
    texts: pa.Array,
    sizes: tuple[int, ...] | list[int],
    wanted: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, n-gram hash) pairs as two parallel arrays.

    Texts are lowercased and padded with a space at both ends. `wanted` is an optional boolean mask
    of the hashes to keep.
    """
    padded = [
        f" {text.translate(_WHITESPACE_TO_SPACE).decode(errors='replace').lower()} "
        for text in texts.to_pylist()
    ]
    joined = "".join(padded)
    offsets = lengths_to_bounds([*map(len, padded)])
    pair_chunks = []
    for start in range(0, len(joined), _WINDOW_CHARACTERS):
        stop = start + _WINDOW_CHARACTERS + max(sizes) - 1
        code_points = np.frombuffer(joined[start:stop].encode("utf-32-le"), np.uint32)
        rows = np.repeat(
            np.arange(len(padded), dtype=np.int32), np.diff(offsets.clip(start, stop))
        )
        rolling_hash = np.ones(len(code_points) + 1, np.uint32)
        for size in range(1, max(sizes) + 1):
            rolling_hash = (rolling_hash[:-1] ^ code_points[size - 1 :]) * np.uint32(
                0x9E3779B1
            )
            if size in sizes:
                hashes = rolling_hash >> np.uint32(32 - _HASH_BITS)
                same_row = rows[: len(hashes)] == rows[size - 1 :]
                positions = np.flatnonzero(
                    same_row if wanted is None else same_row & wanted.take(hashes)
                )
                pair_chunks.append(
                    rows[positions].astype(np.int64) << _HASH_BITS | hashes[positions]
                )
        if sum(map(len, pair_chunks[1:])) > 1 << _HASH_BITS - 1:
            pair_chunks = [_sorted_unique(pair_chunks)]
    pairs = _sorted_unique(pair_chunks)
    return pairs >> _HASH_BITS, pairs & ((1 << _HASH_BITS) - 1)


def _sorted_unique(chunks: list[np.ndarray]) -> np.ndarray:
    values = np.concatenate(chunks)
    values.sort()
    return values[run_bounds(values)[:-1]]
