"""Corpus-wide word n-gram counts, co-located with the document blocks that use them.

A block holds a few megabytes of whole documents, dictionary-encoded against its own vocabulary.
N-grams are identified by 64-bit hashes. Counts are never pruned or broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ebbline.llm import arrays
from ebbline.llm.frames import stage_blobs, select_text_rows
from ebbline.llm.key_totals import (
    RANGE_BITS,
    compute_key_totals,
    pack_keys,
    unpack_keys,
    unpack_totals,
)

ORDER = 3
BLOCK_BYTES = 4 << 20
# Words are never empty, so the empty string is a safe end-of-document sentinel.
_END_TOKEN = b""
_BLOCK_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "training": pa.list_(pa.bool_()),
        "train_docs": pa.int64(),
        "train_tokens": pa.int64(),
        "lengths": pa.binary(),
        "vocabulary": pa.binary(),
        "tokens": pa.binary(),
    }
)


@dataclass(frozen=True)
class CountedCorpus:
    """Document blocks with the training counts of their n-grams, plus training set statistics."""

    blocks: DataFrame
    order: int
    train_docs: int
    train_tokens: int
    vocabulary_size: int


def count_ngrams(
    docs: DataFrame,
    training: Column,
    *,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
    range_bits: int = RANGE_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> CountedCorpus:
    """Count n-grams of up to `order` tokens in the rows where `training` is true.

    Text is tokenized by lower-casing A to Z, splitting on ASCII whitespace and appending an end
    token, so null or empty text has one token. Duplicate rows are counted separately, and long text
    is not truncated. Other columns are ignored. Empty input returns an empty corpus.
    """
    if not 1 <= order <= 4:
        raise ValueError("order must be from 1 to 4")
    texts_df = select_text_rows(
        docs, id_col, text_col, training.eqNullSafe(True).alias("training")
    )
    blocks_df = texts_df.mapInArrow(
        partial(_make_blocks, size=block_bytes), from_arrow_schema(_BLOCK_SCHEMA)
    )
    blocks_df = stage_blobs(
        blocks_df.withColumn("block", F.monotonically_increasing_id())
    )
    agg_exprs = F.count("*"), F.sum("train_docs"), F.sum("train_tokens")
    n_blocks, train_docs, train_tokens = blocks_df.agg(*agg_exprs).first()

    joined_df = blocks_df
    for n in range(1, order + 1):
        schema = "block bigint, keys binary, counts binary"
        counts_df = blocks_df.drop("doc_ids").mapInArrow(
            partial(_count_in_blocks, n=n), schema
        )
        totals_df = stage_blobs(compute_key_totals(counts_df, n_blocks, range_bits))
        joined_df = joined_df.join(
            totals_df.select("block", F.col("totals").alias(f"totals_{n}")), "block"
        )
        if n == 1:
            (vocabulary_size,) = totals_df.agg(F.sum("n_distinct")).first()
    return CountedCorpus(
        joined_df, order, train_docs or 0, train_tokens or 0, vocabulary_size or 0
    )


class Block:
    """One row of `CountedCorpus.blocks`, unpacked inside a task."""

    def __init__(self, row: dict) -> None:
        self.row = row
        self.lengths = arrays.unpack(row["lengths"])
        self.starts = arrays.lengths_to_bounds(self.lengths)[:-1]
        self.training = np.repeat(row["training"], self.lengths)
        self._vocabulary = unpack_keys(row["vocabulary"])
        self._tokens = arrays.unpack(row["tokens"])

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Block"]:
        """Lazily unpack each row of `batches` into a `Block`."""
        return map(cls, arrays.iter_rows(batches))

    def own_counts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's sorted distinct n-gram hashes and their block-local training counts."""
        if n == 1:
            train_token_ids = self._tokens[self.training]
            return self._vocabulary, np.bincount(
                train_token_ids, minlength=len(self._vocabulary)
            )
        keys, positions = self._sorted_ngrams(n)
        bounds = arrays.run_bounds(keys)
        return keys[bounds[:-1]], np.diff(
            arrays.lengths_to_bounds(self.training[positions])[bounds]
        )

    def counts(self, n: int, *, without_own_document: bool) -> np.ndarray:
        """Return the corpus-wide training count of the n-gram ending at each token."""
        totals = unpack_totals(self.row[f"totals_{n}"])
        if n == 1 and not without_own_document:
            return totals.astype(float)[self._tokens]
        keys, positions = self._sorted_ngrams(n)
        counts_in_key_order = np.repeat(totals, np.diff(arrays.run_bounds(keys)))
        if without_own_document:
            doc_indices = np.repeat(
                np.arange(len(self.lengths), dtype=np.int32), self.lengths
            )
            per_doc_counts = np.diff(arrays.run_bounds(keys, doc_indices[positions]))
            counts_in_key_order -= (
                np.repeat(per_doc_counts, per_doc_counts) * self.training[positions]
            )
        counts = np.empty(len(keys))
        counts[positions] = counts_in_key_order
        return counts

    def _sorted_ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys of the n-grams ending at each token, and those tokens' positions.

        Keys are hashes, except that unigrams use vocabulary indices, which sort in the same order.
        """
        if n == 1:
            return arrays.sort_with_indices(self._tokens)
        keys = word_hashes = self._vocabulary[self._tokens]
        for _ in range(n - 1):
            context_hashes = np.roll(keys, 1)
            context_hashes[self.starts] = 1
            keys = arrays.splitmix64(context_hashes) + word_hashes
        return arrays.sort_with_indices(keys)


def _make_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches, "text", size):
        doc_tokens = [
            [*text.lower().split(), _END_TOKEN] for text in batch["text"].to_pylist()
        ]
        lengths = np.array([*map(len, doc_tokens)])
        encoded = pa.array(doc_tokens, pa.list_(pa.binary())).values.dictionary_encode()
        hashes = map(
            xxhash.xxh3_64_intdigest, arrays.to_bytes_array(encoded.dictionary)
        )
        vocabulary, vocab_indices = np.unique(
            np.fromiter(hashes, np.uint64), return_inverse=True
        )
        is_training = batch["training"].to_numpy(zero_copy_only=False)
        block = {
            "doc_ids": batch["doc_id"].to_pylist(),
            "training": is_training,
            "train_docs": is_training.sum(),
            "train_tokens": lengths[is_training].sum(),
            "lengths": arrays.pack(lengths),
            "vocabulary": pack_keys(vocabulary),
            "tokens": arrays.pack(vocab_indices[encoded.indices.to_numpy()]),
        }
        yield pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)


def _count_in_blocks(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    for block in Block.each(batches):
        keys, counts = block.own_counts(n)
        packed_columns = {"keys": [pack_keys(keys)], "counts": [arrays.pack(counts)]}
        yield pa.record_batch({"block": [block.row["block"]]} | packed_columns)
