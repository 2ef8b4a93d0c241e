"""On-disk token id storage with Re-Pair compression and random access.

A store is a directory with two Parquet tables. `shards` has one row per shard, holding the grammar
for a group of whole documents totaling about a million tokens. Each write task produces one `part`
with token offsets starting at 0, and `parts` records each part's global start offset. Write tasks
therefore need no coordination.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ebbline.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    split_into_spans,
    pack,
    iter_rows,
    unpack,
)
from ebbline.llm.frames import count_below, select_text_rows, write_blobs
from ebbline.llm.grammar import MIN_PAIR_COUNT, Grammar, compress
from ebbline.llm.tokens import (
    WorkerSingleton,
    WordCache,
    encode_documents,
    load_tokenizer,
)

SHARD_TOKENS = 1 << 20

_GRAMMAR_ARRAYS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = pa.schema(
    dict.fromkeys(
        ("part", "offset", "n_tokens", "min_id", "max_id", "terminals"), pa.int64()
    )
    | dict.fromkeys(("doc_ids", "doc_lengths"), pa.list_(pa.int64()))
    | dict.fromkeys(_GRAMMAR_ARRAYS, pa.binary())
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    min_pair_count: int = MIN_PAIR_COUNT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize the documents, append `end_id` to each, and write them to a new store in id order.

    Empty or null text is encoded as just `end_id`. A document longer than `shard_tokens` produces
    an oversized shard. Null ids sort first, and rows with duplicate ids are all written, ordered by
    text hash. Other columns are ignored, and empty input produces an empty store.
    """
    compress_fn = partial(
        _compress_shards,
        tokenizer=load_tokenizer(docs.sparkSession, tokenizer_path),
        end_id=end_id,
        shard_tokens=shard_tokens,
        min_count=min_pair_count,
    )
    sorted_docs = _sort_by_doc_id(select_text_rows(docs, id_col, text_col))
    shards = write_blobs(
        sorted_docs.mapInArrow(compress_fn, from_arrow_schema(_SHARD_SCHEMA)),
        f"{path}/shards",
    )
    # The unpartitioned window is safe because it has only one row per write task.
    part_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` for each document.

    If `doc_ids` is given, shards are pruned by id range and only those documents are decompressed.
    """
    shards = _read_shards(spark, path)
    if doc_ids is not None:
        min_id = min(doc_ids, default=0)
        max_id = max(doc_ids, default=0)
        shards = shards.where((F.col("min_id") <= max_id) & (F.col("max_id") >= min_id))
    return shards.mapInArrow(
        partial(_expand_documents, wanted=doc_ids), _DOCUMENT_SCHEMA
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at offsets [start, stop) as one (`start`, `ids`) row per overlapping shard."""

    def extract_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_rows(batches):
            shard_start = shard["start"]
            local_start = max(start - shard_start, 0)
            local_stop = min(stop - shard_start, shard["n_tokens"])
            token_ids = _unpack_grammar(shard).extract(local_start, local_stop)
            yield pa.record_batch(
                {"start": [shard_start + local_start], "ids": [token_ids.tobytes()]}
            )

    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    shards = _read_shards(spark, path)
    part_ids = [
        row.part for row in shards.where(overlaps).select("part").distinct().collect()
    ]
    overlapping_shards = shards.where(F.col("part").isin(part_ids) & overlaps)
    return overlapping_shards.mapInArrow(extract_range, "start bigint, ids binary")


def _sort_by_doc_id(df: DataFrame) -> DataFrame:
    """Range-partition and sort using only id quantiles. `orderBy` would scan all texts twice."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = [i / num_partitions for i in range(num_partitions)]
    (boundaries,) = df.agg(
        F.percentile_approx("doc_id", quantiles, accuracy=20 * num_partitions)
    ).first()
    partition_id = count_below((boundaries or [])[1:], F.col("doc_id"))
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "doc_id", F.xxhash64("text")
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    shards = spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
        f"{path}/shards"
    )
    # Safe to broadcast: there is one part per file, and the driver already holds the file listing.
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    return shards.join(parts, "part").withColumn(
        "start", F.col("part_start") + F.col("offset")
    )


def _compress_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer: WorkerSingleton[WordCache],
    end_id: int,
    shard_tokens: int,
    min_count: int,
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for doc_ids, token_ids, bounds in encode_documents(
        batches, tokenizer.get(), end_id
    ):
        for span in split_into_spans(bounds, shard_tokens):
            shard_token_ids = token_ids[bounds[span.start] : bounds[span.stop]]
            grammar = compress(shard_token_ids, min_count)
            shard = {
                "part": TaskContext.get().partitionId(),
                "offset": offset,
                "n_tokens": len(shard_token_ids),
                "min_id": pc.min(doc_ids[span]).as_py(),
                "max_id": pc.max(doc_ids[span]).as_py(),
                "terminals": grammar.terminals,
                "doc_ids": doc_ids[span].to_pylist(),
                "doc_lengths": np.diff(bounds)[span],
            } | {name: pack(getattr(grammar, name)) for name in _GRAMMAR_ARRAYS}
            offset += len(shard_token_ids)
            yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)


def _unpack_grammar(shard: dict) -> Grammar:
    return Grammar(
        shard["terminals"], *(unpack(shard[name]) for name in _GRAMMAR_ARRAYS)
    )


def _expand_documents(
    batches: Iterator[pa.RecordBatch], wanted: Sequence[int] | None
) -> Iterator[pa.RecordBatch]:
    requested_ids = set(wanted or ())
    for shard in iter_rows(batches):
        doc_ids, bounds = shard["doc_ids"], lengths_to_bounds(shard["doc_lengths"])
        if wanted is None:
            spans = [(0, len(doc_ids))]
        else:
            spans = [
                (i, i + 1)
                for i, doc_id in enumerate(doc_ids)
                if doc_id in requested_ids
            ]
        grammar = _unpack_grammar(shard) if spans else None
        for start, stop in spans:
            span_bounds = bounds[start : stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[start:stop], pa.int64()),
                    "start": shard["start"] + span_bounds[:-1],
                    "n_tokens": np.diff(span_bounds),
                    "ids": binary_array(
                        grammar.extract(span_bounds[0], span_bounds[-1]),
                        span_bounds - span_bounds[0],
                    ),
                }
            )
