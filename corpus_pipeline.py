"""Pipeline from raw documents to packed training sequences. Part of `ebbline.llm`.

Each stage reads the output of the previous one. The three filter stages return rows unchanged, with
all their columns. Null texts are treated as empty strings, so only one null or empty text survives
deduplication. Empty input produces empty output. See the operators' docstrings for the handling of
null ids and duplicate rows.
"""

import argparse
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ebbline.llm import queries
from ebbline.llm.exact_dedup import drop_exact_duplicates
from ebbline.llm.packing import pack_pieces
from ebbline.llm.simhash import drop_near_duplicates
from ebbline.llm.toxicity import drop_toxic
from ebbline.session import get_session
from ebbline.sources import filesystem
from ebbline.workspace import stage

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "2m"
_COMPLETE = "_COMPLETE"


def _use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit, unless one is already configured.

    Each batch is copied several times off-heap, and Spark's default allows batches of up to 64 MB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


@contextmanager
def _restoring_batch_size(spark: SparkSession) -> Iterator[None]:
    """Revert `_use_small_batches` on exit. Stages are lazy, so they can't revert it themselves."""
    original_batch_size = spark.conf.get(_BATCH_SETTING, None)
    try:
        yield
    finally:
        if original_batch_size is None:
            spark.conf.unset(_BATCH_SETTING)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in `sf_dir`.

    Long texts are scored without truncation and null texts are scored as empty. Duplicate rows are
    either all kept or all dropped.
    """
    _use_small_batches(spark)
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id.

    Long texts are compared in full, null is treated as empty, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Long texts are hashed in full, all texts without words fall in the same cluster, and duplicate
    rows collapse to one.
    """
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its position in a training sequence and token ids.

    Long texts are split into multiple pieces. An empty or null text yields only the end token id.
    Duplicate rows are all packed.
    """
    _use_small_batches(spark)
    packed = pack_pieces(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)
    return packed.select(
        *(column for column in packed.columns if column != "ids"), "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`, writing each result as Parquet."""
    docs = queries.documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        with _restoring_batch_size(spark):
            docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Like `run`, but write each stage's table to `output_dir` and return the paths by stage name.

    Completed stages are skipped, so an interrupted job resumes where it stopped. Each attempt
    writes to a new directory, and nothing is deleted. Raises `ValueError` if existing tables were
    built from a different `data_dir`. Changes within `data_dir` are not detected, so use a new
    `output_dir` when the input changes.
    """
    docs = queries.documents(spark, data_dir)
    paths = {}
    for name, apply_stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        attempt_paths = [
            f"{stage_dir}/{attempt}"
            for attempt in filesystem.list_child_names(spark, stage_dir)
        ]
        path = next(
            (p for p in attempt_paths if _is_stage_complete(spark, p, data_dir)), None
        )
        if path is None:
            path = f"{stage_dir}/attempt-{uuid.uuid4().hex}"
            with _restoring_batch_size(spark):
                apply_stage(spark, docs, data_dir).write.parquet(path)
            filesystem.write_text(spark, f"{path}/{_COMPLETE}", data_dir)
        docs, paths[name] = spark.read.parquet(path), path
    return paths


def _is_stage_complete(spark: SparkSession, path: str, data_dir: str) -> bool:
    marker_path = f"{path}/{_COMPLETE}"
    source_dir = filesystem.exists(spark, marker_path) and filesystem.read_text(
        spark, marker_path
    )
    if source_dir and source_dir.rstrip("/") != data_dir.rstrip("/"):
        raise ValueError(f"{path} was made from {source_dir}, not from {data_dir}")
    return bool(source_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Publish the pipeline's tables and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="name the same folder again to resume")
    args = parser.parse_args(argv)
    spark = get_session("ebbline corpus pipeline")
    for name, path in publish(spark, args.data_dir, args.output_dir).items():
        print(f"{name:20}{spark.read.parquet(path).count():>16,}  {path}")


if __name__ == "__main__":
    main()
