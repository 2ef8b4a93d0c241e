"""Materialize intermediate results in shared storage so that they survive executor loss."""

import uuid
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from ebbline.sources import filesystem
from ebbline.sources.tables import write_table

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. Local mode falls back to the warehouse."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory in shared storage that is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute and checkpoint `frame`, preserving its partitions."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Write `frame` to a temporary Parquet table and read it back.

    This has more setup overhead than `materialize`, but stores bar data far more compactly and
    gives Spark accurate size statistics for choosing a join strategy.
    """
    return write_table(frame, f"{create_scratch_dir(frame.sparkSession, 'stage')}/rows")


def union_parts(parts: Iterable[DataFrame]) -> DataFrame | None:
    """Union DataFrames that have the same columns, or return None if `parts` is empty.

    Multiple parts are appended sequentially to a Parquet table, so the query plan does not grow
    with their number as it would with `union`. A single part is returned unchanged.
    """
    parts = iter(parts)
    first = next(parts, None)
    second = next(parts, None)
    if second is None:
        return first
    path = f"{create_scratch_dir(first.sparkSession, 'parts')}/rows"
    for part in chain([first, second], parts):
        part.write.mode("append").parquet(path)
    return first.sparkSession.read.schema(first.schema).parquet(path)
