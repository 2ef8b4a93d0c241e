"""Streaming source for a landing directory of Parquet files."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbline.sources.tables import read_table


@dataclass(frozen=True)
class LandingZone:
    """A landing directory and the maximum number of files per micro-batch (unlimited by default)."""

    landing_dir: str
    files_per_batch: int | None = None

    def drain(
        self,
        spark: SparkSession,
        schema: StructType,
        output_dir: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Run `process_batch` on all files not yet processed by the job checkpointed in `output_dir`.

        On restart, an unfinished micro-batch is replayed with the same files and batch ID. A handler
        that writes idempotently by batch ID therefore gets exactly-once semantics.
        """
        reader = spark.readStream.schema(schema)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        query = (
            reader.parquet(self.landing_dir)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{output_dir}/progress")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def create_replay_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    landing_dir: str,
    num_batches: int = 3,
) -> LandingZone:
    """Return a `LandingZone` that replays the table at `path` in about `num_batches` micro-batches.

    If the table has too few files, it is first split into smaller ones in `landing_dir`, which must
    not exist yet.
    """
    table = read_table(spark, path, schema)
    if len(table.inputFiles()) < num_batches:
        rows_per_file = math.ceil(table.count() / num_batches)
        table.write.option("maxRecordsPerFile", rows_per_file).parquet(landing_dir)
        path = landing_dir
        table = spark.read.schema(schema).parquet(landing_dir)
    return LandingZone(
        path, files_per_batch=math.ceil(len(table.inputFiles()) / num_batches)
    )
