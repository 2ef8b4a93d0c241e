"""Schema-validated reads, idempotent writes and partition sizing for Parquet tables."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Stored types that convert losslessly to each declared type. Timestamps are read as UTC.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}

# Each sort buffers all of a task's rows, totaling up to 1 KB per row in queries with many windows.
ROWS_PER_TASK = 500_000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def check_schema(frame: DataFrame, schema: StructType, source: str) -> None:
    """Validate `frame` against `schema`, raising a single `SchemaError` that lists all mismatches."""
    actual_types = dict(frame.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"required column '{field.name}' is missing")
        elif actual_types[field.name] not in {
            expected_type,
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        }:
            errors.append(
                f"column '{field.name}' is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema` from a Parquet table.

    The schema is validated first, because Spark would silently fill a missing column with nulls.
    """
    check_schema(spark.read.parquet(path), schema, path)
    return spark.read.schema(schema).parquet(path)


def repartition_scan(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key`, keeping its partition count but using at least one per core.

    Use this for rows that are small but expensive to process, which Spark would otherwise coalesce
    into a few partitions based on their size.
    """
    return scan.repartition(
        max(scan.rdd.getNumPartitions(), _get_default_parallelism(scan)), key
    )


def ensure_parallelism(
    df: DataFrame, key: str, scan: DataFrame | None = None
) -> DataFrame:
    """Like `repartition_scan`, but skip the shuffle if there is already a partition per core.

    If `df` is not a plain scan, pass the scan it was filtered from as `scan`.
    """
    num_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return (
        df
        if num_partitions >= _get_default_parallelism(df)
        else df.repartition(_get_default_parallelism(df), key)
    )


def estimate_num_partitions(frame: DataFrame, size: int) -> int | None:
    """Return the partition count needed for `size` rows at up to `ROWS_PER_TASK` rows each.

    The count is rounded up to a multiple of the default parallelism. Returns None if the rows fit
    in one task, leaving the partitioning to Spark.
    """
    if size <= ROWS_PER_TASK:
        return None
    return math.ceil(
        size / (ROWS_PER_TASK * _get_default_parallelism(frame))
    ) * _get_default_parallelism(frame)


def saturates_shuffle_partitions(frame: DataFrame, size: int) -> bool:
    """Return whether `size` rows need at least the session's number of shuffle partitions."""
    shuffle_partitions = int(frame.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))
    return (estimate_num_partitions(frame, size) or 0) >= shuffle_partitions


def repartition_by_row_count(
    frame: DataFrame, key: str | Sequence[str], size: int
) -> DataFrame:
    """Repartition up to `size` rows by `key`, scaling the partition count with the row count.

    By default, Spark sizes partitions by compressed bytes and never exceeds the session's number of
    shuffle partitions.
    """
    num_partitions = estimate_num_partitions(frame, size)
    columns = [key] if isinstance(key, str) else key
    return (
        frame.repartition(num_partitions, *columns)
        if num_partitions
        else frame.repartition(*columns)
    )


@contextmanager
def enough_partitions(frame: DataFrame, size: int) -> Iterator[None]:
    """Temporarily increase the session's shuffle partitions if there are too few for `size` rows.

    Unlike `repartition_by_row_count`, this allows partial aggregation before the shuffle. The
    setting is session-wide, so it also affects queries that other threads start while it is active.
    """
    conf = frame.sparkSession.conf
    num_partitions = estimate_num_partitions(frame, size) or 0
    original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
    if num_partitions <= int(original_partitions):
        yield
        return
    conf.set(_SHUFFLE_PARTITIONS_KEY, num_partitions)
    try:
        yield
    finally:
        conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


def _get_default_parallelism(frame: DataFrame) -> int:
    return frame.sparkSession.sparkContext.defaultParallelism


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `frame` and return a DataFrame over the written files."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_partitioned(
    frame: DataFrame, path: str, partition_column: str, *, keep_others: bool
) -> None:
    """Write `frame` as a Parquet table partitioned by `partition_column`.

    If `keep_others` is set, only the partitions present in `frame` are replaced (dynamic partition
    overwrite); otherwise the whole table is overwritten.
    """
    overwrite_mode = "dynamic" if keep_others else "static"
    writer = frame.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy(partition_column).parquet(path)
