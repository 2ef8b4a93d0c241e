"""Plain Parquet tables with one `batch=N` partition per batch.

Each row is a version of its key, and `get_latest_per_key` selects the current one. Writes are
idempotent: rewriting a batch overwrites only its own partition, so a failed job loses no stored
rows and a restarted job creates no duplicates. The filters in this module enable partition pruning.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.grids import array_literal
from ebbline.sources import filesystem
from ebbline.sources.schemas import BAR_VERSIONS
from ebbline.sources.tables import estimate_num_partitions

# Supported bucket counts for hash-partitioning a batch of bars by ticker.
BUCKET_COUNTS = tuple(1 << bits for bits in range(13))

# Set Spark's defaults explicitly in case the cluster configuration overrides them.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def write_batch(
    rows: DataFrame,
    path: str,
    batch: int,
    partitions: Sequence[str] = (),
    order: Sequence[str] = (),
    size: int = 0,
) -> DataFrame:
    """Overwrite one batch of the table at `path` with `rows` and read the written rows back.

    `partitions` lists additional partition columns. Each partition is written to as few files as
    its size allows, sorted by `order`. If `size` (the batch's row count) is given, rows are spread
    evenly across tasks regardless of partition skew.
    """
    if partitions:
        if num_partitions := estimate_num_partitions(rows, size):
            repartitioned = rows.repartitionByRange(
                num_partitions, *partitions, *order, F.xxhash64(*rows.columns)
            )
        else:
            repartitioned = rows.hint("rebalance", *map(F.col, partitions))
        rows = repartitioned.sortWithinPartitions(*partitions, *order)
    batch_dir = f"{path}/batch={batch}"
    rows.write.mode("overwrite").options(**_WRITE_OPTIONS).partitionBy(
        *partitions
    ).parquet(batch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(batch_dir)


def read_batch(spark: SparkSession, path: str, batch: int) -> DataFrame:
    """Read a single batch."""
    return spark.read.parquet(f"{path}/batch={batch}")


def is_batch_committed(spark: SparkSession, path: str, batch: int) -> bool:
    """Return whether the batch has a `_SUCCESS` marker."""
    return filesystem.exists(spark, f"{path}/batch={batch}/_SUCCESS")


def get_last_committed_batch(spark: SparkSession, path: str) -> int:
    """Return the ID of the latest committed batch."""
    batch_dirs = (
        name
        for name in filesystem.list_child_names(spark, path)
        if name.startswith("batch=")
    )
    for batch in sorted(
        (int(name.removeprefix("batch=")) for name in batch_dirs), reverse=True
    ):
        if is_batch_committed(spark, path, batch):
            return batch
    raise FileNotFoundError(f"nothing has been stored in {path} yet")


def choose_bucket_count(scan: DataFrame) -> int:
    """Choose a bucket count for bars derived from `scan`: about one per input partition."""
    num_partitions = scan.rdd.getNumPartitions()
    return max(count for count in BUCKET_COUNTS if count <= max(num_partitions, 1))


def write_bars(
    bars: DataFrame,
    path: str,
    batch: int,
    buckets: int,
    pooled_until: int = date.min.year,
) -> DataFrame:
    """Write a batch of bars, partitioned by `last_year` and a ticker hash `bucket` such as `3of8`.

    `last_year` is an upper bound on the years in a partition. It equals the bar's year, except that
    all years through `pooled_until` share one partition. `buckets` may differ between batches.
    """
    if buckets not in BUCKET_COUNTS:
        raise ValueError(
            f"buckets must be a power of two up to {BUCKET_COUNTS[-1]}, got {buckets}"
        )
    partition_columns = {
        "last_year": F.greatest(F.year("date"), F.lit(pooled_until)),
        "bucket": F.concat(
            F.pmod(F.xxhash64("ticker"), F.lit(buckets)), F.lit(f"of{buckets}")
        ),
    }
    return write_batch(
        bars.withColumns(partition_columns),
        path,
        batch,
        [*partition_columns],
        ["ticker", "date"],
    )


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read all bar versions written by `write_bars`. Columns missing from the files are null."""
    return spark.read.schema(BAR_VERSIONS).parquet(path)


def filter_by_date_range(
    versions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Filter stored bars to an inclusive date range."""
    in_range = F.col("date").between(str(first_day), str(last_day))
    return versions.filter((F.col("last_year") >= first_day.year) & in_range)


def filter_by_tickers(versions: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filter stored bars to the tickers in `tickers`.

    Ticker hashes prune bucket partitions, and the min/max ticker range enables Parquet data
    skipping within the sorted files.
    """
    ticker_hash = F.pmod(F.xxhash64("ticker"), F.lit(BUCKET_COUNTS[-1]))
    hashes, min_ticker, max_ticker = tickers.agg(
        F.collect_set(ticker_hash), F.min("ticker"), F.max("ticker")
    ).first()
    buckets = sorted(
        {
            f"{ticker_hash % count}of{count}"
            for ticker_hash in hashes
            for count in BUCKET_COUNTS
        }
    )
    in_buckets = F.array_contains(array_literal(buckets, "string"), F.col("bucket"))
    pruned = versions.filter(
        in_buckets & F.col("ticker").between(min_ticker, max_ticker)
    )
    return pruned.join(tickers.select("ticker").distinct(), "ticker", "left_semi")


def append_and_read_affected_days(
    rows: DataFrame, path: str, batch: int, day: str, unit: str, size: int = 0
) -> DataFrame:
    """Write a batch of up to `size` rows and return all stored rows for the dates it contains.

    The table is partitioned by `period`: the `day` column truncated to `unit` ('year' or 'month').
    """
    with_period = rows.withColumn("period", F.trunc(day, unit).cast("string"))
    written = write_batch(with_period, path, batch, ["period"], [day], size)
    date_bounds = F.min(day).cast("string"), F.max(day).cast("string")
    periods, min_date, max_date = written.agg(
        F.collect_set("period"), *date_bounds
    ).first()
    stored = rows.sparkSession.read.schema(written.schema).parquet(path)
    pruned = stored.filter(
        F.col("period").isin(periods) & F.col(day).between(min_date, max_date)
    )
    # Broadcast the dates (one row per day). A shuffle join would send a whole backfill to one task.
    affected_days = F.broadcast(written.select(day).distinct())
    return pruned.join(affected_days, day, "left_semi").select(*rows.columns)
