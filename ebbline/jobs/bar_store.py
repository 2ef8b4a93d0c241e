"""A versioned store of daily bars that upserts corrections and missing days from vendor responses.

Batch 0 of the `bars` table is the initial snapshot, and each merge appends its inserted and updated
bars as the next batch. A bar's current version is the one in the latest batch that contains it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators.bars import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    get_changed_bars,
    current_bars,
)
from ebbline.operators.newest import get_latest_per_key
from ebbline.operators.payloads import (
    parse_payloads,
    get_payload_bars,
    payload_rejects,
    get_valid_payload_records,
)
from ebbline.sources import batches
from ebbline.sources.inputs import read_feed, read_payloads
from ebbline.workspace import stage


def create_store(
    spark: SparkSession, feed_path: str, store_dir: str, buckets: int | None = None
) -> DataFrame:
    """Initialize the store from the feed's current bars, unless it is already initialized."""
    if not batches.is_batch_committed(spark, f"{store_dir}/bars", 0):
        feed = read_feed(spark, feed_path)
        _initialize_store(
            current_bars(feed), store_dir, buckets or batches.choose_bucket_count(feed)
        )
    return read_store(spark, store_dir)


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the current bars as of the last committed batch."""
    return _get_current_bars(_read_committed_versions(spark, store_dir)).select(
        *BAR_KEY, *BAR_VALUE_COLUMNS
    )


def merge_payloads(
    spark: SparkSession, payloads_path: str, store_dir: str, buckets: int | None = None
) -> DataFrame:
    """Upsert responses into the store, and return all current bars with this merge's `outcome`.

    The merge reads only the affected partitions and writes only changed bars. Invalid records are
    written to `rejects`.
    """
    bars_path = f"{store_dir}/bars"
    batch_id = batches.get_last_committed_batch(spark, bars_path) + 1
    parsed = stage(parse_payloads(read_payloads(spark, payloads_path)))
    batches.write_batch(payload_rejects(parsed), f"{store_dir}/rejects", batch_id)

    existing_bars = find_overlapping_bars(
        _read_committed_versions(spark, store_dir), get_valid_payload_records(parsed)
    )
    changes = get_changed_bars(existing_bars, get_payload_bars(parsed))
    batches.write_bars(
        changes, bars_path, batch_id, buckets or batches.choose_bucket_count(parsed)
    )
    outcome = (
        F.when(F.col("batch") == batch_id, F.col("outcome"))
        .otherwise("kept")
        .alias("outcome")
    )
    return _get_current_bars(_read_committed_versions(spark, store_dir)).select(
        *BAR_KEY, *BAR_VALUE_COLUMNS, outcome
    )


def copy_store(
    spark: SparkSession, store_dir: str, output_dir: str, buckets: int | None = None
) -> DataFrame:
    """Compact a store into a new one, copying the current bars and omitting superseded versions."""
    if batches.is_batch_committed(spark, f"{output_dir}/bars", 0):
        raise FileExistsError(f"{output_dir} holds a store already")
    versions = _read_committed_versions(spark, store_dir)
    _initialize_store(
        _get_current_bars(versions),
        output_dir,
        buckets or batches.choose_bucket_count(versions),
    )
    return read_store(spark, output_dir)


def find_overlapping_bars(versions: DataFrame, incoming_bars: DataFrame) -> DataFrame:
    """Return the current bars whose ticker and year both appear in `incoming_bars`."""
    (years,) = incoming_bars.agg(F.collect_set(F.year("date"))).first()
    return _get_current_bars(
        batches.filter_by_tickers(
            versions.filter(F.col("last_year").isin(years)), incoming_bars
        )
    )


def _initialize_store(bars: DataFrame, store_dir: str, buckets: int) -> None:
    snapshot = bars.select(
        *BAR_KEY, *BAR_VALUE_COLUMNS, "fetched_at", F.lit("inserted").alias("outcome")
    )
    batches.write_bars(snapshot, f"{store_dir}/bars", 0, buckets)


def _read_committed_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    last_batch_id = batches.get_last_committed_batch(spark, f"{store_dir}/bars")
    return batches.read_bars(spark, f"{store_dir}/bars").filter(
        F.col("batch") <= last_batch_id
    )


def _get_current_bars(versions: DataFrame) -> DataFrame:
    bars = versions.select(
        *BAR_KEY, *BAR_VALUE_COLUMNS, "fetched_at", "outcome", "batch"
    )
    snapshot = bars.filter(F.col("batch") == 0)
    changes = bars.filter(F.col("batch") > 0)
    # While the change set is small, Spark broadcasts its keys and avoids shuffling the snapshot.
    unchanged = snapshot.join(changes, list(BAR_KEY), "left_anti")
    return get_latest_per_key(changes, BAR_KEY, ["batch"]).unionByName(unchanged)
