"""Incremental jobs that process the vendor's price records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators import market, quality, running, screen
from ebbline.operators.bars import (
    BAR_KEY,
    FEED_PRECEDENCE,
    current_bars,
    rejected_records,
)
from ebbline.operators.newest import get_latest_per_key
from ebbline.operators.universe import filter_eligible, with_industry
from ebbline.settings import ScreenSettings
from ebbline.sources import batches
from ebbline.sources.inputs import read_listings
from ebbline.sources.schemas import PRICE_FEED
from ebbline.sources.tables import repartition_by_row_count, write_table
from ebbline.streaming.landing import LandingZone
from ebbline.workspace import stage

_ALL_YEARS = 9999


def refresh_alerts(
    spark: SparkSession,
    landing: LandingZone,
    listings_path: str,
    output_dir: str,
    settings: ScreenSettings,
    buckets: int | None = None,
) -> DataFrame:
    """Ingest new records and overwrite the published `alerts` after each micro-batch.

    Each ticker's latest readings are stored per lookback window and recomputed only if the ticker
    has new records in that window. A run for a different date rebuilds the readings from the stored
    bars, even if there are no new files. Records with invalid dates go to `rejected_records`.
    """
    listings = read_listings(spark, listings_path)
    bars_path = f"{output_dir}/bars"
    readings_path = f"{output_dir}/readings/{settings.first_day}_{settings.as_of}"
    published_alerts = []

    def get_or_compute_readings(batch_id: int) -> DataFrame:
        if batches.is_batch_committed(spark, readings_path, batch_id):
            return batches.read_batch(spark, readings_path, batch_id)
        has_previous = batches.is_batch_committed(spark, readings_path, batch_id - 1)
        previous = (
            batches.read_batch(spark, readings_path, batch_id - 1)
            if has_previous
            else None
        )
        readings = compute_latest_readings(
            batches.read_bars(spark, bars_path), batch_id, previous, settings
        )
        return batches.write_batch(readings, readings_path, batch_id)

    def publish_alerts(batch_id: int) -> None:
        alert_readings = get_or_compute_readings(batch_id).filter(
            screen.is_alert(settings)
        )
        alerts = screen.alert_table(
            filter_eligible(alert_readings, listings, settings), listings
        )
        published_alerts.append(write_table(alerts, f"{output_dir}/alerts"))

    def process_batch(feed: DataFrame, batch_id: int) -> None:
        batches.write_batch(
            rejected_records(feed), f"{output_dir}/rejected_records", batch_id
        )
        new_bars = current_bars(feed, screen.SCREEN_VALUE_COLUMNS)
        num_buckets = buckets or batches.choose_bucket_count(feed)
        # Years before the lookback window are pooled, as no run for this date or later reads them.
        batches.write_bars(
            new_bars,
            bars_path,
            batch_id,
            num_buckets,
            pooled_until=settings.first_day.year - 1,
        )
        publish_alerts(batch_id)

    landing.drain(spark, PRICE_FEED, output_dir, process_batch)
    if not published_alerts:
        publish_alerts(batches.get_last_committed_batch(spark, bars_path))
    return published_alerts[-1]


def compute_latest_readings(
    versions: DataFrame,
    batch_id: int,
    previous: DataFrame | None,
    settings: ScreenSettings,
) -> DataFrame:
    """Compute each ticker's latest readings from the stored bar versions.

    If `previous` readings are given, only tickers that changed in `batch_id` are recomputed.
    """
    recent_versions = batches.filter_by_date_range(versions, *settings.lookback)
    if previous is None:
        return screen.latest_readings(
            _get_current_bars(recent_versions, *screen.SCREEN_VALUE_COLUMNS), settings
        )
    changed_tickers = (
        recent_versions.filter(F.col("batch") == batch_id).select("ticker").distinct()
    )
    bars = _get_current_bars(
        batches.filter_by_tickers(recent_versions, changed_tickers),
        *screen.SCREEN_VALUE_COLUMNS,
    )
    unchanged_readings = previous.join(changed_tickers, "ticker", "left_anti")
    return screen.latest_readings(bars, settings).unionByName(unchanged_readings)


def refresh_latest_indicators(
    spark: SparkSession,
    landing: LandingZone,
    output_dir: str,
    buckets: int | None = None,
) -> DataFrame:
    """Ingest new records and publish the changed `latest_indicators` after each micro-batch.

    A ticker is updated incrementally if all its new bars are later than its last published bar.
    Only tickers with a late, duplicate or corrected bar are recomputed from their stored history.
    The last batch of `all_indicators` is a full snapshot of all tickers.
    """
    bars_path = f"{output_dir}/bars"
    snapshot_path = f"{output_dir}/all_indicators"

    def process_batch(feed: DataFrame, batch_id: int) -> None:
        new_bars = current_bars(feed, ["close"])
        num_buckets = buckets or batches.choose_bucket_count(feed)
        # Histories are always read in full, so partitioning by year would only create more files.
        pending_bars = batches.write_bars(
            new_bars, bars_path, batch_id, num_buckets, pooled_until=_ALL_YEARS
        )
        pending_bars = pending_bars.select(*BAR_KEY, "close")
        previous = None
        valid_state = None
        if batch_id > 0:
            previous = batches.read_batch(spark, snapshot_path, batch_id - 1)
            stale_tickers = stage(
                running.find_invalidated_tickers(previous, pending_bars)
            )
            valid_state = previous.join(stale_tickers, "ticker", "left_anti")
            versions = batches.filter_by_tickers(
                batches.read_bars(spark, bars_path), stale_tickers
            )
            pending_bars = pending_bars.join(
                stale_tickers, "ticker", "left_anti"
            ).union(_get_current_bars(versions, "close"))
        updates = running.update_latest_indicators(pending_bars, valid_state)
        latest = batches.write_batch(
            updates, f"{output_dir}/latest_indicators", batch_id
        )
        if previous is not None:
            latest = previous.join(latest, "ticker", "left_anti").unionByName(latest)
        batches.write_batch(latest, snapshot_path, batch_id)

    landing.drain(spark, PRICE_FEED, output_dir, process_batch)
    return batches.read_batch(
        spark, snapshot_path, batches.get_last_committed_batch(spark, snapshot_path)
    ).drop("memory")


def refresh_industry_weeks(
    spark: SparkSession,
    landing: LandingZone,
    listings_path: str,
    output_dir: str,
    settings: ScreenSettings,
) -> DataFrame:
    """Ingest new records and update the affected weeks in `industry_weeks` after each micro-batch.

    Each week is re-aggregated from its current bars, so a correction replaces the earlier value.
    """
    listings = read_listings(spark, listings_path)
    weeks_path = f"{output_dir}/industry_weeks"

    def process_batch(feed: DataFrame, batch_id: int) -> None:
        new_bars = current_bars(feed, screen.SCREEN_VALUE_COLUMNS)
        new_bars = new_bars.withColumn("week_start", F.trunc("date", "week"))
        versions = batches.append_and_read_affected_days(
            new_bars, f"{output_dir}/bars", batch_id, "week_start", "year", feed.count()
        )
        bars = with_industry(
            get_latest_per_key(versions, BAR_KEY, FEED_PRECEDENCE), listings, settings
        )
        batches.write_batch(market.aggregate_industry_weeks(bars), weeks_path, batch_id)

    landing.drain(spark, PRICE_FEED, output_dir, process_batch)
    return _read_latest_records(spark, weeks_path, "industry", "week_start")


def monitor_feed(
    spark: SparkSession, landing: LandingZone, output_dir: str
) -> DataFrame:
    """Ingest new records and update `feed_health` for their fetch dates after each micro-batch."""
    deliveries_path = f"{output_dir}/deliveries"
    health_path = f"{output_dir}/feed_health"

    def process_batch(feed: DataFrame, batch_id: int) -> None:
        new_deliveries = quality.extract_delivery_metrics(feed)
        deliveries = batches.append_and_read_affected_days(
            new_deliveries,
            deliveries_path,
            batch_id,
            "fetch_date",
            "month",
            feed.count(),
        )
        # Each batch stores a record at most once, so deduplicating before the shuffle saves little.
        records = repartition_by_row_count(
            deliveries, "record_id", deliveries.count()
        ).distinct()
        batches.write_batch(
            quality.compute_hourly_health(records), health_path, batch_id
        )

    landing.drain(spark, PRICE_FEED, output_dir, process_batch)
    return _read_latest_records(spark, health_path, "fetch_date", "fetch_hour")


def _get_current_bars(versions: DataFrame, *value_columns: str) -> DataFrame:
    """Return the latest stored version of each bar, partitioned by ticker.

    Each batch stores at most one version of a bar, so deduplicating before the shuffle saves little.
    """
    by_ticker = versions.select(*BAR_KEY, *value_columns, *FEED_PRECEDENCE).repartition(
        "ticker"
    )
    return get_latest_per_key(by_ticker, BAR_KEY, FEED_PRECEDENCE).drop(
        *FEED_PRECEDENCE
    )


def _read_latest_records(spark: SparkSession, path: str, *keys: str) -> DataFrame:
    return get_latest_per_key(spark.read.parquet(path), keys, ["batch"]).drop("batch")
