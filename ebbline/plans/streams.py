"""Queries that replay a stored table through a streaming job and return the final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbline.plans.dataset import SCREEN_SETTINGS, Dataset
from ebbline.sources.schemas import PRICE_FEED, PRICE_PAYLOADS
from ebbline.streaming import feed, payloads
from ebbline.streaming.landing import LandingZone, create_replay_source
from ebbline.workspace import create_scratch_dir


def _prepare_replay(
    spark: SparkSession, path: str, schema: StructType
) -> tuple[LandingZone, str]:
    """Return a landing zone that replays the table, and an output directory for the job."""
    scratch_dir = create_scratch_dir(spark, "stream")
    return (
        create_replay_source(spark, path, schema, f"{scratch_dir}/landing"),
        f"{scratch_dir}/output",
    )


def stream_alert_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final published alerts after all late and corrected bars are processed."""
    data = Dataset(spark, data_dir)
    landing, output_dir = _prepare_replay(spark, data.feed_path, PRICE_FEED)
    return feed.refresh_alerts(
        spark, landing, data.listings_path, output_dir, SCREEN_SETTINGS
    )


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest MACD, RSI and signal."""
    landing, output_dir = _prepare_replay(
        spark, Dataset(spark, data_dir).feed_path, PRICE_FEED
    )
    return feed.refresh_latest_indicators(spark, landing, output_dir)


def stream_industry_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly volume and traded value per industry."""
    data = Dataset(spark, data_dir)
    landing, output_dir = _prepare_replay(spark, data.feed_path, PRICE_FEED)
    return feed.refresh_industry_weeks(
        spark, landing, data.listings_path, output_dir, SCREEN_SETTINGS
    )


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly feed health metrics."""
    landing, output_dir = _prepare_replay(
        spark, Dataset(spark, data_dir).feed_path, PRICE_FEED
    )
    return feed.monitor_feed(spark, landing, output_dir)


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all vendor responses and return the current bars."""
    landing, output_dir = _prepare_replay(
        spark, Dataset(spark, data_dir).payloads_path, PRICE_PAYLOADS
    )
    return payloads.ingest_landing_payloads(spark, landing, output_dir)
