"""Jobs that run the screen on the stored feed and write the resulting signal history."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators.histories import build_alerted_history, signal_history
from ebbline.operators.screen import screened_bars, get_screened_series
from ebbline.settings import ScreenSettings
from ebbline.sources.history_csv import read_history_csv, write_history_csv
from ebbline.sources.inputs import read_feed, read_listings
from ebbline.sources.tables import write_table


def write_signal_history(
    spark: SparkSession,
    feed_path: str,
    listings_path: str,
    output_dir: str,
    settings: ScreenSettings,
) -> DataFrame:
    """Write the `signal_history` table for all eligible tickers over the lookback window."""
    feed = read_feed(spark, feed_path)
    listings = read_listings(spark, listings_path)
    bars = get_screened_series(feed, listings, settings)
    return write_table(signal_history(bars, settings), f"{output_dir}/signal_history")


def export_alerted_history(
    spark: SparkSession,
    feed_path: str,
    listings_path: str,
    output_dir: str,
    settings: ScreenSettings,
) -> DataFrame:
    """Export the history of alerted tickers as CSV, overwriting the `alerted_history` directory."""
    bars = screened_bars(
        read_feed(spark, feed_path), read_listings(spark, listings_path), settings
    )
    path = f"{output_dir}/alerted_history"
    write_history_csv(build_alerted_history(bars, settings), path)
    return read_history_csv(spark, path)
