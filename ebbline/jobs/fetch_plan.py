"""Plan incremental vendor requests, to avoid refetching a full year of prices for each ticker."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators.gaps import build_fetch_requests
from ebbline.operators.universe import get_eligible_tickers
from ebbline.settings import ScreenSettings
from ebbline.sources.inputs import read_feed, read_listings
from ebbline.sources.tables import write_table


def plan_fetches(
    spark: SparkSession,
    feed_path: str,
    listings_path: str,
    output_dir: str,
    settings: ScreenSettings,
) -> DataFrame:
    """Overwrite `fetch_requests` with the date ranges of missing prices per eligible ticker."""
    tickers = get_eligible_tickers(read_listings(spark, listings_path), settings)
    requests = build_fetch_requests(read_feed(spark, feed_path), tickers, settings)
    return write_table(requests, f"{output_dir}/fetch_requests")
