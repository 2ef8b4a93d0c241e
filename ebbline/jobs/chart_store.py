"""A store of chart data for all tickers, hash-partitioned by ticker for fast lookups."""

import re
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators.bars import current_bars, filter_feed_by_date
from ebbline.operators.charts import CHART_FREQUENCIES, build_technical_charts
from ebbline.operators.indicators import CHAIKIN_LONG, CHAIKIN_SHORT
from ebbline.settings import ScreenSettings
from ebbline.sources import filesystem
from ebbline.sources.inputs import read_feed, read_listings
from ebbline.sources.schemas import CHARTS
from ebbline.sources.tables import write_partitioned

# Partition directory names include the bucket count, so readers don't need to configure it.
_BUCKET_FOLDER = re.compile(r"bucket=\d+of(\d+)")


def publish_charts(
    spark: SparkSession,
    feed_path: str,
    listings_path: str,
    output_dir: str,
    settings: ScreenSettings,
    frequencies: tuple[str, ...] = CHART_FREQUENCIES,
    chaikin_short: int = CHAIKIN_SHORT,
    chaikin_long: int = CHAIKIN_LONG,
    buckets: int = 16,
) -> DataFrame:
    """Overwrite `chart_store` with the charts of all tickers, hashed into `buckets` partitions."""
    recent_feed = filter_feed_by_date(read_feed(spark, feed_path), *settings.lookback)
    listings = read_listings(spark, listings_path)
    chart_options = frequencies, chaikin_short, chaikin_long
    charts = build_technical_charts(
        current_bars(recent_feed),
        listings,
        settings,
        *chart_options,
        recent_feed.count(),
    )
    bucket = F.concat(F.crc32("ticker") % buckets, F.lit(f"of{buckets}"))
    bucketed_charts = charts.withColumn("bucket", bucket)
    sort_columns = "bucket", "ticker", "frequency", "period_start"
    sorted_charts = bucketed_charts.hint(
        "rebalance", F.col("bucket")
    ).sortWithinPartitions(*sort_columns)
    store_path = f"{output_dir}/chart_store"
    write_partitioned(sorted_charts, store_path, "bucket", keep_others=False)
    return spark.read.schema(CHARTS).parquet(store_path).drop("bucket")


def fetch_chart(
    spark: SparkSession, output_dir: str, ticker: str, frequency: str = "day"
) -> DataFrame:
    """Read a published chart in date order, scanning only the ticker's bucket partition."""
    store_path = f"{output_dir}/chart_store"
    if not filesystem.exists(spark, store_path):
        raise FileNotFoundError(f"no charts have been published in {output_dir}")
    matches = filter(
        None,
        map(_BUCKET_FOLDER.fullmatch, filesystem.list_child_names(spark, store_path)),
    )
    ticker_hash = zlib.crc32(ticker.encode())
    bucket_dirs = [
        m[0] for m in matches if m[0] == f"bucket={ticker_hash % int(m[1])}of{m[1]}"
    ]
    bucket_rows = spark.read.schema(CHARTS).parquet(
        *(f"{store_path}/{name}" for name in bucket_dirs)
    )
    chart = bucket_rows.filter(
        (F.col("ticker") == ticker) & (F.col("frequency") == frequency)
    )
    return chart.orderBy("period_start")
