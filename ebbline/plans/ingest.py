"""Queries that ingest, merge and validate price data and listings."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import bar_store, daily, fetch_plan, ingest
from ebbline.operators import quality, research
from ebbline.plans.dataset import SCREEN_SETTINGS, Dataset
from ebbline.sources.inputs import read_research_files
from ebbline.workspace import create_scratch_dir


def current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated bar per ticker and date, with vendor corrections applied."""
    data = Dataset(spark, data_dir)
    return ingest.ingest_feed(spark, data.feed_path, create_scratch_dir(spark, "bars"))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar with its validity interval."""
    data = Dataset(spark, data_dir)
    return ingest.ingest_revisions(
        spark, data.feed_path, create_scratch_dir(spark, "revisions")
    )


def parse_price_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse vendor responses into typed records and flag the invalid ones."""
    data = Dataset(spark, data_dir)
    return ingest.ingest_payloads(
        spark, data.payloads_path, create_scratch_dir(spark, "payloads")
    )


def response_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vendor response as current, superseded or for an unscreened ticker."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "inventory")
    return ingest.list_responses(
        spark, data.listings_path, data.payloads_path, output_dir, SCREEN_SETTINGS
    )


def parse_research_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloaded CSV files into typed daily rows."""
    data = Dataset(spark, data_dir)
    return ingest.ingest_research_files(
        spark, data.files_path, create_scratch_dir(spark, "research")
    )


def load_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed symbol's screen eligibility and how the two listing keys match."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "universe")
    return ingest.ingest_listings(
        spark, data.listings_path, output_dir, SCREEN_SETTINGS
    )


def quarantine_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols whose latest response cannot be screened, with the reason for each."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "quarantine")
    return daily.run_quarantine(
        spark, data.listings_path, data.payloads_path, output_dir, SCREEN_SETTINGS
    )


def stack_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the feed, vendor responses and CSV files, tagging each row with its source."""
    data = Dataset(spark, data_dir)
    paths = data.feed_path, data.payloads_path, data.files_path
    return ingest.stack_sources(spark, *paths, create_scratch_dir(spark, "stacked"))


def bar_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all vendor responses into the feed's bars, marking each inserted, updated or kept."""
    data = Dataset(spark, data_dir)
    store_dir = create_scratch_dir(spark, "store")
    bar_store.create_store(spark, data.feed_path, store_dir)
    return bar_store.merge_payloads(spark, data.payloads_path, store_dir)


def fetch_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to fetch, where a screened symbol has missing or null prices."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "fetch-plan")
    return fetch_plan.plan_fetches(
        spark, data.feed_path, data.listings_path, output_dir, SCREEN_SETTINGS
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed completeness, late arrivals, duplicates and implausible values per ticker."""
    data = Dataset(spark, data_dir)
    return quality.compute_feed_quality(data.feed(), data.listings())


def feed_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickers that account for at least 1% of a month's feed records."""
    return quality.find_heavy_hitters(Dataset(spark, data_dir).feed())


def series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trading halts, unadjusted splits and stale prices."""
    return quality.series_breaks(Dataset(spark, data_dir).series("close"))


def reconcile_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each CSV file against the feed and report mismatched dates and closes."""
    data = Dataset(spark, data_dir)
    files = read_research_files(spark, data.files_path)
    prices = research.parse_research_files(files)
    tickers = research.get_file_tickers(files)
    return quality.reconcile_research_prices(prices, tickers, data.bars("close"))
