"""Ingestion jobs that parse raw inputs into typed tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators import bars, payloads, research, universe
from ebbline.operators.bars import BAR_KEY, BAR_VALUE_COLUMNS
from ebbline.operators.revisions import build_revision_history
from ebbline.settings import ScreenSettings
from ebbline.sources.inputs import (
    read_feed,
    read_listings,
    read_payloads,
    read_research_files,
)
from ebbline.sources.responses import open_responses
from ebbline.sources.tables import write_table
from ebbline.workspace import stage


def ingest_feed(spark: SparkSession, feed_path: str, output_dir: str) -> DataFrame:
    """Write the feed's current bars to `bars` and its invalid records to `rejected_records`."""
    feed = read_feed(spark, feed_path)
    write_table(bars.rejected_records(feed), f"{output_dir}/rejected_records")
    return write_table(bars.current_bars(feed).drop("fetched_at"), f"{output_dir}/bars")


def ingest_revisions(spark: SparkSession, feed_path: str, output_dir: str) -> DataFrame:
    """Write every version of each bar to `bar_versions`, for audits and point-in-time reads."""
    return write_table(
        build_revision_history(read_feed(spark, feed_path)),
        f"{output_dir}/bar_versions",
    )


def ingest_payloads(
    spark: SparkSession, payloads_path: str, output_dir: str
) -> DataFrame:
    """Write all parsed responses to `parsed_payloads` and the rejects to `payload_rejects`.

    Returns the parsed records, excluding the placeholder rows for responses with no records.
    """
    parsed = payloads.parse_payloads(read_payloads(spark, payloads_path))
    parsed = write_table(parsed, f"{output_dir}/parsed_payloads")
    write_table(payloads.payload_rejects(parsed), f"{output_dir}/payload_rejects")
    return parsed.filter(F.col("record_no").isNotNull()).drop("fetched_at")


def list_responses(
    spark: SparkSession,
    listings_path: str,
    payloads_path: str,
    output_dir: str,
    settings: ScreenSettings,
) -> DataFrame:
    """Write `response_inventory`, listing every response and whether the screen would read it.

    Response bodies are not read. For landed files, the inventory maps a quarantined `payload_id`
    to its file `path` and shows which files can be expired.
    """
    tickers = universe.get_eligible_tickers(
        read_listings(spark, listings_path), settings
    )
    inventory = payloads.build_response_inventory(
        open_responses(spark, payloads_path).headers, tickers
    )
    return write_table(inventory, f"{output_dir}/response_inventory")


def ingest_research_files(
    spark: SparkSession, files_path: str, output_dir: str
) -> DataFrame:
    """Parse all CSV files and write the `research_prices` and `research_rejects` tables."""
    parsed_lines = stage(
        research.parse_research_lines(read_research_files(spark, files_path))
    )
    write_table(
        research.research_rejects(parsed_lines), f"{output_dir}/research_rejects"
    )
    return write_table(
        research.get_research_prices(parsed_lines), f"{output_dir}/research_prices"
    )


def ingest_listings(
    spark: SparkSession, listings_path: str, output_dir: str, settings: ScreenSettings
) -> DataFrame:
    """Write the symbol `universe`, and write listings without a symbol to `rejected_listings`."""
    listings = read_listings(spark, listings_path)
    write_table(
        universe.get_invalid_listings(listings), f"{output_dir}/rejected_listings"
    )
    return write_table(
        universe.build_universe(listings, settings), f"{output_dir}/universe"
    )


def stack_sources(
    spark: SparkSession,
    feed_path: str,
    payloads_path: str,
    files_path: str,
    output_dir: str,
) -> DataFrame:
    """Union the valid rows of all three price sources into `stacked_prices`, without merging."""
    parsed = payloads.parse_payloads(read_payloads(spark, payloads_path))
    sources = {
        "feed": bars.current_bars(read_feed(spark, feed_path)),
        "payload": payloads.get_valid_payload_records(parsed),
        "research": research.parse_research_files(
            read_research_files(spark, files_path)
        ),
    }
    unioned = bars.union_sources(sources).select("source", *BAR_KEY, *BAR_VALUE_COLUMNS)
    return write_table(unioned, f"{output_dir}/stacked_prices")
