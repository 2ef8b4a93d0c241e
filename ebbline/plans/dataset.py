"""Access to the input tables in a data directory and the derived tables that queries share."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import histories, screen, states, universe
from ebbline.operators.bars import BAR_KEY, get_bars_partitioned_by_ticker, current_bars
from ebbline.operators.indicators import with_action_signal
from ebbline.settings import ScreenSettings
from ebbline.sources import inputs

TABLES = ("price_feed", "price_payloads", "listings", "research_files", "screen_runs")
SCREEN_SETTINGS = ScreenSettings(as_of=date(2025, 6, 30))


class Dataset:
    """A data directory with one `<name>.parquet` per entry in `TABLES`."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.feed_path = f"{data_dir}/price_feed.parquet"
        self.payloads_path = f"{data_dir}/price_payloads.parquet"
        self.listings_path = f"{data_dir}/listings.parquet"
        self.files_path = f"{data_dir}/research_files.parquet"
        self.runs_path = f"{data_dir}/screen_runs.parquet"

    def feed(self) -> DataFrame:
        """Read the vendor's raw price records."""
        return inputs.read_feed(self.spark, self.feed_path)

    def listings(self) -> DataFrame:
        """Read the listings table."""
        return inputs.read_listings(self.spark, self.listings_path)

    def runs(self) -> DataFrame:
        """Read the log of daily runs."""
        return inputs.read_runs(self.spark, self.runs_path)

    def bars(self, *value_columns: str) -> DataFrame:
        """Return the current bars for all tickers and dates, with the given value columns."""
        return current_bars(self.feed(), value_columns).select(*BAR_KEY, *value_columns)

    def eligible_bars(self, *value_columns: str) -> DataFrame:
        """Return the bars of eligible symbols for all dates."""
        return universe.filter_eligible(
            self.bars(*value_columns), self.listings(), SCREEN_SETTINGS
        )

    def series(self, *value_columns: str) -> DataFrame:
        """Return `bars` partitioned by ticker for window functions."""
        return get_bars_partitioned_by_ticker(self.feed(), value_columns).select(
            *BAR_KEY, *value_columns
        )

    def eligible_series(self, *value_columns: str) -> DataFrame:
        """Return `eligible_bars` partitioned by ticker for window functions."""
        return universe.filter_eligible(
            self.series(*value_columns), self.listings(), SCREEN_SETTINGS
        )

    def screened_bars(self, *extra_columns: str) -> DataFrame:
        """Return the eligible bars within the lookback, with close, volume and `extra_columns`."""
        value_columns = (*screen.SCREEN_VALUE_COLUMNS, *extra_columns)
        bars = screen.screened_bars(
            self.feed(), self.listings(), SCREEN_SETTINGS, value_columns
        )
        return bars.select(*BAR_KEY, *value_columns)

    def latest_readings(self) -> DataFrame:
        """Return the screen's metrics for each ticker's latest bar in the lookback."""
        return screen.latest_readings(self.screened_bars(), SCREEN_SETTINGS)

    def signal_history(self) -> DataFrame:
        """Return the indicators and labels within the lookback."""
        bars = screen.get_screened_series(self.feed(), self.listings(), SCREEN_SETTINGS)
        return histories.signal_history(bars, SCREEN_SETTINGS)

    def past_signals(self) -> DataFrame:
        """Return the indicators and signals over the full history."""
        return with_action_signal(self.eligible_series("close"))

    def causal_history(self) -> DataFrame:
        """Return the full signal history, with point-in-time metrics over each bar's trailing year."""
        return histories.causal_history(
            self.eligible_series(*screen.SCREEN_VALUE_COLUMNS), SCREEN_SETTINGS
        )

    def market_states(self) -> DataFrame:
        """Return the agents' feature table for all tickers."""
        return states.compute_feed_states(self.feed())

    def with_industry(self, df: DataFrame) -> DataFrame:
        """Add the industry of each row's ticker to `df`."""
        return universe.with_industry(df, self.listings(), SCREEN_SETTINGS)
