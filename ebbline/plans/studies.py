"""Queries that analyze signals and market-wide behavior."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs.training import train_direction_model
from ebbline.operators import (
    clusters,
    events,
    market,
    models,
    neighbors,
    screen,
    studies,
)
from ebbline.operators.comovement import find_comovement_groups
from ebbline.operators.identity import find_identity_groups
from ebbline.operators.indicators import with_rsi
from ebbline.plans.dataset import SCREEN_SETTINGS, Dataset
from ebbline.workspace import create_scratch_dir


def oversold_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of consecutive oversold days, with their length, depth and signals."""
    return events.oversold_episodes(Dataset(spark, data_dir).past_signals())


def signal_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each Buy to its closing Sell and compute the price change between them."""
    return events.match_round_trips(Dataset(spark, data_dir).past_signals())


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 1-, 5- and 20-bar forward returns by industry for Buy, Sell and no-signal days."""
    data = Dataset(spark, data_dir)
    return studies.summarize_forward_returns(data.with_industry(data.past_signals()))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate Buy alerts and returns across alternative RSI, price and volume thresholds."""
    return studies.threshold_sweep(Dataset(spark, data_dir).causal_history())


def indicator_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each ticker's signals to the MACD spans and RSI period."""
    bars = Dataset(spark, data_dir).signal_history().select("ticker", "date", "close")
    return studies.sweep_indicator_periods(
        bars, screen.lookback_series(SCREEN_SETTINGS)
    )


def industry_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily breadth per industry to separate single-stock dips from sector sell-offs."""
    data = Dataset(spark, data_dir)
    return market.compute_industry_breadth(data.with_industry(data.signal_history()))


def signal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate signal frequency by industry and month, with subtotals."""
    data = Dataset(spark, data_dir)
    return market.build_signal_rollup(data.with_industry(data.causal_history()))


def distinct_signal_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct tickers with trades, signals and alerts in each trailing 30-day window."""
    return market.count_trailing_tickers(Dataset(spark, data_dir).causal_history())


def rsi_quantiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market-wide RSI percentiles to show how unusual a low reading is."""
    return market.compute_rsi_quantiles(
        with_rsi(Dataset(spark, data_dir).series("close"))
    )


def liquidity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume percentiles by year and industry to calibrate the volume threshold."""
    data = Dataset(spark, data_dir)
    return market.liquidity_quantiles(
        data.with_industry(data.bars("volume")), SCREEN_SETTINGS
    )


def similar_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's five nearest neighbors by the shape of its last 60 closes."""
    shapes = neighbors.build_chart_shapes(Dataset(spark, data_dir).signal_history())
    return neighbors.find_nearest_shapes(shapes)


def alert_comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the day's alerts by price comovement so that a sector-wide move appears as one group."""
    data = Dataset(spark, data_dir)
    alerted_bars = screen.get_alerted_lookback_bars(
        data.screened_bars(), SCREEN_SETTINGS
    )
    return find_comovement_groups(data.with_industry(alerted_bars))


def listing_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings by company, resolving duplicates and renamed symbols."""
    return find_identity_groups(Dataset(spark, data_dir).listings())


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five groups by momentum, signal frequency and liquidity."""
    profiles = clusters.build_ticker_profiles(Dataset(spark, data_dir).signal_history())
    return clusters.with_cluster(profiles)


def next_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the next bar's return on RSI and the MACD histogram for each industry."""
    data = Dataset(spark, data_dir)
    return models.fit_return_regression(data.with_industry(data.past_signals()))


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher close five bars ahead.

    The model is trained on earlier years and scored on the year of the as-of date.
    """
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "direction")
    paths = (data.feed_path, data.listings_path)
    test_start = date(SCREEN_SETTINGS.as_of.year, 1, 1)
    return train_direction_model(
        spark, *paths, output_dir, SCREEN_SETTINGS, test_from=test_start
    )
