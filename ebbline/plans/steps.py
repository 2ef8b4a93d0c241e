"""Queries that expose intermediate results of the screening and training pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions import labels, signals
from ebbline.functions.numeric import truncated_mean, to_wide_decimal
from ebbline.operators import (
    agents,
    bars,
    histories,
    reports,
    runs,
    screen,
    states,
    trend,
    universe,
)
from ebbline.operators.bars import BAR_KEY
from ebbline.operators.indicators import with_macd, with_momentum
from ebbline.operators.newest import get_latest_per_key
from ebbline.operators.screen import READING_COLUMNS, SCREEN_VALUE_COLUMNS
from ebbline.operators.series import BY_TICKER
from ebbline.operators.states import AGENT_PRICE_COLUMN
from ebbline.plans.dataset import SCREEN_SETTINGS, Dataset
from ebbline.plans.screen import SKIP_FRIDAY_SATURDAY_SETTINGS, daily_alerts
from ebbline.settings import AgentSettings, DigestSettings
from ebbline.workspace import stage


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid, typed feed records, including versions superseded by corrections."""
    return bars.get_valid_records(Dataset(spark, data_dir).feed())


def lookback_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bars of all tickers within the lookback window."""
    recent_feed = bars.filter_feed_by_date(
        Dataset(spark, data_dir).feed(),
        SCREEN_SETTINGS.first_day,
        SCREEN_SETTINGS.as_of,
    )
    return bars.current_bars(recent_feed, SCREEN_VALUE_COLUMNS).select(
        *BAR_KEY, *SCREEN_VALUE_COLUMNS
    )


def exclude_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out listings in the excluded industry."""
    return (
        Dataset(spark, data_dir)
        .listings()
        .filter(universe.is_screened(SCREEN_SETTINGS))
    )


def universe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full bar history of the symbols eligible for screening."""
    return Dataset(spark, data_dir).eligible_bars(*SCREEN_VALUE_COLUMNS)


def mean_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each screened ticker's mean volume over the lookback window."""
    screened_bars = Dataset(spark, data_dir).screened_bars()
    mean = truncated_mean(F.sum(to_wide_decimal(F.col("volume"))), F.count("volume"))
    return screened_bars.groupBy("ticker").agg(mean.alias("mean_volume"))


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each screened ticker's latest bar, which is the one the screen evaluates."""
    return get_latest_per_key(
        Dataset(spark, data_dir).screened_bars(), ["ticker"], ["date"]
    )


def enrich_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ticker's latest bar with the company details included in alerts."""
    return universe.with_company(
        latest_bar(spark, data_dir), Dataset(spark, data_dir).listings()
    )


def screen_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lookback bars that have a signal and pass the thresholds, not just the latest."""
    history = Dataset(spark, data_dir).signal_history()
    return history.filter(screen.is_alert(SCREEN_SETTINGS)).select(
        "ticker", *READING_COLUMNS
    )


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct alerted tickers, regardless of duplicate listings."""
    data = Dataset(spark, data_dir)
    return screen.get_latest_alert_readings(
        data.feed(), data.listings(), SCREEN_SETTINGS
    ).select("ticker")


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report filename and digest subject line for each alerted ticker."""
    run_date = F.lit(SCREEN_SETTINGS.as_of)
    return distinct_tickers(spark, data_dir).select(
        "ticker",
        labels.report_filename(F.col("ticker"), run_date).alias("report_name"),
        labels.subject_line(run_date, DigestSettings()).alias("subject"),
    )


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart data for the alerted tickers from the stored feed."""
    alerted_history = histories.build_alerted_history(
        Dataset(spark, data_dir).screened_bars(), SCREEN_SETTINGS
    )
    return reports.build_chart_series(alerted_history, SCREEN_SETTINGS.as_of)


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert digest from the stored feed."""
    return reports.digest(
        daily_alerts(spark, data_dir), SCREEN_SETTINGS.as_of, DigestSettings()
    )


def weekday_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts of logged runs that fall on a day when a digest is due."""
    data = Dataset(spark, data_dir)
    due_runs = data.runs().filter(
        labels.is_digest_due(F.col("run_date"), SKIP_FRIDAY_SATURDAY_SETTINGS)
    )
    return runs.compute_run_alerts(
        data.feed(), data.listings(), due_runs, SCREEN_SETTINGS
    ).drop("started_at")


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bar's price change into the gain and loss components used by RSI."""
    change = BY_TICKER.change("close")
    gain_loss_columns = signals.gain(change).alias("gain"), signals.loss(change).alias(
        "loss"
    )
    return Dataset(spark, data_dir).series("close").select(*BAR_KEY, *gain_loss_columns)


def align_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the detrended series back to the closes and volumes by row position."""
    bars_with_close = stage(
        Dataset(spark, data_dir).bars(*SCREEN_VALUE_COLUMNS).dropna(subset="close")
    )
    residuals = trend.detrend(bars_with_close).select("ticker", "n", "detrended_price")
    return BY_TICKER.align_by_position(bars_with_close, residuals)


def detrended_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI of the detrended price, including the warm-up period."""
    detrended = trend.detrend(Dataset(spark, data_dir).series("close"))
    features = with_momentum(detrended, price=AGENT_PRICE_COLUMN, denoise=True)
    return features.select(*BAR_KEY, AGENT_PRICE_COLUMN, "rsi")


def detrended_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD of the detrended price, including the warm-up period."""
    features = with_macd(
        trend.detrend(Dataset(spark, data_dir).series("close")),
        price=AGENT_PRICE_COLUMN,
    )
    return features.select(
        *BAR_KEY, AGENT_PRICE_COLUMN, "macd", "signal_line", "macd_hist"
    )


def drop_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closes after the warm-up period, with their series index and step number."""
    return states.drop_warmup(
        trend.numbered_closes(Dataset(spark, data_dir).series("close"))
    )


def training_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps within the horizon, including those with no state, which training skips."""
    return agents.filter_to_horizon(
        Dataset(spark, data_dir).market_states(), AgentSettings()
    )


def q_table_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's initial Q-table and exploration rates."""
    return agents.init_q_tables(normalize_bars(spark, data_dir))
