"""Queries that run the stock screen, explain its results and build reports."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import archive, backtest, chart_store, daily, history
from ebbline.operators import runs, screen
from ebbline.operators.bars import resample
from ebbline.operators.indicators import with_action_signal
from ebbline.operators.series import Series
from ebbline.plans.dataset import SCREEN_SETTINGS, Dataset
from ebbline.settings import DigestSettings
from ebbline.workspace import create_scratch_dir

# Skip Friday and Saturday digests because the market is closed the next day.
SKIP_FRIDAY_SATURDAY_SETTINGS = DigestSettings(skip_weekdays=(4, 5))


def daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Buy and Sell alerts for liquid stocks that are oversold on their latest bar."""
    data = Dataset(spark, data_dir)
    return screen.compute_daily_alerts(data.feed(), data.listings(), SCREEN_SETTINGS)


def signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indicators and labels for every bar in the lookback window."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "history")
    paths = data.feed_path, data.listings_path
    return history.write_signal_history(spark, *paths, output_dir, SCREEN_SETTINGS)


def alerted_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the signal history of alerted tickers to CSV and read it back."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "export")
    paths = data.feed_path, data.listings_path
    return history.export_alerted_history(spark, *paths, output_dir, SCREEN_SETTINGS)


def causal_signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full signal history, computed without look-ahead bias."""
    return Dataset(spark, data_dir).causal_history()


def weekly_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the screen's indicators and signal rule to weekly bars for longer-term momentum."""
    data = Dataset(spark, data_dir)
    weekly_bars = resample(data.eligible_bars("close"), ["week"], data.feed().count())
    weekly_bars = weekly_bars.withColumnRenamed("period_start", "week_start")
    return with_action_signal(weekly_bars, Series(order="week_start")).select(
        "ticker",
        "week_start",
        "close",
        "macd_hist",
        "hist_delta",
        "rsi",
        "action_signal",
    )


def screen_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible symbol's latest readings and the first filter it fails."""
    data = Dataset(spark, data_dir)
    return screen.build_screen_funnel(
        data.latest_readings(), data.listings(), SCREEN_SETTINGS
    )


def volume_confirmed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the Chaikin oscillator confirms each alert."""
    return screen.confirm_alerts_with_chaikin(
        Dataset(spark, data_dir).screened_bars("high", "low"), SCREEN_SETTINGS
    )


def top_oversold_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a watchlist of the five liquid stocks with the lowest RSI in each industry."""
    data = Dataset(spark, data_dir)
    return screen.rank_most_oversold(
        data.latest_readings(), data.listings(), SCREEN_SETTINGS
    )


def daily_screen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day's alerts from each symbol's latest vendor response."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "screen")
    return daily.run_screen(
        spark, data.listings_path, data.payloads_path, output_dir, SCREEN_SETTINGS
    )


def chart_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily screen and return the data for each alerted ticker's two chart pages."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "charts")
    daily.run_screen(
        spark, data.listings_path, data.payloads_path, output_dir, SCREEN_SETTINGS
    )
    history_path = f"{output_dir}/{daily.HISTORY_FOLDER}"
    return daily.run_chart_report(
        spark, history_path, output_dir, SCREEN_SETTINGS.as_of
    )


def daily_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and return its digest: subject, alert table and report filenames."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "daily")
    return daily.run_daily(
        spark, data.listings_path, data.payloads_path, output_dir, SCREEN_SETTINGS
    )


def split_adjustment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split-adjusted histories with the signals and alerts a split caused or suppressed."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "splits")
    paths = data.listings_path, data.payloads_path
    return daily.run_split_adjustment(spark, *paths, output_dir, SCREEN_SETTINGS)


def chart_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stock's daily and weekly chart data for point lookups and return it."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "chart-store")
    return chart_store.publish_charts(
        spark, data.feed_path, data.listings_path, output_dir, SCREEN_SETTINGS
    )


def portfolio_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trading every historical alert and return daily value, profit and drawdown."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "backtest")
    return backtest.run_backtest(
        spark, data.feed_path, data.listings_path, output_dir, SCREEN_SETTINGS
    )


def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for every logged run using point-in-time prices."""
    data = Dataset(spark, data_dir)
    archive_dir = f"{create_scratch_dir(spark, 'backfill')}/archive"
    paths = data.feed_path, data.listings_path, data.runs_path
    return archive.backfill_alerts(spark, *paths, archive_dir, SCREEN_SETTINGS)


def scheduled_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each run date's digest is sent, along with its subject and reports."""
    data = Dataset(spark, data_dir)
    outbox_dir = create_scratch_dir(spark, "outbox")
    paths = data.feed_path, data.listings_path, data.runs_path
    return archive.schedule_digests(
        spark, *paths, outbox_dir, SCREEN_SETTINGS, SKIP_FRIDAY_SATURDAY_SETTINGS
    )


def alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify alerts as new, kept, flipped or dropped relative to the previous run date."""
    data = Dataset(spark, data_dir)
    latest_runs = runs.get_latest_runs(data.runs())
    alerts = runs.compute_run_alerts(
        data.feed(), data.listings(), latest_runs, SCREEN_SETTINGS
    )
    return runs.compute_alert_changes(alerts, latest_runs)


def restated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past alerts that were wrong or missed because of late-arriving or revised bars."""
    data = Dataset(spark, data_dir)
    return runs.compute_restated_alerts(
        data.feed(), data.listings(), data.runs(), SCREEN_SETTINGS
    )
