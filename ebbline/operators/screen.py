"""Momentum screen: find the tickers that alert on their latest bar and report why others don't."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.numeric import TOLERANCE, is_below
from ebbline.functions.readings import (
    evaluate_once,
    empty_macd_state,
    fold_macd,
    integer_mean,
    last_rsi,
    macd_lines,
)
from ebbline.functions.signals import BUY, NO_SIGNAL, action_signal
from ebbline.operators.bars import (
    BAR_VALUE_COLUMNS,
    get_bars_partitioned_by_ticker,
    current_bars,
    filter_feed_by_date,
)
from ebbline.operators.indicators import with_chaikin
from ebbline.operators.ranking import with_tied_position
from ebbline.operators.series import BY_TICKER, Series
from ebbline.operators.universe import (
    get_eligible_tickers,
    filter_eligible,
    with_company,
    with_industry,
)
from ebbline.settings import ScreenSettings
from ebbline.workspace import materialize, stage

SCREEN_VALUE_COLUMNS = ("close", "volume")
# Columns reported for an alerting bar.
READING_COLUMNS = ("date", "close", "rsi", "macd_hist", "mean_volume", "action_signal")
# Stocks are ranked by these columns in ascending order. Values within the tolerance are tied.
OVERSOLD_SORT_COLUMNS = ("rsi", "macd_hist")


def lookback_series(settings: ScreenSettings) -> Series:
    """Return the per-ticker `Series` definition for a single lookback period."""
    return Series(max_rows=settings.lookback_days + 1)


def filter_to_lookback(bars: DataFrame, settings: ScreenSettings) -> DataFrame:
    """Return the bars dated within the lookback period."""
    return bars.filter(F.col("date").between(settings.first_day, settings.as_of))


def screened_bars(
    feed: DataFrame,
    listings: DataFrame,
    settings: ScreenSettings,
    values: Sequence[str] = SCREEN_VALUE_COLUMNS,
) -> DataFrame:
    """Return the current bars of eligible tickers within the lookback period, from the raw feed."""
    recent_feed = filter_feed_by_date(feed, settings.first_day, settings.as_of)
    return filter_eligible(current_bars(recent_feed, values), listings, settings)


def get_screened_series(
    feed: DataFrame, listings: DataFrame, settings: ScreenSettings
) -> DataFrame:
    """Return `screened_bars` partitioned by ticker for windowing, in tasks sized by row count."""
    recent_feed = filter_feed_by_date(feed, *settings.lookback)
    return filter_eligible(
        get_bars_partitioned_by_ticker(recent_feed, SCREEN_VALUE_COLUMNS),
        listings,
        settings,
    )


def _alert_conditions(settings: ScreenSettings) -> dict[str, Column]:
    """Return the conditions a bar must meet to alert, in order, keyed by failure reason."""
    return {
        "rsi": is_below(F.col("rsi"), settings.max_rsi),
        "price": F.col("close") > settings.min_close,
        "volume": F.col("mean_volume") > settings.min_volume,
        "no_signal": F.col("action_signal") != NO_SIGNAL,
    }


def is_liquid(settings: ScreenSettings, close: Column, volume: Column) -> Column:
    """Return whether the close and mean volume both exceed their thresholds."""
    return (close > settings.min_close) & (volume > settings.min_volume)


def is_alert(settings: ScreenSettings) -> Column:
    """Return whether a bar passes the RSI, price and volume thresholds and has a signal."""
    conditions = _alert_conditions(settings)
    return (
        conditions["rsi"]
        & conditions["price"]
        & conditions["volume"]
        & conditions["no_signal"]
    )


def with_latest_readings(lookbacks: DataFrame) -> DataFrame:
    """Add `READING_COLUMNS` for the last element of `bars`, one lookback period in date order."""
    closes = F.col("bars.close")
    aggregates = F.struct(
        last_rsi(closes).alias("rsi"),
        fold_macd(empty_macd_state(), closes).alias("macd_state"),
        integer_mean(F.col("bars.volume")).alias("mean_volume"),
    )
    signal = action_signal(F.col("rsi"), F.col("macd_hist"), F.col("hist_delta"))
    last_bar = F.try_element_at("bars", F.lit(-1))
    return (
        lookbacks.withColumns({"last": last_bar, "folded": evaluate_once(aggregates)})
        .select(*lookbacks.columns, "last.*", "folded.*")
        .withColumns(macd_lines(F.col("macd_state")))
        .withColumn("action_signal", signal)
        .select(*lookbacks.columns, *READING_COLUMNS)
    )


def screen_series(series: DataFrame, settings: ScreenSettings) -> DataFrame:
    """Screen a DataFrame with one row per ticker and a date-ordered `bars` array.

    Adds `READING_COLUMNS`. `bars` is trimmed to the lookback period for alerting tickers and set to
    null for the rest.
    """
    lookback_bars = F.filter(
        "bars", lambda bar: bar["date"].between(settings.first_day, settings.as_of)
    )
    readings = with_latest_readings(series.withColumn("bars", lookback_bars))
    return readings.withColumn("bars", F.when(is_alert(settings), F.col("bars")))


def latest_readings(bars: DataFrame, settings: ScreenSettings) -> DataFrame:
    """Return `READING_COLUMNS` for each ticker's latest bar in the lookback, even if stale."""
    recent_bars = filter_to_lookback(bars, settings)
    return with_latest_readings(
        BY_TICKER.as_arrays(recent_bars, "bars", *SCREEN_VALUE_COLUMNS)
    ).drop("bars")


def get_latest_alert_readings(
    feed: DataFrame, listings: DataFrame, settings: ScreenSettings
) -> DataFrame:
    """Return the latest readings of the eligible tickers that alert, from the raw feed."""
    readings = latest_readings(screened_bars(feed, listings, settings), settings)
    return readings.filter(is_alert(settings))


def get_alerted_lookback_bars(bars: DataFrame, settings: ScreenSettings) -> DataFrame:
    """Return the lookback bars of alerting tickers, each with the readings in an `alert` struct."""
    value_columns = [name for name in BAR_VALUE_COLUMNS if name in bars.columns]
    series = BY_TICKER.as_arrays(
        filter_to_lookback(bars, settings), "bars", *value_columns
    )
    alert = F.struct(*READING_COLUMNS).alias("alert")
    return screen_series(series, settings).select("ticker", F.inline("bars"), alert)


def alert_table(alerts: DataFrame, listings: DataFrame) -> DataFrame:
    """Format alerts for publishing: add company details and number them, most oversold first."""
    enriched = with_company(alerts.select("ticker", *READING_COLUMNS), listings)
    sort_columns = [*OVERSOLD_SORT_COLUMNS, "ticker", "listing_id"]
    numbered = with_tied_position(
        enriched, sort_columns, OVERSOLD_SORT_COLUMNS, "alert_no"
    )
    return numbered.select(
        "alert_no", "ticker", "company_name", "industry", *READING_COLUMNS
    )


def compute_daily_alerts(
    feed: DataFrame, listings: DataFrame, settings: ScreenSettings
) -> DataFrame:
    """Run the screen end to end, from the raw feed to the published alerts."""
    return alert_table(get_latest_alert_readings(feed, listings, settings), listings)


def build_screen_funnel(
    readings: DataFrame, listings: DataFrame, settings: ScreenSettings
) -> DataFrame:
    """Return each eligible ticker's latest readings, their age and its first failed condition."""
    outcome = F.when(F.col("date").isNull(), "no_history").when(
        F.col("rsi").isNull(), "no_rsi"
    )
    for failure_reason, condition in _alert_conditions(settings).items():
        outcome = outcome.when(~F.coalesce(condition, F.lit(False)), failure_reason)
    return (
        get_eligible_tickers(listings, settings)
        .join(readings.filter(F.col("mean_volume").isNotNull()), "ticker", "left")
        .select(
            "ticker",
            "date",
            "close",
            "rsi",
            "mean_volume",
            F.datediff(F.lit(settings.as_of), "date").alias("days_stale"),
            outcome.otherwise("alert").alias("outcome"),
        )
    )


def confirm_alerts_with_chaikin(bars: DataFrame, settings: ScreenSettings) -> DataFrame:
    """Return each alerting bar and whether the Chaikin oscillator's sign confirms its signal."""
    series = lookback_series(settings)
    chaikin_bars = with_chaikin(get_alerted_lookback_bars(bars, settings), series)
    is_buy = F.col("alert.action_signal") == BUY
    oscillator = F.col("ch_osc")
    is_confirmed = F.when(is_buy, oscillator > 0).otherwise(oscillator < 0)
    return series.latest_rows(chaikin_bars).select(
        "ticker",
        "date",
        "alert.action_signal",
        "ch_osc",
        F.try_divide("volume", "alert.mean_volume").alias("volume_ratio"),
        F.coalesce(is_confirmed, F.lit(False)).alias("confirmed"),
    )


def rank_most_oversold(
    readings: DataFrame, listings: DataFrame, settings: ScreenSettings, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` liquid stocks with the lowest latest RSI per industry, alerting or not.

    Only stocks that can rank in the top `top_n` go through the tie-aware sort.
    """
    liquidity_filter = is_liquid(settings, F.col("close"), F.col("mean_volume"))
    candidates = with_industry(
        readings.filter(F.isnotnull("rsi") & liquidity_filter), listings, settings
    )
    top_candidates = _prefilter_top_candidates(materialize(candidates), top_n)
    rank = F.row_number().over(Window.partitionBy("industry").orderBy("position"))
    return (
        with_tied_position(
            top_candidates,
            ["industry", *OVERSOLD_SORT_COLUMNS, "ticker"],
            OVERSOLD_SORT_COLUMNS,
            "position",
        )
        .select("industry", rank.alias("place"), "ticker", *READING_COLUMNS)
        .filter(F.col("place") <= top_n)
        .drop("mean_volume")
    )


def _prefilter_top_candidates(candidates: DataFrame, top_n: int) -> DataFrame:
    """Keep the `top_n` lowest-RSI stocks in each industry, plus any that could tie with them.

    Spark applies the window limit in each task, so a large industry shuffles few rows per task.
    """
    rank = F.row_number().over(Window.partitionBy("industry").orderBy("rsi"))
    top_ranked = candidates.withColumn("place", rank).filter(F.col("place") <= top_n)
    # Ties are transitive, but each stock extends a chain of ties by at most the tolerance.
    rsi_upper_bound = F.col("last_rsi") + F.col("count") * TOLERANCE
    bounds = (
        top_ranked.groupBy("industry")
        .agg(F.max("rsi").alias("last_rsi"))
        .join(candidates.groupBy("industry").count(), "industry")
        .select("industry", rsi_upper_bound.alias("reach"))
    )
    return (
        candidates.join(stage(bounds), "industry").filter("rsi <= reach").drop("reach")
    )
