"""Signal histories: every bar of a ticker with its indicators and labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numeric import truncated_mean, to_wide_decimal
from ebbline.functions.signals import minimum_flag
from ebbline.operators.indicators import with_action_signal
from ebbline.operators.screen import (
    get_alerted_lookback_bars,
    is_alert,
    lookback_series,
    filter_to_lookback,
)
from ebbline.operators.series import BY_TICKER, Series
from ebbline.operators.smoothing import with_trailing_integer_mean, with_trailing_min
from ebbline.settings import ScreenSettings
from ebbline.sources.schemas import SIGNAL_HISTORY


def mean_volume(series: Series = BY_TICKER) -> Column:
    """Return the truncated mean volume of the whole series, or null if all volumes are null."""
    window = series.whole
    total = F.sum(to_wide_decimal(F.col("volume"))).over(window)
    count = F.count("volume").over(window)
    return truncated_mean(total, count)


def signal_history(bars: DataFrame, settings: ScreenSettings) -> DataFrame:
    """Compute indicators and labels for every bar in the lookback, using only those bars.

    Tickers with no volume data are excluded. `mean_volume` and `hist_min_flag` cover the whole
    lookback, which introduces look-ahead bias; use `causal_history` for historical analysis.
    """
    series = lookback_series(settings)
    hist_min_flag = minimum_flag(
        F.col("macd_hist"), F.min("macd_hist").over(series.whole)
    )
    return (
        with_action_signal(filter_to_lookback(bars, settings), series)
        .withColumns(
            {"hist_min_flag": hist_min_flag, "mean_volume": mean_volume(series)}
        )
        .filter(F.col("mean_volume").isNotNull())
        .select(*SIGNAL_HISTORY.names)
    )


def build_alerted_history(bars: DataFrame, settings: ScreenSettings) -> DataFrame:
    """Compute `signal_history` only for the tickers that trigger an alert."""
    return signal_history(get_alerted_lookback_bars(bars, settings), settings)


def causal_history(bars: DataFrame, settings: ScreenSettings) -> DataFrame:
    """Compute point-in-time indicators and labels for all bars, without look-ahead.

    Mean volume and the histogram minimum use a trailing lookback window ending at each bar.
    `settings.as_of` is ignored.
    """
    lookback_days = settings.lookback_days
    history = (
        with_action_signal(bars)
        .transform(with_trailing_min, "macd_hist", lookback_days, "_hist_min")
        .transform(with_trailing_integer_mean, "volume", lookback_days, "mean_volume")
    )
    return history.select(
        "ticker",
        "date",
        "close",
        "macd_hist",
        "hist_delta",
        "rsi",
        "action_signal",
        "mean_volume",
        minimum_flag(F.col("macd_hist"), F.col("_hist_min")).alias("hist_min_flag"),
        F.coalesce(is_alert(settings), F.lit(False)).alias("would_alert"),
    )
