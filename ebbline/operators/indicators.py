"""Technical indicators. Each adds its columns to a DataFrame of bars and preserves all rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions import signals
from ebbline.functions.numeric import com_decay, snap_to_zero, span_decay
from ebbline.operators.bars import BAR_VALUE_COLUMNS
from ebbline.operators.series import BY_TICKER, Series
from ebbline.operators.smoothing import rolling_mean, with_decaying_means, with_ewma
from ebbline.settings import RSI_PERIOD, MacdSpans

CHAIKIN_SHORT, CHAIKIN_LONG = 3, 10
# Relative rounding error of a mean. Smaller differences between two means are treated as zero.
_MEAN_PRECISION = 1e-14


def with_macd(
    bars: DataFrame,
    series: Series = BY_TICKER,
    spans: MacdSpans = MacdSpans(),
    price: str = "close",
) -> DataFrame:
    """Add `macd`, its `signal_line`, their difference `macd_hist` and its change `hist_delta`."""
    helper_cols = _macd_helper_columns(price, series)
    macd_df, series = _with_macd_lines(
        bars.withColumns(helper_cols), price, spans, series
    )
    return macd_df.withColumn("hist_delta", series.change("macd_hist")).drop(
        *helper_cols, *series.blocks
    )


def with_rsi(
    bars: DataFrame,
    series: Series = BY_TICKER,
    period: int = RSI_PERIOD,
    price: str = "close",
) -> DataFrame:
    """Add `price_change`, the simple moving averages `avg_gain` and `avg_loss`, and `rsi`.

    RSI is null until there are `period` consecutive price changes, and when all of them are zero.
    """
    changes_df = bars.withColumn("price_change", series.change(price))
    return changes_df.withColumns(_avg_gain_loss_columns(period, series)).withColumn(
        "rsi", _rsi()
    )


def with_momentum(
    bars: DataFrame,
    series: Series = BY_TICKER,
    price: str = "close",
    *,
    denoise: bool = False
) -> DataFrame:
    """Add the default `with_macd` and `with_rsi` columns, sharing windows between the two.

    Set `denoise` for derived prices, where floating-point noise causes spurious nonzero changes.
    """
    change = snap_to_zero(series.change(price)) if denoise else series.change(price)
    helper_cols = _macd_helper_columns(price, series)
    changes_df = bars.withColumns({**helper_cols, "price_change": change})
    macd_df, series = _with_macd_lines(changes_df, price, MacdSpans(), series)
    momentum_cols = {
        "hist_delta": series.change("macd_hist"),
        **_avg_gain_loss_columns(RSI_PERIOD, series),
    }
    return (
        macd_df.withColumns(momentum_cols)
        .withColumn("rsi", _rsi())
        .drop(*helper_cols, *series.blocks)
    )


def with_indicator_variants(
    bars: DataFrame,
    series: Series,
    spans: Mapping[str, MacdSpans],
    periods: Mapping[str, int],
) -> DataFrame:
    """Add MACD and RSI of the close for several parameter sets, sharing windows where possible.

    Each key in `spans` becomes a struct column of `macd_hist` and `hist_delta`. Each key in
    `periods` becomes an RSI column.
    """
    shared_cols = {
        **_macd_helper_columns("close", series),
        "price_change": series.change("close"),
    }
    df = bars.withColumns(shared_cols)
    for name, variant_spans in spans.items():
        macd_df, series = _with_macd_lines(df, "close", variant_spans, series)
        df = macd_df.withColumnRenamed("macd_hist", name)
    variants = {
        name: F.struct(
            F.col(name).alias("macd_hist"), series.change(name).alias("hist_delta")
        )
        for name in spans
    }
    for name, period in periods.items():
        variants[name] = signals.relative_strength(
            *_avg_gain_loss_columns(period, series).values()
        )
    return df.withColumns(variants).select(*bars.columns, *variants)


def _macd_helper_columns(price: str, series: Series) -> dict[str, Column]:
    running_window = series.running
    return {
        "_prices": F.count(price).over(running_window),
        "_bars": F.count("*").over(running_window),
        "_constant": F.min(price).over(running_window)
        == F.max(price).over(running_window),
    }


def _with_macd_lines(
    bars: DataFrame, price: str, spans: MacdSpans, series: Series
) -> tuple[DataFrame, Series]:
    """Add `macd`, `signal_line` and `macd_hist`, and return the updated series as well.

    A null price doesn't decay the price EMAs, but the carried-forward MACD value still counts as a
    new observation for the signal line.
    """
    price_decays = {"_fast": span_decay(spans.fast), "_slow": span_decay(spans.slow)}
    signal_decay = {"signal_line": span_decay(spans.signal)}
    macd = F.when(F.col("_constant"), 0.0).otherwise(F.col("_fast") - F.col("_slow"))
    ema_df, series = with_decaying_means(bars, price, price_decays, "_prices", series)
    macd_df = ema_df.withColumn("macd", macd).drop(*price_decays)
    signal_df, series = with_decaying_means(
        macd_df, "macd", signal_decay, "_bars", series
    )
    return (
        signal_df.withColumn("macd_hist", F.col("macd") - F.col("signal_line")),
        series,
    )


def _avg_gain_loss_columns(period: int, series: Series) -> dict[str, Column]:
    change = F.col("price_change")
    return {
        "avg_gain": rolling_mean(signals.gain(change), period, series),
        "avg_loss": rolling_mean(signals.loss(change), period, series),
    }


def _rsi() -> Column:
    return signals.relative_strength(F.col("avg_gain"), F.col("avg_loss"))


def with_action_signal(bars: DataFrame, series: Series = BY_TICKER) -> DataFrame:
    """Add the standard RSI and MACD columns, and the `action_signal` derived from them."""
    signal = signals.action_signal(
        F.col("rsi"), F.col("macd_hist"), F.col("hist_delta")
    )
    return with_momentum(bars, series).withColumn("action_signal", signal)


def with_money_flow(
    bars: DataFrame, columns: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Add `money_flow_volume`. `columns` lists the high, low, close and volume column names."""
    return bars.withColumn(
        "money_flow_volume", signals.money_flow_volume(*map(F.col, columns))
    )


def with_chaikin(
    bars: DataFrame,
    series: Series = BY_TICKER,
    short_period: int = CHAIKIN_SHORT,
    long_period: int = CHAIKIN_LONG,
    columns: Sequence[str] = BAR_VALUE_COLUMNS,
) -> DataFrame:
    """Add `money_flow_volume` and `ch_osc`, the short minus the long EWMA of daily money flow.

    Money flow is not accumulated, and both periods are interpreted as centers of mass.
    """
    money_flow_df = with_money_flow(bars, columns)
    return _with_oscillator(
        money_flow_df,
        "money_flow_volume",
        com_decay(short_period),
        com_decay(long_period),
        series,
    )


def with_accumulated_chaikin(
    bars: DataFrame,
    series: Series = BY_TICKER,
    short_period: int = CHAIKIN_SHORT,
    long_period: int = CHAIKIN_LONG,
    columns: Sequence[str] = BAR_VALUE_COLUMNS,
) -> DataFrame:
    """Add `ad_line` (cumulative money flow) and the standard span-based Chaikin `ch_osc`."""
    cumulative_flow = F.sum("money_flow_volume").over(series.running)
    ad_line_df = with_money_flow(bars, columns).withColumn("ad_line", cumulative_flow)
    return _with_oscillator(
        ad_line_df, "ad_line", span_decay(short_period), span_decay(long_period), series
    )


def _with_oscillator(
    df: DataFrame, value_col: str, short_decay: float, long_decay: float, series: Series
) -> DataFrame:
    decays = {"_short": short_decay, "_long": long_decay}
    ema_df = with_ewma(df, value_col, decays, series, nulls_age=True)
    ema_diff = F.col("_short") - F.col("_long")
    oscillator = F.when(
        F.abs(ema_diff) < _MEAN_PRECISION * F.abs("_long"), 0.0
    ).otherwise(ema_diff)
    return ema_df.withColumn("ch_osc", oscillator).drop(*decays)
