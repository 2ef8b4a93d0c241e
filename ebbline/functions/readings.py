"""Indicators for the last bar of a series, computed from an array sorted by date.

`operators.indicators` computes the same indicators for every bar using window functions. When only
the last bar is needed, a single fold over the array costs about half as much.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbline.functions.numeric import span_decay, truncated_mean
from ebbline.functions.signals import gain, loss, relative_strength
from ebbline.settings import RSI_PERIOD, MacdSpans


def last_rsi(closes: Column, period: int = RSI_PERIOD) -> Column:
    """Compute the RSI at the last close."""
    recent_closes, prev_closes = (
        F.slice(closes, -period - lag, period) for lag in (0, 1)
    )
    return F.aggregate(
        F.zip_with(
            recent_closes, prev_closes, lambda close, prev_close: close - prev_close
        ),
        F.array(F.lit(0.0), F.lit(0.0)),
        lambda acc, change: F.array(acc[0] + gain(change), acc[1] + loss(change)),
        lambda acc: relative_strength(acc[0], acc[1]),
    )


def empty_macd_state() -> Column:
    """Return the initial MACD state: three EMAs with their weights, and the previous `macd`."""
    null_double = F.lit(None).cast("double")
    ema_fields = [
        field
        for name in ("fast", "slow", "signal")
        for field in (null_double.alias(name), F.lit(0.0).alias(f"{name}_weight"))
    ]
    return F.struct(*ema_fields, null_double.alias("macd"))


def fold_macd(
    initial_state: Column, closes: Column, spans: MacdSpans = MacdSpans()
) -> Column:
    """Fold `closes` into `initial_state` and return the updated MACD state.

    In the state, MACD and its signal line lag the price EMAs by one bar. This keeps the previous
    histogram available and avoids computing any EMA twice in a step.
    """

    def update_state(state: Column, close: Column) -> Column:
        macd = state["fast"] - state["slow"]
        ema_fields = (
            *_update_ema(state, "fast", close, spans),
            *_update_ema(state, "slow", close, spans),
        )
        return F.struct(
            *ema_fields, *_update_ema(state, "signal", macd, spans), macd.alias("macd")
        )

    return F.aggregate(closes, initial_state, update_state)


def macd_lines(state: Column, spans: MacdSpans = MacdSpans()) -> dict[str, Column]:
    """Return the same columns as `with_macd`, for the last close folded into `state`."""
    macd = state["fast"] - state["slow"]
    signal_line, _ = _update_ema(state, "signal", macd, spans)
    return {
        "macd": macd,
        "signal_line": signal_line,
        "macd_hist": macd - signal_line,
        "hist_delta": macd - signal_line - (state["macd"] - state["signal"]),
    }


def _update_ema(
    state: Column, name: str, value: Column, spans: MacdSpans
) -> tuple[Column, Column]:
    """Return the named EMA and its total weight, updated with `value` unless it is null."""
    ema, weight = state[name], state[f"{name}_weight"]
    new_weight = weight * span_decay(getattr(spans, name)) + 1
    return (
        F.coalesce(ema + (value - ema) / new_weight, ema, value).alias(name),
        F.when(value.isNull(), weight).otherwise(new_weight).alias(f"{name}_weight"),
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that Spark doesn't duplicate it in pushed-down filters."""
    return F.explode(F.array(expr))


def integer_mean(values: Column) -> Column:
    """Return the exact mean of the non-null integers, truncated towards zero, or null if none."""
    non_null_values = F.array_compact(values)
    total = F.aggregate(
        non_null_values, F.lit(0).cast("decimal(38,0)"), lambda acc, x: acc + x
    )
    return truncated_mean(total, F.size(non_null_values))
