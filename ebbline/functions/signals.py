"""Trading rules evaluated on a single bar and its indicators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbline.functions.numeric import TOLERANCE, is_above, is_below
from ebbline.settings import OVERSOLD_RSI

BUY, SELL, NO_SIGNAL = "Buy", "Sell", "No signal"

# Agent actions (buy, sell, hold) in tie-breaking order, and their Q-value columns.
ACTIONS = ("B", "S", "H")
ACTION_VALUES = ("q_buy", "q_sell", "q_hold")

# A market state combines the RSI band, given by its exclusive upper bound, with the histogram sign.
STATE_RSI_BOUNDS = (25, 50, 75, 100)
STATE_NAME = "RSI<{bound} & MACD {sign} 0"
STATES = tuple(
    STATE_NAME.format(bound=bound, sign=sign)
    for sign in "<>"
    for bound in STATE_RSI_BOUNDS
)

# Consecutive closes that differ by more than this factor suggest a stock split or a bad print.
JUMP_FACTOR = 1.5


def gain(change: Column) -> Column:
    """Return the positive part of a price change, preserving nulls."""
    return F.when(change < 0, 0.0).otherwise(change)


def loss(change: Column) -> Column:
    """Return the magnitude of the negative part of a price change, preserving nulls."""
    return F.when(change >= 0, 0.0).otherwise(-change)


def relative_strength(gains: Column, losses: Column) -> Column:
    """Compute RSI: gains as a percentage of gains plus losses, or null if both are zero."""
    return 100 * F.try_divide(gains, gains + losses)


def money_flow_volume(
    high: Column, low: Column, close: Column, volume: Column
) -> Column:
    """Return volume times the money flow multiplier, or 0 if `high` equals `low`."""
    multiplier = F.try_divide(2 * close - high - low, high - low)
    return F.when(high == low, 0.0).otherwise(multiplier * volume)


def is_price_jump(prev_close: Column, close: Column) -> Column:
    """Return whether both closes are positive and their ratio exceeds `JUMP_FACTOR`."""
    exceeds_factor = is_above(
        F.greatest(prev_close, close), F.least(prev_close, close) * JUMP_FACTOR
    )
    return (prev_close > 0) & (close > 0) & exceeds_factor


def is_oversold(rsi: Column) -> Column:
    """Return whether RSI is below the oversold threshold."""
    return is_below(rsi, OVERSOLD_RSI)


def action_signal(rsi: Column, histogram: Column, histogram_change: Column) -> Column:
    """Signal Buy on an oversold bar whose negative histogram is falling, or Sell if it's rising."""
    is_candidate = is_oversold(rsi) & is_below(histogram, 0)
    return (
        F.when(is_candidate & is_below(histogram_change, 0), BUY)
        .when(is_candidate & is_above(histogram_change, 0), SELL)
        .otherwise(NO_SIGNAL)
    )


def signal_counts(signal: Column) -> list[Column]:
    """Aggregate: count the Buy and Sell signals as `buys` and `sells`."""
    return [
        F.count_if(signal == BUY).alias("buys"),
        F.count_if(signal == SELL).alias("sells"),
    ]


def minimum_flag(histogram: Column, minimum: Column) -> Column:
    """Return 'below' if the histogram is at or below `minimum` (within tolerance), else 'above'."""
    return F.when(histogram <= minimum + TOLERANCE, "below").otherwise("above")


def market_state(rsi: Column, histogram: Column) -> Column:
    """Return one of `STATES`, or null if RSI is 100, the histogram is 0 or either is null."""

    def state_for_sign(sign: str) -> Column:
        candidate_states = [
            F.when(is_below(rsi, bound), STATE_NAME.format(bound=bound, sign=sign))
            for bound in STATE_RSI_BOUNDS
        ]
        return F.coalesce(*candidate_states)

    return F.when(is_below(histogram, 0), state_for_sign("<")).when(
        is_above(histogram, 0), state_for_sign(">")
    )


def best_action() -> Column:
    """Return the action with the highest Q-value among the `ACTION_VALUES` columns."""
    max_q = F.greatest(*ACTION_VALUES)
    return F.coalesce(
        *(
            F.when(F.col(q_col) == max_q, action)
            for action, q_col in zip(ACTIONS, ACTION_VALUES)
        )
    )
