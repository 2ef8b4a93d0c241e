"""Portfolio backtest of all historical alerts, with no transaction costs and unlimited cash."""

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.signals import BUY, SELL
from ebbline.operators.series import BY_TICKER

STAKE = 1000.0

# Values are summed as decimal multiples of a unit, 2 ** (_SCALE_BITS * scale). To avoid overflow,
# each value uses the largest scale that leaves it at least _SCALE_BITS integer bits, or else 0.
_SCALE_BITS = 32
_SCALED_VALUE_TYPE = "decimal(29,9)"


def simulate_holdings(history: DataFrame, stake: float = STAKE) -> DataFrame:
    """Simulate trading the alerts of a causal history over each ticker's bars with a positive close.

    An alert is an order that fills at the next positive close. A Buy invests `stake` unless the
    ticker is already held, and a Sell closes any open position. Each bar gets its `price`, the `side`
    of its fill if any, the `shares` of the latest purchase, and the position's current and previous
    market value (`worth` and `worth_before`).
    """
    if stake <= 0:
        raise ValueError(f"the stake must be positive, got {stake}")
    order = BY_TICKER.previous(F.when(F.col("would_alert"), F.col("action_signal")))
    is_held, was_held = (
        F.last("order", ignorenulls=True).over(window).eqNullSafe(BUY)
        for window in (BY_TICKER.running, BY_TICKER.earlier)
    )
    shares_bought = F.when(F.col("side") == BUY, stake / F.col("price"))
    return (
        history.filter(F.col("close") > 0)
        .withColumnRenamed("close", "price")
        .withColumn("order", order)
        .withColumns(
            {"held": is_held, "side": F.when(is_held != was_held, F.col("order"))}
        )
        .withColumn(
            "shares", F.last(shares_bought, ignorenulls=True).over(BY_TICKER.running)
        )
        .withColumn(
            "worth",
            F.when(F.col("held"), F.col("shares") * F.col("price")).otherwise(0.0),
        )
        .withColumn("worth_before", F.coalesce(BY_TICKER.previous("worth"), F.lit(0.0)))
        .select("ticker", "date", "side", "shares", "price", "worth", "worth_before")
    )


def build_trade_ledger(holdings: DataFrame) -> DataFrame:
    """Return the fills from the output of `simulate_holdings`."""
    return holdings.filter(F.col("side").isNotNull()).drop("worth", "worth_before")


def compute_daily_portfolio_values(holdings: DataFrame) -> DataFrame:
    """Compute daily trades, market value, cash, profit and drawdown from `simulate_holdings` output.

    Market value is a running sum of each bar's change in position value, so gaps of any length need
    no forward fill. The changes are summed as decimals, separately for each scale of magnitude. They
    therefore cancel exactly, and one extreme bad print cannot corrupt later days.
    """

    def sum_value_changes(scale: int) -> Column:
        return F.sum(
            _scaled_value("worth", scale) - _scaled_value("worth_before", scale)
        )

    def cumulative(aggregate: Column) -> Column:
        # An unpartitioned window is safe here: there is only one row per calendar day.
        return F.coalesce(aggregate.over(Window.orderBy("date")), F.lit(0))

    scales = sorted(
        scale
        for (scale,) in holdings.select(_scale_index("worth")).distinct().collect()
    )
    fill_conditions = {"buys": F.col("side") == BUY, "sells": F.col("side") == SELL}
    amount = F.col("shares") * F.col("price")
    daily_totals = holdings.groupBy("date").agg(
        *(
            F.count_if(condition).alias(side)
            for side, condition in fill_conditions.items()
        ),
        *(
            F.sum(F.when(condition, amount)).alias(f"{side}_amount")
            for side, condition in fill_conditions.items()
        ),
        *(sum_value_changes(scale).alias(f"change_{scale}") for scale in scales),
    )
    subtotals = (
        cumulative(F.sum(f"change_{scale}")).cast("double") * _scale_unit(scale)
        for scale in scales
    )
    return (
        daily_totals.select(
            "date",
            "buys",
            "sells",
            cumulative(F.sum(F.col("buys") - F.col("sells"))).alias("positions"),
            sum(subtotals, F.lit(0.0)).alias("market_value"),
            (
                cumulative(F.sum("sells_amount")) - cumulative(F.sum("buys_amount"))
            ).alias("cash"),
        )
        .withColumn("profit", F.col("cash") + F.col("market_value"))
        .withColumn("drawdown", cumulative(F.max("profit")) - F.col("profit"))
    )


def _clamp_to_finite(column: str) -> Column:
    return F.least(column, F.lit(sys.float_info.max))


def _scale_index(column: str) -> Column:
    return F.greatest(
        F.floor(F.log2(_clamp_to_finite(column)) / _SCALE_BITS) - 1, F.lit(0)
    )


def _scale_unit(scale: int) -> float:
    return 2.0 ** (_SCALE_BITS * scale)


def _scaled_value(column: str, scale: int) -> Column:
    """Return the value in units of `scale` if it belongs to that scale, and 0 otherwise."""
    in_scale = (F.col(column) > 0) & (_scale_index(column) == scale)
    return F.when(
        in_scale,
        (_clamp_to_finite(column) / _scale_unit(scale)).cast(_SCALED_VALUE_TYPE),
    ).otherwise(0)
