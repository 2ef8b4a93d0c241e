"""Events within each ticker's history: crossovers, oversold episodes and round trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numeric import is_above, is_below
from ebbline.functions.signals import BUY, NO_SIGNAL, SELL, is_oversold, signal_counts
from ebbline.operators.series import BY_TICKER, Series


def macd_crossovers(macd: DataFrame, series: Series = BY_TICKER) -> DataFrame:
    """Return the bars where the MACD histogram changes sign, skipping zero and null values."""
    histogram = F.col("macd_hist")
    direction = F.when(is_above(histogram, 0), "up").when(
        is_below(histogram, 0), "down"
    )
    return (
        macd.withColumns({"n": series.ordinal(), "direction": direction})
        .filter(F.col("direction").isNotNull())
        .withColumn("turns", F.col("direction") != series.previous("direction"))
        .filter("turns")
        .select(
            *series.keys,
            series.order,
            "direction",
            "close",
            "macd",
            "macd_hist",
            series.change("n").alias("bars_since_previous"),
        )
    )


def oversold_episodes(history: DataFrame, series: Series = BY_TICKER) -> DataFrame:
    """Return one row per run of consecutive oversold bars, with its dates, lows and signal counts."""
    oversold = F.coalesce(is_oversold(F.col("rsi")), F.lit(False))
    # Gaps and islands: the running count of non-oversold bars is constant within an episode.
    episode_id = F.count_if(~oversold).over(series.running)
    return (
        history.withColumns({"episode": episode_id, "is_latest": series.is_latest()})
        .filter(oversold)
        .groupBy(*series.keys, "episode")
        .agg(
            F.min(series.order).alias("start_date"),
            F.max(series.order).alias("end_date"),
            F.count("*").alias("bars"),
            F.min("rsi").alias("lowest_rsi"),
            F.min("close").alias("lowest_close"),
            F.min(F.struct("close", series.order))[series.order].alias("trough_date"),
            *signal_counts(F.col("action_signal")),
            F.bool_or("is_latest").alias("is_open"),
        )
        .drop("episode")
    )


def match_round_trips(history: DataFrame, series: Series = BY_TICKER) -> DataFrame:
    """Pair each Buy that opens a position with the next Sell, if any.

    After dropping consecutive duplicate signals and leading Sells, Buys and Sells alternate, so
    each trip's exit is the row after its entry.
    """
    signal = F.col("action_signal")
    signal_changed = signal != F.coalesce(series.previous(signal), F.lit(SELL))
    return (
        history.withColumn("n", series.ordinal())
        .filter(signal != NO_SIGNAL)
        .withColumn("turns", signal_changed)
        .filter("turns")
        .select(
            *series.keys,
            F.count_if(signal == BUY).over(series.running).alias("trip_no"),
            F.col(series.order).alias("entry_date"),
            F.col("close").alias("entry_close"),
            series.following(series.order).alias("exit_date"),
            series.following("close").alias("exit_close"),
            (series.following("n") - F.col("n")).alias("bars_held"),
            (series.following("close") - F.col("close")).alias("gain"),
            signal,
        )
        .filter(signal == BUY)
        .drop("action_signal")
    )
