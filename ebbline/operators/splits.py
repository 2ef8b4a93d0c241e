"""Price adjustment for stock splits, which the screen would otherwise mistake for crashes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.operators.histories import mean_volume
from ebbline.operators.indicators import with_action_signal
from ebbline.operators.screen import is_alert, lookback_series, filter_to_lookback
from ebbline.settings import ScreenSettings


def build_split_adjusted_history(
    bars: DataFrame, settings: ScreenSettings
) -> DataFrame:
    """Screen the bars in the lookback both with and without adjusting for their `split_factor`.

    A bar's `adjustment` is the product of all later split factors, so its adjusted close and volume
    are on the share basis of the latest bar. Tickers with no volume data are dropped.
    """
    series = lookback_series(settings)
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("date"))
    cumulative_factor = F.product("split_factor").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_latest_alert = (series.is_latest() & is_alert(settings)).eqNullSafe(True)

    def apply_screen(df: DataFrame, avg_volume: Column) -> DataFrame:
        signals_df = with_action_signal(df, series).withColumn(
            "mean_volume", avg_volume
        )
        return signals_df.withColumn("is_alert", is_latest_alert)

    raw_df = apply_screen(filter_to_lookback(bars, settings), mean_volume(series))
    adjusted_df = (
        raw_df.filter(F.col("mean_volume").isNotNull())
        .withColumn("adjustment", F.coalesce(cumulative_factor, F.lit(1.0)))
        .select(
            "ticker",
            "date",
            "split_factor",
            "adjustment",
            F.col("close").alias("raw_close"),
            F.col("action_signal").alias("raw_signal"),
            F.col("is_alert").alias("raw_alert"),
            F.try_divide("close", "adjustment").alias("close"),
            (F.col("volume") * F.col("adjustment")).alias("volume"),
        )
    )
    avg_adj_volume = F.avg("volume").over(series.whole)
    return apply_screen(adjusted_df, avg_adj_volume - avg_adj_volume % 1).select(
        "ticker",
        "date",
        F.col("raw_close").alias("close"),
        "split_factor",
        "adjustment",
        F.col("close").alias("adj_close"),
        F.col("volume").alias("adj_volume"),
        *("rsi", "macd_hist", "action_signal", "is_alert", "raw_signal", "raw_alert"),
    )


def get_changed_alerts(history: DataFrame) -> DataFrame:
    """Return alerts affected by the adjustment, with `change` 'added', 'withdrawn' or 'flipped'."""
    change_type = (
        F.when(~F.col("raw_alert"), "added")
        .when(~F.col("is_alert"), "withdrawn")
        .when(F.col("action_signal") != F.col("raw_signal"), "flipped")
    )
    alerts_df = history.filter(F.col("is_alert") | F.col("raw_alert"))
    changes_df = alerts_df.select(
        "ticker", "date", change_type.alias("change"), "raw_signal", "action_signal"
    )
    return changes_df.dropna(subset="change")
