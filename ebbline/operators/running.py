"""Update the latest indicators incrementally from saved state, without reprocessing history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.readings import (
    evaluate_once,
    empty_macd_state,
    fold_macd,
    last_rsi,
    macd_lines,
)
from ebbline.functions.signals import action_signal
from ebbline.operators.series import BY_TICKER
from ebbline.settings import RSI_PERIOD

INDICATOR_COLUMNS = (
    "close",
    "macd",
    "signal_line",
    "macd_hist",
    "rsi",
    "action_signal",
)


def update_latest_indicators(
    bars: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Return the bar count, latest `date` and latest `INDICATOR_COLUMNS` of each ticker in `bars`.

    A ticker with a row in `previous`, an earlier result, resumes from the state in that row's
    `memory` column. All its `bars` must then be dated after that row; `find_invalidated_tickers`
    returns the tickers that violate this.
    """
    initial_state = F.struct(
        F.lit(0).cast("bigint").alias("bars"),
        empty_macd_state().alias("macd"),
        F.array().cast("array<double>").alias("closes"),
    )
    series = BY_TICKER.as_arrays(bars, "new", "close")
    if previous is None:
        series = series.withColumn("before", initial_state)
    else:
        series = series.join(previous.select("ticker", "memory"), "ticker", "left")
        series = series.withColumn("before", F.coalesce("memory", initial_state))

    closes = F.concat("before.closes", "new.close")
    tail_length = F.least(F.size(closes), F.lit(RSI_PERIOD + 1))
    updated_state = F.struct(
        (F.col("before.bars") + F.size("new")).alias("bars"),
        fold_macd(F.col("before.macd"), F.col("new.close")).alias("macd"),
        F.slice(closes, -tail_length, tail_length).alias("closes"),
    )
    signal = action_signal(F.col("rsi"), F.col("macd_hist"), F.col("hist_delta"))
    return (
        series.withColumns(
            {"last": F.element_at("new", -1), "memory": evaluate_once(updated_state)}
        )
        .select(
            "ticker", "last.*", "memory", last_rsi(F.col("memory.closes")).alias("rsi")
        )
        .withColumns(macd_lines(F.col("memory.macd")))
        .withColumn("action_signal", signal)
        .select("ticker", "memory.bars", "date", *INDICATOR_COLUMNS, "memory")
    )


def find_invalidated_tickers(previous: DataFrame, bars: DataFrame) -> DataFrame:
    """Return tickers whose state in `previous` is invalidated by a bar dated on or before it."""
    earliest_dates = bars.groupBy("ticker").agg(F.min("date").alias("earliest"))
    return (
        previous.join(earliest_dates, "ticker")
        .filter("earliest <= date")
        .select("ticker")
    )
