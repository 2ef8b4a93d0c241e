"""Evaluation of the screen: forward returns after its signals, and parameter sensitivity."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.grids import array_literal, rows_literal
from ebbline.functions.numeric import is_above, is_below, fraction_true, simple_return
from ebbline.functions.signals import action_signal, signal_counts
from ebbline.operators.indicators import with_indicator_variants
from ebbline.operators.medians import with_median_input
from ebbline.operators.series import BY_TICKER, Series
from ebbline.settings import MacdSpans
from ebbline.workspace import stage


def forward_return(horizon: int) -> Column:
    """Compute the return from a bar's close to the same ticker's close `horizon` bars later."""
    return simple_return(F.col("close"), BY_TICKER.following("close", horizon))


def summarize_forward_returns(
    history: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Compute the mean, exact median and share of positive returns per industry, signal and horizon."""
    group_keys = ["industry", "action_signal", "horizon"]
    return_columns = {horizon: f"return_{horizon}" for horizon in horizons}
    returns_df = stage(
        history.select(
            "industry",
            "action_signal",
            *(
                forward_return(horizon).alias(name)
                for horizon, name in return_columns.items()
            ),
        )
    )
    horizon_rows = rows_literal(
        {"horizon": n_bars, "gain": F.col(name)}
        for n_bars, name in return_columns.items()
    )
    return (
        returns_df.select("industry", "action_signal", F.inline(horizon_rows))
        .filter(F.col("gain").isNotNull())
        .transform(with_median_input, group_keys, "gain", "middle_gain")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("observations"),
            F.avg("gain").alias("mean_return"),
            F.median("middle_gain").alias("median_return"),
            fraction_true(F.col("gain") > 0).alias("up_share"),
        )
    )


def threshold_sweep(
    history: DataFrame,
    max_rsis: Sequence[int] = (20, 25, 30, 35),
    min_closes: Sequence[int] = (5, 10, 20),
    min_volumes: Sequence[int] = (100_000, 500_000, 1_000_000),
    horizon: int = 5,
) -> DataFrame:
    """Count the Buy alerts each threshold combination would have raised and summarize their returns.

    `max_rsi` overrides the signal's own RSI threshold. Combinations with no hits are retained.
    """
    threshold_columns = ["max_rsi", "min_close", "min_volume"]
    grid = array_literal(
        (
            dict(zip(threshold_columns, combo))
            for combo in product(max_rsis, min_closes, min_volumes)
        ),
        "struct<max_rsi: int, min_close: int, min_volume: bigint>",
    )

    def meets_thresholds(
        max_rsi: Column | int, min_close: Column | int, min_volume: Column | int
    ) -> Column:
        is_liquid = is_above(F.col("close"), min_close) & (
            F.col("mean_volume") > min_volume
        )
        return is_below(F.col("rsi"), max_rsi) & is_liquid

    is_falling = is_below(F.col("macd_hist"), 0) & is_below(F.col("hist_delta"), 0)
    results_df = (
        history.withColumn("gain", forward_return(horizon))
        .filter(
            is_falling
            & meets_thresholds(max(max_rsis), min(min_closes), min(min_volumes))
        )
        .select("*", F.inline(grid))
        .filter(meets_thresholds(*map(F.col, threshold_columns)))
        .groupBy(*threshold_columns)
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("ticker").alias("tickers"),
            F.count("gain").alias("observations"),
            F.avg("gain").alias("mean_return"),
            fraction_true(F.col("gain") > 0).alias("up_share"),
        )
    )
    grid_df = history.sparkSession.tvf.inline(grid)
    count_columns = ["hits", "tickers", "observations"]
    return grid_df.join(results_df, threshold_columns, "left").fillna(0, count_columns)


def sweep_indicator_periods(
    bars: DataFrame,
    series: Series = BY_TICKER,
    spans: Sequence[MacdSpans] = (
        MacdSpans(12, 26, 9),
        MacdSpans(8, 17, 9),
        MacdSpans(5, 35, 5),
    ),
    rsi_periods: Sequence[int] = (7, 14, 21),
) -> DataFrame:
    """Compute each series' signal counts and latest signal per MACD spans and RSI period pair.

    Each indicator is computed once. Bars are exploded per pair only just before the aggregation.
    """
    macd_variants = {f"histogram_{index}": macd for index, macd in enumerate(spans)}
    rsi_variants = {f"rsi_{period}": period for period in rsi_periods}
    variant_rows = rows_literal(
        {
            "fast_span": macd.fast,
            "slow_span": macd.slow,
            "signal_span": macd.signal,
            "rsi_period": period,
            "rsi": F.col(rsi_col),
            "hist": F.col(f"{macd_col}.macd_hist"),
            "delta": F.col(f"{macd_col}.hist_delta"),
        }
        for (macd_col, macd), (rsi_col, period) in product(
            macd_variants.items(), rsi_variants.items()
        )
    )
    signal_inputs = ("rsi", "hist", "delta")
    latest_signal = action_signal(
        *(F.max_by(name, series.order) for name in signal_inputs)
    )
    return (
        with_indicator_variants(bars, series, macd_variants, rsi_variants)
        .select(*series.keys, series.order, F.inline(variant_rows))
        .groupBy(*series.keys, "fast_span", "slow_span", "signal_span", "rsi_period")
        .agg(
            *signal_counts(action_signal(*map(F.col, signal_inputs))),
            latest_signal.alias("latest_signal"),
        )
    )
