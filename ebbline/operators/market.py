"""Cross-sectional statistics: breadth, signal frequency, and RSI and volume distributions.

Operators that group by `industry` expect that column on their input; see `universe.with_industry`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.grids import rows_literal
from ebbline.functions.numeric import exact_sum, is_above
from ebbline.functions.signals import NO_SIGNAL, is_oversold, signal_counts
from ebbline.operators.medians import with_median_input
from ebbline.operators.series import BY_TICKER
from ebbline.settings import ScreenSettings
from ebbline.workspace import stage

# Placeholder for a rolled-up dimension in subtotal and grand total rows.
ALL = "ALL"
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def compute_industry_breadth(history: DataFrame) -> DataFrame:
    """Compute oversold, positive-momentum and signal counts and median RSI per industry and day."""
    keys = ["industry", "date"]
    has_positive_momentum = is_above(F.col("macd_hist"), 0).alias("rising")
    return (
        stage(history.select(*keys, "rsi", has_positive_momentum, "action_signal"))
        .transform(with_median_input, keys, "rsi", "middle_rsi")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("tickers"),
            F.count_if(is_oversold(F.col("rsi"))).alias("oversold"),
            F.count_if("rising").alias("positive_momentum"),
            *signal_counts(F.col("action_signal")),
            F.median("middle_rsi").alias("median_rsi"),
        )
    )


def aggregate_industry_weeks(bars: DataFrame) -> DataFrame:
    """Aggregate bar count, distinct tickers, volume and traded value per industry and week."""
    return bars.groupBy("industry", F.trunc("date", "week").alias("week_start")).agg(
        F.count("*").alias("bars"),
        F.count_distinct("ticker").alias("tickers"),
        exact_sum("volume").alias("volume"),
        F.sum(F.col("close") * F.col("volume")).alias("traded_value"),
    )


def build_signal_rollup(history: DataFrame) -> DataFrame:
    """Count signals and alerts by industry and month, with subtotals for each and a grand total."""
    additive_cols = ["bars", "buys", "sells", "alerts"]
    metric_cols = [*additive_cols, "tickers", "alerted_tickers"]
    levels = F.lit(["industry_month", "industry", "month", "total"])
    cube_df = (
        history.groupBy(
            "ticker", "industry", F.trunc("date", "month").alias("first_day")
        )
        .agg(
            F.count("*").alias("bars"),
            *signal_counts(F.col("action_signal")),
            F.count_if("would_alert").alias("alerts"),
        )
        .withColumn(
            "month", F.substring(F.col("first_day").cast("string"), 1, len("YYYY-MM"))
        )
        .cube("industry", "month")
        .agg(
            levels[F.grouping_id()].alias("level"),
            *(F.sum(name).alias(name) for name in additive_cols),
            F.count_distinct("ticker").alias("tickers"),
            F.count_distinct(F.when(F.col("alerts") > 0, F.col("ticker"))).alias(
                "alerted_tickers"
            ),
        )
    )
    # A cube over empty input has no grand total row, so always union in a row of zeros.
    zero_total = rows_literal([{"level": "total", **dict.fromkeys(metric_cols, 0)}])
    return (
        cube_df.unionByName(
            history.sparkSession.tvf.inline(zero_total), allowMissingColumns=True
        )
        .fillna(ALL, ["industry", "month"])
        .groupBy("level", "industry", "month")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )


def _approx_quantile_columns(value_col: str, *percents: int) -> list[Column]:
    """Return percentile aggregates named like `p05`, all read from a single mergeable sketch."""
    quantiles = F.percentile_approx(
        value_col, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percent:02}")
        for index, percent in enumerate(percents)
    ]


def compute_rsi_quantiles(rsi: DataFrame) -> DataFrame:
    """Compute the daily count and approximate 5th, 50th and 95th percentiles of RSI readings."""
    by_date = rsi.filter(F.col("rsi").isNotNull()).groupBy("date")
    return by_date.agg(
        F.count("*").alias("readings"), *_approx_quantile_columns("rsi", 5, 50, 95)
    )


def liquidity_quantiles(bars: DataFrame, settings: ScreenSettings) -> DataFrame:
    """Compute approximate daily volume percentiles per year, by industry and market-wide."""
    is_market_total = F.col("industry").isNull()
    return (
        bars.filter(F.col("volume").isNotNull())
        .withColumn("year", F.year("date"))
        .groupingSets([["industry", "year"], ["year"]], "industry", "year")
        .agg(
            F.count("*").alias("bars"),
            F.count_if(F.col("volume") > settings.min_volume).alias("liquid_bars"),
            *_approx_quantile_columns("volume", 10, 50, 90),
        )
        .select(
            F.when(is_market_total, "market").otherwise("industry").alias("scope"), "*"
        )
        .fillna({"industry": ALL})
    )


def count_trailing_tickers(history: DataFrame, window_days: int = 30) -> DataFrame:
    """Count distinct tickers that traded, signalled and alerted in each date's trailing window.

    Counts are exact and don't require collecting sets of tickers. Each ticker is counted at its
    first qualifying bar in a window, and the gap to its previous qualifying bar determines the
    windows in which a bar is first. Bars are pre-aggregated by that gap before being exploded
    across windows.
    """
    metric_conditions = {
        "active_tickers": F.lit(True),
        "signal_tickers": F.col("action_signal") != NO_SIGNAL,
        "alert_tickers": F.col("would_alert"),
    }

    def days_until_counted(condition: Column) -> Column:
        previous_date = F.max(F.when(condition, F.col("date"))).over(BY_TICKER.earlier)
        return F.when(
            condition,
            F.greatest(window_days - F.datediff("date", previous_date), F.lit(0)),
        )

    def sum_metric(metric: str) -> Column:
        is_counted = (F.col("kind") == metric) & (F.col("age") >= F.col("wait"))
        return F.sum(F.when(is_counted, F.col("count")).otherwise(0)).alias(metric)

    return (
        history.withColumns(
            {
                metric: days_until_counted(condition)
                for metric, condition in metric_conditions.items()
            }
        )
        .unpivot("date", list(metric_conditions), "kind", "wait")
        .filter(F.col("wait").isNotNull())
        .groupBy("date", "kind", "wait")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy(F.date_add("date", F.col("age")).alias("date"))
        .agg(*map(sum_metric, metric_conditions), F.min("age").alias("days_since_bar"))
        .filter(F.col("days_since_bar") == 0)
        .drop("days_since_bar")
    )
