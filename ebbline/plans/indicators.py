"""Queries that compute indicators and trends over each ticker's full history."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.functions.numeric import com_decay, span_decay
from ebbline.operators import events, indicators, trend
from ebbline.operators.bars import BAR_KEY, BAR_VALUE_COLUMNS, resample
from ebbline.operators.smoothing import rolling_mean, with_ewma
from ebbline.plans.dataset import Dataset
from ebbline.settings import RSI_PERIOD, MacdSpans


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, span-based EWMA and center-of-mass EWMA of closing prices."""
    span_decays = {"ewma_span": span_decay(MacdSpans().fast)}
    com_decays = {"ewma_com": com_decay(indicators.CHAIKIN_SHORT)}
    closes = Dataset(spark, data_dir).series("close")
    return (
        closes.withColumn("rolling_mean", rolling_mean("close", RSI_PERIOD))
        .transform(with_ewma, "close", span_decays)
        .transform(with_ewma, "close", com_decays, nulls_age=True)
        .drop("close")
    )


def macd_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal line, histogram and histogram delta."""
    return indicators.with_macd(Dataset(spark, data_dir).series("close"))


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which MACD crosses its signal line."""
    return events.macd_crossovers(macd_indicator(spark, data_dir))


def rsi_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar RSI using simple moving averages of gains and losses."""
    return indicators.with_rsi(Dataset(spark, data_dir).series("close")).drop("close")


def chaikin_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute money flow volume and the Chaikin oscillator of the daily (non-cumulative) flows."""
    flows = indicators.with_chaikin(Dataset(spark, data_dir).series(*BAR_VALUE_COLUMNS))
    return flows.select(*BAR_KEY, "money_flow_volume", "ch_osc")


def chaikin_accumulated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accumulation/distribution line and the standard Chaikin oscillator."""
    ad_line = indicators.with_accumulated_chaikin(
        Dataset(spark, data_dir).series(*BAR_VALUE_COLUMNS)
    )
    return ad_line.select(*BAR_KEY, "ad_line", "ch_osc")


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly, monthly and yearly bars."""
    data = Dataset(spark, data_dir)
    return resample(data.bars(*BAR_VALUE_COLUMNS), size=data.feed().count())


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares trend line for each ticker."""
    return trend.fit_linear_trend(Dataset(spark, data_dir).series("close"))


def robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least absolute deviations trend line for each ticker."""
    return trend.robust_trend(Dataset(spark, data_dir).bars("close"))


def trend_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trend forecast on a 20-bar holdout against a last-training-close baseline."""
    return trend.trend_holdout(Dataset(spark, data_dir).series("close"))


def detrended_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's detrended closes, both raw and shifted to a minimum of zero."""
    detrended = trend.detrend(Dataset(spark, data_dir).series("close"))
    price_columns = ("close", "trend", "detrended_price", "detrended_price_adj")
    return detrended.select(*BAR_KEY, "n", *price_columns)


def rolling_detrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detrend closes over a trailing 250-bar window to avoid look-ahead bias."""
    return trend.rolling_detrend(Dataset(spark, data_dir).series("close"))
