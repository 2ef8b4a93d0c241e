"""Technical chart data for every stock, at several bar frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators.bars import resample
from ebbline.operators.histories import mean_volume
from ebbline.operators.indicators import (
    CHAIKIN_LONG,
    CHAIKIN_SHORT,
    with_action_signal,
    with_chaikin,
)
from ebbline.operators.screen import is_alert, filter_to_lookback
from ebbline.operators.series import Series
from ebbline.operators.universe import get_eligible_tickers
from ebbline.settings import ScreenSettings
from ebbline.sources.schemas import CHARTS

CHART_FREQUENCIES = ("day", "week")


def build_technical_charts(
    bars: DataFrame,
    listings: DataFrame,
    settings: ScreenSettings,
    frequencies: Sequence[str] = CHART_FREQUENCIES,
    chaikin_short: int = CHAIKIN_SHORT,
    chaikin_long: int = CHAIKIN_LONG,
    size: int = 0,
) -> DataFrame:
    """Compute MACD, RSI, money flow and signals over the lookback period, per ticker and frequency.

    `is_alert` flags the latest row of an eligible ticker's series if that row passes the screen.
    `size` is an upper bound on the number of bars, used to size the partitions.
    """
    series = Series(("ticker", "frequency"), "period_start", settings.lookback_days + 1)
    resampled = resample(filter_to_lookback(bars, settings), frequencies, size)
    indicators = with_chaikin(
        with_action_signal(resampled, series), series, chaikin_short, chaikin_long
    )
    eligible = get_eligible_tickers(listings, settings).withColumn(
        "eligible", F.lit(True)
    )
    alert_condition = F.col("eligible") & F.col("is_latest") & is_alert(settings)
    return (
        indicators.withColumns(
            {"mean_volume": mean_volume(series), "is_latest": series.is_latest()}
        )
        .join(eligible, "ticker", "left")
        .withColumn("is_alert", alert_condition.eqNullSafe(True))
        .select(*CHARTS.names)
    )
