"""Detect gaps in stored prices as date ranges to backfill from the vendor.

No exchange calendar is needed: trading days are inferred from the number of bars per date. Gaps
are derived from a symbol's consecutive complete bars, without generating a row per missing day.
"""

from bisect import bisect_left
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.grids import array_literal
from ebbline.operators.bars import (
    BAR_KEY,
    current_bars,
    is_in_date_range,
    get_valid_records,
)
from ebbline.operators.screen import SCREEN_VALUE_COLUMNS
from ebbline.settings import ScreenSettings
from ebbline.workspace import stage


def infer_trading_days(bars: DataFrame) -> list[date]:
    """Return the sorted dates whose bar count is at least half the maximum daily count."""
    counts = dict(bars.groupBy("date").count().collect())
    max_count = max(counts.values(), default=0)
    return sorted(day for day, count in counts.items() if 2 * count >= max_count)


def build_fetch_requests(
    feed: DataFrame, tickers: DataFrame, settings: ScreenSettings
) -> DataFrame:
    """Return each run of trading days in the lookback for which a ticker has no complete bar.

    Each of `tickers` is expected to have a bar on every trading day since its earliest bar, or on
    all trading days if it has no bars. A gap spans `start_date` to `end_date`. `missing_days`
    counts days with no bar, and `blank_days` counts days with a null close or volume. `is_open` is
    true if the gap includes the last trading day.
    """
    in_lookback = is_in_date_range(*settings.lookback)
    is_blank = F.col("close").isNull() | F.col("volume").isNull()
    lookback_bars = current_bars(feed.filter(in_lookback), SCREEN_VALUE_COLUMNS)
    bars = stage(lookback_bars.select(*BAR_KEY, is_blank.alias("is_blank")))
    trading_days = infer_trading_days(bars)

    # Outside the lookback only a ticker's first date matters, so versions aren't deduplicated.
    outside_lookback = get_valid_records(feed.filter(~in_lookback), ()).select(*BAR_KEY)
    first_bars = outside_lookback.groupBy("ticker").agg(F.min("date").alias("date"))
    day_index = _count_days_before(F.col("date"), trading_days, settings)
    is_trading_day = (
        _count_days_before(F.date_add("date", 1), trading_days, settings) > day_index
    )
    coverage = (
        bars.unionByName(first_bars, allowMissingColumns=True)
        .groupBy("ticker")
        .agg(
            F.min(day_index).alias("first"),
            F.collect_list(
                F.when(is_trading_day & ~F.col("is_blank"), day_index)
            ).alias("complete"),
            F.collect_list(F.when(is_trading_day & F.col("is_blank"), day_index)).alias(
                "blank"
            ),
        )
    )

    complete_indices, blank_indices = (
        F.sort_array(F.coalesce(name, F.array())) for name in ("complete", "blank")
    )
    gap_starts = F.array_prepend(
        F.transform(complete_indices, lambda i: i + 1), F.coalesce("first", F.lit(0))
    )
    gap_ranges = F.arrays_zip(
        gap_starts, F.array_append(complete_indices, len(trading_days))
    )
    start = F.col("start")
    stop = F.col("stop")
    calendar = array_literal(trading_days, "date")
    blank_days = F.size(F.filter("blank", lambda i: (i >= start) & (i < stop))).cast(
        "bigint"
    )
    return (
        tickers.join(coverage, "ticker", "left")
        .select(
            "ticker",
            blank_indices.alias("blank"),
            F.inline(gap_ranges).alias("start", "stop"),
        )
        .filter(start < stop)
        .select(
            "ticker",
            calendar[start].alias("start_date"),
            calendar[stop - 1].alias("end_date"),
            (stop - start - blank_days).alias("missing_days"),
            blank_days.alias("blank_days"),
            (stop == len(trading_days)).alias("is_open"),
        )
    )


def _count_days_before(
    day: Column, trading_days: list[date], settings: ScreenSettings
) -> Column:
    """Count the `trading_days` before `day`. They must be sorted and lie within the lookback."""
    offsets = range(settings.lookback_days + 2)
    counts = [
        bisect_left(trading_days, settings.first_day + timedelta(offset))
        for offset in offsets
    ]
    offset = F.greatest(F.datediff(day, F.lit(settings.first_day)), F.lit(0))
    return array_literal(counts, "int")[F.least(offset, F.lit(offsets[-1]))]
