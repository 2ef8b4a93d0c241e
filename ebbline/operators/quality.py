"""Data quality checks on prices: completeness, validity and reconciliation between sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numeric import is_above
from ebbline.functions.signals import is_price_jump
from ebbline.operators.bars import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    FEED_PRECEDENCE,
    fetch_delay_days,
    union_sources,
    parse_feed_records,
)
from ebbline.operators.series import BY_TICKER, Series
from ebbline.settings import RSI_PERIOD

# Bars more than this many calendar days apart suggest a trading halt.
MAX_GAP_DAYS = 7


def compute_feed_quality(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Count each ticker's landed rows, records and bars, and how many are late or invalid.

    A single scan is rolled up from rows to records, days and tickers, with partial aggregation
    before each shuffle.
    """
    typed = parse_feed_records(feed)
    records = typed.groupBy(*typed.columns).agg(F.count("*").alias("copies"))
    daily_stats = records.groupBy(*BAR_KEY).agg(
        F.sum("copies").alias("landed_rows"),
        F.count("*").alias("records"),
        F.count_if(fetch_delay_days() > 0).alias("late_records"),
        F.max(F.struct(*FEED_PRECEDENCE, *BAR_VALUE_COLUMNS)).alias("bar"),
    )
    is_bar = F.col("date").isNotNull()
    high, low, close, volume = (F.col("bar")[name] for name in BAR_VALUE_COLUMNS)
    has_invalid_range = (high < low) | (close > high) | (close < low)
    listed = listings.select(
        F.col("symbol").alias("ticker"), F.lit(True).alias("is_listed")
    )
    return (
        daily_stats.groupBy("ticker")
        .agg(
            F.sum("landed_rows").alias("landed_rows"),
            F.sum("records").alias("records"),
            F.sum(F.when(is_bar, 0).otherwise(F.col("records"))).alias("bad_dates"),
            F.sum("late_records").alias("late_records"),
            F.count("date").alias("bars"),
            F.count_if(is_bar & close.isNull()).alias("null_closes"),
            F.count_if(is_bar & volume.isNull()).alias("null_volumes"),
            F.count_if(is_bar & (close <= 0)).alias("nonpositive_closes"),
            F.count_if(is_bar & has_invalid_range).alias("bad_ranges"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .join(listed.distinct(), "ticker", "left")
        .fillna({"is_listed": False})
    )


def extract_delivery_metrics(feed: DataFrame) -> DataFrame:
    """Extract the inputs of `compute_hourly_health` per distinct record. Bad dates get a null delay."""
    return (
        parse_feed_records(feed)
        .select(
            F.col("fetched_at").cast("date").alias("fetch_date"),
            F.hour("fetched_at").alias("fetch_hour"),
            "record_id",
            F.col("close").isNull().alias("lacks_close"),
            fetch_delay_days().alias("delay_days"),
        )
        .distinct()
    )


def compute_hourly_health(deliveries: DataFrame) -> DataFrame:
    """Count the total, invalid and late records for each fetch hour."""
    return deliveries.groupBy("fetch_date", "fetch_hour").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("delay_days").isNull()).alias("bad_dates"),
        F.count_if("lacks_close").alias("missing_closes"),
        F.count_if(F.col("delay_days") > 0).alias("late_records"),
        F.max("delay_days").alias("max_delay_days"),
    )


def find_heavy_hitters(feed: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find the tickers that account for at least `min_percent` of the rows fetched in a month.

    The counts are exact. Each task shuffles only one count per month and ticker, so a sketch would
    save little, and heavy hitters benefit the most from this partial aggregation.
    """
    month = F.trunc(F.col("fetched_at").cast("date"), "month").alias("month")
    counts = feed.groupBy(month, "ticker").agg(F.count("*").alias("estimated_rows"))
    totals = counts.groupBy("month").agg(F.sum("estimated_rows").alias("month_rows"))
    # The totals are safe to broadcast: there is one row per calendar month.
    return (
        counts.join(F.broadcast(totals), "month")
        .filter(F.col("estimated_rows") * 100 >= F.col("month_rows") * min_percent)
        .select("month", "ticker", "month_rows", "estimated_rows")
    )


def series_breaks(bars: DataFrame) -> DataFrame:
    """Find bars that distort indicators, with one row per `kind`: 'gap', 'jump' or 'frozen'.

    A frozen price is reported once, on the bar that completes a full RSI period without change.
    """
    close = F.col("close")
    previous_close = F.col("previous_close")
    has_changed = ~F.coalesce(close == previous_close, F.lit(False))
    bars_since_change = F.col("n") - F.max(F.when(has_changed, F.col("n"))).over(
        BY_TICKER.running
    )
    break_conditions = {
        "gap": F.datediff("date", "previous_date") > MAX_GAP_DAYS,
        "jump": is_price_jump(previous_close, close),
        "frozen": F.col("unchanged_for") == RSI_PERIOD,
    }
    matched_kinds = F.array(
        *(F.when(condition, kind) for kind, condition in break_conditions.items())
    )
    window_columns = {
        "n": BY_TICKER.ordinal(),
        "previous_date": BY_TICKER.previous("date"),
        "previous_close": BY_TICKER.previous("close"),
    }
    return (
        bars.withColumns(window_columns)
        .withColumn("unchanged_for", bars_since_change)
        .withColumn("kind", F.explode(matched_kinds))
        .filter(F.col("kind").isNotNull())
        .select(*BAR_KEY, "kind", "close", "previous_date", "previous_close")
    )


def reconcile_research_prices(
    research: DataFrame, file_tickers: DataFrame, bars: DataFrame
) -> DataFrame:
    """Reconcile each non-empty research file against the bars of its ticker in `file_tickers`.

    A date counts as missing from a source only if it falls within that source's date range. Closes
    are compared on the dates where both sources have one.
    """
    by_file = Series(keys=("file_name", "ticker"))
    columns = (*by_file.keys, "date", "close")
    combined = union_sources(
        {
            "file": research.select(*columns),
            "feed": bars.join(file_tickers, "ticker").select(*columns),
        }
    )

    def get_close(source: str) -> Column:
        return F.max(F.when(F.col("source") == source, F.col("close")))

    def is_missing_in(source: str) -> Column:
        source_date = F.when(F.col(source), F.col("date"))
        min_date = F.min(source_date).over(by_file.whole)
        max_date = F.max(source_date).over(by_file.whole)
        return ~F.col(source) & F.col("date").between(min_date, max_date)

    return (
        combined.repartition(*by_file.keys)
        .groupBy(*by_file.keys, "date")
        .agg(
            F.bool_or(F.col("source") == "file").alias("file"),
            F.bool_or(F.col("source") == "feed").alias("feed"),
            F.abs(get_close("file") - get_close("feed")).alias("difference"),
        )
        .withColumns(
            {"feed_lacks": is_missing_in("feed"), "file_lacks": is_missing_in("file")}
        )
        .groupBy(*by_file.keys)
        .agg(
            F.count_if("file").alias("file_dates"),
            F.count_if(F.col("file") & F.col("feed")).alias("shared_dates"),
            F.count_if("feed_lacks").alias("missing_in_feed"),
            F.count_if("file_lacks").alias("missing_in_file"),
            F.count_if(is_above(F.col("difference"), 0)).alias("mismatches"),
            F.max("difference").alias("max_difference"),
        )
        .filter(F.col("file_dates") > 0)
    )
