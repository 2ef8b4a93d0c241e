"""Transform the raw vendor feed into bars: one row of prices and volume per ticker and period."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.grids import rows_literal
from ebbline.functions.numeric import exact_sum
from ebbline.functions.parsing import parse_validated_date, finite_or_null, leading_day
from ebbline.operators.newest import get_latest_per_key
from ebbline.sources.tables import (
    saturates_shuffle_partitions,
    repartition_by_row_count,
)

BAR_KEY = ("ticker", "date")
PRICE_COLUMNS = ("high", "low", "close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
# Deduplication keeps the most recently fetched record per bar, with ties going to the largest id.
FEED_PRECEDENCE = ("fetched_at", "record_id")
FREQUENCIES = ("week", "month", "year")
# Salt buckets per bar. A century of bars with one record per bucket still fits in a single task.
_SORT_KEYS_PER_BAR = 16


def _clean_column(name: str) -> Column:
    return (
        finite_or_null(F.col(name)).alias(name)
        if name in PRICE_COLUMNS
        else F.col(name)
    )


def parse_feed_records(feed: DataFrame) -> DataFrame:
    """Parse every feed record, setting invalid dates and non-finite prices to null."""
    parsed_date = leading_day(F.col("date_text")).alias("date")
    return feed.select(
        "ticker", parsed_date, *map(_clean_column, BAR_VALUE_COLUMNS), *FEED_PRECEDENCE
    )


def get_valid_records(
    feed: DataFrame, value_cols: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Return parsed records with a valid date, selecting the key, value and precedence columns."""
    date_text = F.col("date_text")
    return feed.filter(leading_day(date_text).isNotNull()).select(
        "ticker",
        parse_validated_date(date_text).alias("date"),
        *map(_clean_column, value_cols),
        *FEED_PRECEDENCE,
    )


def rejected_records(feed: DataFrame) -> DataFrame:
    """Return the raw records whose date is missing or invalid, with a `reason` column."""
    date_text = F.col("date_text")
    reason = F.when(date_text.isNull() | (date_text == ""), "missing_date").otherwise(
        "bad_date"
    )
    return feed.filter(leading_day(date_text).isNull()).withColumn("reason", reason)


def is_in_date_range(start_date: date, end_date: date) -> Column:
    """Return a predicate for raw records whose date may fall in the inclusive range.

    Valid dates sort lexicographically, and filtering on the raw string allows Parquet predicate
    pushdown.
    """
    date_text = F.col("date_text")
    exclusive_end = end_date + timedelta(days=1)
    return (date_text >= start_date.isoformat()) & (
        date_text < exclusive_end.isoformat()
    )


def filter_feed_by_date(feed: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter the raw feed to records whose date may fall in the inclusive range."""
    return feed.filter(is_in_date_range(start_date, end_date))


def current_bars(
    feed: DataFrame, value_cols: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Deduplicate the feed to the latest record per ticker and date, preserving its nulls."""
    return get_latest_per_key(
        get_valid_records(feed, value_cols), BAR_KEY, FEED_PRECEDENCE
    )


def get_bars_partitioned_by_ticker(
    feed: DataFrame, value_cols: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Return the rows of `current_bars`, partitioned by ticker for full-history windows.

    Those windows all reuse this shuffle, so the feed is counted to size its partitions.

    By default, Spark deduplicates records and joins bars by ticker using the session's shuffle
    partition count. If that is too low, records are salted and deduplicated per bucket in
    explicitly sized partitions, then repartitioned by ticker for a final deduplication. Later joins
    on ticker reuse that partitioning.
    """
    row_count = feed.count()
    if not saturates_shuffle_partitions(feed, row_count):
        return repartition_by_row_count(
            current_bars(feed, value_cols), "ticker", row_count
        )
    salt = F.pmod(F.xxhash64("record_id"), F.lit(_SORT_KEYS_PER_BAR))
    salted_key = (*BAR_KEY, "_lot")
    salted = repartition_by_row_count(
        get_valid_records(feed, value_cols).withColumn("_lot", salt),
        salted_key,
        row_count,
    )
    latest_per_bucket = get_latest_per_key(salted, salted_key, FEED_PRECEDENCE).drop(
        "_lot"
    )
    return get_latest_per_key(
        repartition_by_row_count(latest_per_bucket, "ticker", row_count),
        BAR_KEY,
        FEED_PRECEDENCE,
    )


def fetch_delay_days() -> Column:
    """Return the number of calendar days from a parsed record's trading date to its fetch date."""
    return F.datediff(F.col("fetched_at").cast("date"), "date")


def resample(
    bars: DataFrame, frequencies: Sequence[str] = FREQUENCIES, size: int = 0
) -> DataFrame:
    """Aggregate daily bars to each of `frequencies`. Weeks start on Monday; nulls are ignored.

    `size` is an upper bound on the number of bars, used to size the partitions for this aggregation
    and for downstream windows.
    """
    period_starts = {"day": F.col("date")} | {
        unit: F.trunc("date", unit) for unit in FREQUENCIES
    }
    if not frequencies or not set(frequencies) <= set(period_starts):
        raise ValueError(
            f"frequencies must be among {[*period_starts]}, got {[*frequencies]}"
        )
    periods = rows_literal(
        {"frequency": unit, "period_start": period_starts[unit]}
        for unit in dict.fromkeys(frequencies)
    )
    aggregations = {
        "high": F.max("high"),
        "low": F.min("low"),
        "close": F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))),
        "volume": exact_sum("volume"),
    }
    # A period's days span partitions, so shuffle the bars before exploding them by frequency.
    return (
        repartition_by_row_count(bars, "ticker", size)
        .select("*", F.inline(periods))
        .groupBy("ticker", "frequency", "period_start")
        .agg(
            *(
                agg.alias(name)
                for name, agg in aggregations.items()
                if name in bars.columns
            ),
            F.count("*").alias("bars"),
            F.max("date").alias("last_date"),
        )
    )


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, tagging each with its `source`. Missing columns become null."""
    tagged = (
        df.select(F.lit(name).alias("source"), "*") for name, df in sources.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def get_changed_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming bars to upsert, with an `outcome` column.

    A bar is 'inserted' if its key is not in `stored`, and 'updated' if it was fetched strictly later
    than the stored bar and its values differ. Both inputs must be unique by ticker and date.
    """
    values = F.struct(*BAR_VALUE_COLUMNS)
    existing = stored.select(
        *BAR_KEY, values.alias("_known"), F.col("fetched_at").alias("_known_at")
    )
    is_update = (F.col("fetched_at") > F.col("_known_at")) & ~values.eqNullSafe(
        F.col("_known")
    )
    outcome = F.when(F.col("_known_at").isNull(), "inserted").when(is_update, "updated")
    return (
        incoming.join(existing, list(BAR_KEY), "left")
        .select(*BAR_KEY, *BAR_VALUE_COLUMNS, "fetched_at", outcome.alias("outcome"))
        .filter(F.col("outcome").isNotNull())
    )
