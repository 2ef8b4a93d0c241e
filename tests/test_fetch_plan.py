"""Test vendor fetch request planning with synthetic market data."""

from dataclasses import replace
from datetime import date, datetime

from ebbline.jobs.fetch_plan import plan_fetches
from tests.helpers import SETTINGS, make_listing_rows, make_price_record, save

# The lookback window spans Wednesday through Monday.
FIVE_DAY_LOOKBACK_SETTINGS = replace(SETTINGS, lookback_days=5)
WED, THU, FRI, SAT, MON = (date(2025, 6, day) for day in (25, 26, 27, 28, 30))
TRADING_DAYS = WED, THU, FRI, MON


def run_fetch_plan(spark, tmp_path, rows, *symbols):
    feed_path = save(tmp_path / "feed", "price_feed", rows)
    listings_path = save(
        tmp_path / "sheet",
        "listings",
        [*make_listing_rows(*symbols), (99, "ORE", "", "", "Mining")],
    )
    plan_fetches(
        spark, feed_path, listings_path, str(tmp_path), FIVE_DAY_LOOKBACK_SETTINGS
    )
    return sorted(spark.read.parquet(f"{tmp_path}/fetch_requests").collect())


def test_missing_and_blank_bar_ranges_span_non_trading_days(spark, tmp_path):
    rows = [
        make_price_record(f"UNLISTED{n}", day, 1.0)
        for n in range(8)
        for day in TRADING_DAYS
    ]
    rows += [make_price_record("FULL", day, 1.0) for day in TRADING_DAYS]
    rows += [make_price_record("FULL", THU, None, fetched_at=datetime(2025, 1, 1))]
    rows += [
        make_price_record("GAP", WED, 1.0),
        make_price_record("GAP", FRI, 1.0, None),
        make_price_record("GAP", SAT, 1.0),
    ]
    rows += [
        make_price_record("NEW", FRI, float("nan")),
        make_price_record("NEW", MON, 1.0),
    ]
    rows += [
        make_price_record("OLD", date(2020, 1, 2), 1.0),
        make_price_record("OLD", FRI, 1.0),
    ]
    rows += [
        make_price_record("SOON", date(2025, 7, 1), 1.0),
        make_price_record("WEEKEND", SAT, None),
    ]
    symbols = "FULL", "GAP", "GAP", "NEW", "NONE", "OLD", "SOON", "WEEKEND"
    assert run_fetch_plan(spark, tmp_path, rows, *symbols) == [
        ("GAP", THU, MON, 2, 1, True),
        ("NEW", FRI, FRI, 0, 1, False),
        ("NONE", WED, MON, 4, 0, True),
        ("OLD", WED, THU, 2, 0, False),
        ("OLD", MON, MON, 1, 0, True),
        ("WEEKEND", MON, MON, 1, 0, True),
    ]


def test_trading_day_requires_half_of_max_daily_ticker_count(spark, tmp_path):
    tickers_by_day = {THU: "ABCD", FRI: "AB", MON: "A"}
    rows = [
        make_price_record(ticker, day, 1.0)
        for day, tickers in tickers_by_day.items()
        for ticker in tickers
    ]
    assert run_fetch_plan(spark, tmp_path, rows, *"ABC") == [
        ("C", FRI, FRI, 1, 0, True)
    ]
    assert run_fetch_plan(spark, tmp_path, [], "A") == []
