"""Tests for the split adjustment, chart store and backtest jobs on synthetic stock data."""

import json
from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pytest

from ebbline.jobs import backtest, chart_store, daily
from ebbline.operators import portfolio
from tests.helpers import (
    AS_OF,
    FALLING_CLOSES,
    SETTINGS,
    make_date_range,
    make_evening_timestamp,
    make_listing_rows,
    make_price_records,
    save,
)


def make_response_body(closes, volumes, splits):
    fields = zip(make_date_range(AS_OF, len(closes)), closes, volumes)
    return json.dumps(
        [
            {
                "date": str(day),
                "close": close,
                "volume": volume,
                "splitFactor": splits.get(n),
            }
            for n, (day, close, volume) in enumerate(fields)
        ]
    )


def test_split_adjustment_corrects_false_and_missed_alerts(spark, tmp_path):
    reverse_split_closes = [
        close / 4 for close in FALLING_CLOSES[:25]
    ] + FALLING_CLOSES[25:]
    bodies = {
        "MADE": make_response_body(
            [50.0] * 9 + [40.0] * 20 + [20.0], [600_000] * 30, {9: "1.25", 29: 2.0}
        ),
        "HID": make_response_body(reverse_split_closes, [2_400_000] * 30, {25: 0.25}),
        "PLAIN": make_response_body(
            FALLING_CLOSES, [None] + [600_000] * 29, {3: 0, 4: -2, 5: "n/a"}
        ),
        "BAD": "{}",
    }
    rows = [
        (n, ticker, make_evening_timestamp(AS_OF), body)
        for n, (ticker, body) in enumerate(bodies.items())
    ]
    listings_path = save(
        tmp_path / "sheet", "listings", make_listing_rows(*bodies, "MADE")
    )
    payloads_path = save(tmp_path / "landed", "price_payloads", rows)
    history = sorted(
        daily.run_split_adjustment(
            spark, listings_path, payloads_path, tmp_path, SETTINGS
        ).collect()
    )
    reverse_split_rows = history[:30]
    split_rows = history[30:60]
    no_split_rows = history[60:]
    assert [row.adjustment for row in split_rows] == [2.5] * 9 + [2] * 20 + [1]
    assert {row.adj_close for row in split_rows} == {20} and split_rows[
        0
    ].adj_volume == 1_500_000
    assert [row.macd_hist for row in reverse_split_rows] == [
        row.macd_hist for row in no_split_rows
    ]
    assert all(
        row[-4:-2] == row[-2:] and row.split_factor == 1 for row in no_split_rows
    )
    changes_df = spark.read.parquet(f"{tmp_path}/split_alerts").select(
        "ticker", "change"
    )
    assert dict(changes_df.collect()) == {"MADE": "withdrawn", "HID": "added"}
    assert spark.read.parquet(f"{tmp_path}/quarantine").collect() == [
        ("BAD", "bad_payload", 3)
    ]


def test_fetch_chart_reads_single_file_from_latest_store(spark, tmp_path):
    listings_path = save(tmp_path / "sheet", "listings", make_listing_rows("É/1"))
    output_dir = str(tmp_path)

    def publish(tickers, **options):
        rows = [
            row
            for ticker in tickers
            for row in make_price_records(ticker, FALLING_CLOSES)
        ]
        feed_path = save(tmp_path / "feed", "price_feed", rows)
        return chart_store.publish_charts(
            spark, feed_path, listings_path, output_dir, SETTINGS, **options
        )

    published_rows = publish(
        ["É/1", *"ABCDEF"], frequencies=("day", "month"), buckets=5
    ).collect()
    chart_df = chart_store.fetch_chart(spark, output_dir, "É/1")
    assert chart_df.collect() == sorted(
        row for row in published_rows if row[:2] == ("É/1", "day")
    )
    assert [Path(file).parent.name[-3:] for file in chart_df.inputFiles()] == ["of5"]
    assert [row[:3] for row in published_rows if row.is_alert] == [
        ("É/1", "day", AS_OF)
    ]
    assert {
        row.ch_osc for row in publish("A", chaikin_short=4, chaikin_long=4).collect()
    } == {0}
    assert chart_store.fetch_chart(spark, output_dir, "É/1").collect() == []


def test_backtest_fills_alert_at_next_positive_close(spark, tmp_path):
    closes = [*FALLING_CLOSES[:15], 0.0, 200.0, 220.0]
    feed_path = save(tmp_path / "feed", "price_feed", make_price_records("A", closes))
    listings_path = save(tmp_path / "sheet", "listings", make_listing_rows("A"))
    daily_values = sorted(
        backtest.run_backtest(
            spark, feed_path, listings_path, tmp_path, SETTINGS, 500
        ).collect()
    )
    ledger = spark.read.parquet(f"{tmp_path}/ledger").collect()
    assert ledger == [("A", daily_values[-2].date, "Buy", 2.5, 200)]
    assert len(daily_values) == 17 and daily_values[-1] == (
        AS_OF,
        0,
        0,
        1,
        550,
        -500,
        50,
        0,
    )


def run_portfolio_backtest(spark, **bars_by_ticker):
    """Backtest (day, close, alert) bars at 100 per trade. Integer days are in January 2025."""
    rows = [
        (
            ticker,
            date(2025, 1, day) if isinstance(day, int) else day,
            close,
            alert,
            bool(alert),
        )
        for ticker, bars in bars_by_ticker.items()
        for day, close, alert in bars
    ]
    schema = "ticker string, date date, close double, action_signal string, would_alert boolean"
    holdings_df = portfolio.simulate_holdings(spark.createDataFrame(rows, schema), 100)
    return holdings_df, portfolio.compute_daily_portfolio_values(holdings_df)


def test_portfolio_handles_sells_ignored_orders_halts_and_drawdown(spark):
    # A's first Sell is ignored (no open position), as is its second Buy (position already open).
    a_bars = [
        (1, 9.0, "Sell"),
        (2, 9.0, "Buy"),
        (3, 10.0, "Buy"),
        (4, 15.0, "Sell"),
        (5, 12.0, None),
    ]
    halted_bars = [(1, 5.0, "Buy"), (2, 4.0, None), (6, 1.0, None)]
    holdings_df, daily_values_df = run_portfolio_backtest(
        spark, A=a_bars, HALTED=halted_bars
    )
    fills = sorted(portfolio.build_trade_ledger(holdings_df).collect())
    assert [(row.ticker, row.date.day, *row[2:]) for row in fills] == [
        ("A", 3, "Buy", 10, 10),
        ("A", 5, "Sell", 10, 12),
        ("HALTED", 2, "Buy", 25, 4),
    ]
    assert [row[1:] for row in sorted(daily_values_df.collect())] == [
        (0, 0, 0, 0, 0, 0, 0),
        (1, 0, 1, 100, -100, 0, 0),
        (1, 0, 2, 200, -200, 0, 0),
        (0, 0, 2, 250, -200, 50, 0),
        (0, 1, 1, 100, -80, 20, 30),
        (0, 0, 1, 25, -80, -55, 105),
    ]


def test_portfolio_keeps_precision_after_outliers_and_does_not_explode_date_gaps(
    spark, capsys
):
    closes = [1.0, 1.0, 1e15 / 3, 1e30 / 7, 1e300, 1.25]
    outlier_bars = [(day, close, "Buy") for day, close in enumerate(closes, 1)]
    _, daily_values_df = run_portfolio_backtest(
        spark,
        WILD=outlier_bars,
        FAR=[*outlier_bars[:2], (date(9999, 12, 31), 0.001, None)],
    )
    market_values = [row.market_value for row in sorted(daily_values_df.collect())]
    assert market_values[2:5] == pytest.approx(
        [100 * close + 100 for close in closes[2:5]], rel=1e-15
    )
    assert market_values[5:] == [225, 125.1]
    daily_values_df.explain()
    assert "Generate" not in capsys.readouterr().out
