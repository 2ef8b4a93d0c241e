"""Tests for screening rule edge cases and screen settings."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from ebbline.operators import runs, screen
from ebbline.operators.bars import current_bars
from ebbline.operators.series import BY_TICKER
from ebbline.plans.dataset import Dataset
from ebbline.settings import AgentSettings, DigestSettings
from tests.helpers import (
    AS_OF,
    FALLING_CLOSES,
    PLATEAU_CLOSES,
    SETTINGS,
    assert_same_rows,
    make_evening_timestamp,
    make_input_df,
    make_listing_rows,
    make_price_record,
    make_price_records,
)


@pytest.fixture(scope="module")
def market(spark):
    yesterday = AS_OF - timedelta(days=1)
    feed_rows = [
        *make_price_records("BUY", FALLING_CLOSES),
        *make_price_records("SELL", PLATEAU_CLOSES),
        *make_price_records("STALE", FALLING_CLOSES, last_day=date(2025, 1, 31)),
        *make_price_records("YOUNG", FALLING_CLOSES[-14:]),
        *make_price_records("FLAT", [20.1] * 30),
        *make_price_records("UP", FALLING_CLOSES[::-1]),
        *make_price_records(
            "AT10", [close - FALLING_CLOSES[-1] + 10 for close in FALLING_CLOSES]
        ),
        *make_price_records("AT30", [50.0] * 20 + [50.3] * 12 + [50.1, 49.6]),
        *make_price_records("THIN", FALLING_CLOSES[:-1], yesterday, volume=500_001),
        *make_price_records("THIN", FALLING_CLOSES[-1:], volume=499_998),
    ]
    tickers = dict.fromkeys(row[1] for row in feed_rows)
    listings_df = make_input_df(spark, "listings", make_listing_rows(*tickers, "NONE"))
    return make_input_df(spark, "price_feed", feed_rows), listings_df


def test_alerts_are_ranked_most_oversold_first_with_readings(market):
    alerts = sorted(screen.compute_daily_alerts(*market, SETTINGS).collect())
    assert [(row.alert_no, row.ticker, row.action_signal) for row in alerts] == [
        (1, "BUY", "Buy"),
        (2, "STALE", "Buy"),
        (3, "SELL", "Sell"),
    ]
    assert [row.rsi for row in alerts] == [0, 0, 0]
    assert [row.macd_hist for row in alerts] == pytest.approx(
        [-1.142884, -1.142884, -0.710307]
    )


def test_readings_within_tolerance_tie_including_at_top_n_cutoff(spark):
    readings = {ticker: (1.0, -1.0) for ticker in "WXYZ"} | {"C": (5.000000002, -9.0)}
    readings |= {"A": (5.0000000006, -1 + 2e-12), "B": (5.0000000004, -1.0)}
    rows = [
        (ticker, AS_OF, 20.0, *values, 600_000, "Buy")
        for ticker, values in readings.items()
    ]
    readings_df = spark.createDataFrame(rows, ["ticker", *screen.READING_COLUMNS])
    listings_df = make_input_df(spark, "listings", make_listing_rows(*readings))
    for ranked_df, expected in (
        (screen.alert_table(readings_df, listings_df), "WXYZABC"),
        (screen.rank_most_oversold(readings_df, listings_df, SETTINGS), "WXYZA"),
    ):
        assert "".join(row.ticker for row in sorted(ranked_df.collect())) == expected


def test_tiny_positive_money_flow_confirms_buy_alert(spark):
    *earlier_rows, last_row = make_price_records("A", FALLING_CLOSES)
    # Only the last bar has a high-low range. It closes just above its midpoint, with a volume of 1.
    feed_rows = [(*row[:3], row[5], row[5], *row[5:]) for row in earlier_rows]
    feed_rows.append(
        (
            *last_row[:3],
            last_row[5] + 1,
            last_row[5] - 1 - 6e-10,
            last_row[5],
            1,
            last_row[7],
        )
    )
    bars_df = current_bars(make_input_df(spark, "price_feed", feed_rows))
    (alert,) = screen.confirm_alerts_with_chaikin(bars_df, SETTINGS).collect()
    assert 0 < alert.ch_osc < 1e-9 and alert.confirmed


def test_latest_readings_match_last_signal_history_row(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    readings_df = dataset.latest_readings().dropna(subset="mean_volume")
    expected_df = BY_TICKER.latest_rows(dataset.signal_history()).select(
        *readings_df.columns
    )
    assert_same_rows(
        readings_df.toArrow(), expected_df.toArrow(), {"rsi": 1e-10, "macd_hist": 1e-10}
    )


def test_funnel_reports_first_failed_rule(market):
    readings_df = screen.latest_readings(
        screen.screened_bars(*market, SETTINGS), SETTINGS
    )
    funnel_df = screen.build_screen_funnel(readings_df, market[1], SETTINGS)
    assert dict(funnel_df.select("ticker", "outcome").collect()) == {
        **dict.fromkeys(["BUY", "SELL", "STALE"], "alert"),
        "NONE": "no_history",
        "YOUNG": "no_rsi",
        "FLAT": "no_rsi",
        "UP": "rsi",
        "AT10": "price",
        "THIN": "volume",
        "AT30": "no_signal",
    }


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        (
            {"min_close": 9, "min_volume": 499_999},
            {"BUY", "SELL", "STALE", "AT10", "THIN"},
        ),
        ({"lookback_days": 60}, {"BUY", "SELL"}),
        ({"as_of": date(2025, 2, 1)}, {"STALE"}),
        ({"max_rsi": 0}, set()),
        ({"excluded_industry": "Banks"}, set()),
    ],
)
def test_settings_control_which_tickers_alert(market, changes, expected):
    alerts_df = screen.compute_daily_alerts(*market, replace(SETTINGS, **changes))
    assert {row.ticker for row in alerts_df.collect()} == expected


def test_run_alerts_use_point_in_time_data(spark):
    corrections = [(datetime(2025, 7, 1, 8), 200.0), (datetime(2025, 7, 2, 8), 70.0)]
    feed_rows = make_price_records("A", FALLING_CLOSES) + [
        make_price_record("A", AS_OF, close, fetched_at=ts) for ts, close in corrections
    ]
    start_times = [
        make_evening_timestamp(AS_OF),
        *(ts for ts, _ in corrections),
        datetime(2025, 6, 30, 8),
    ]
    # Runs before the first fetch have no data, but force the run log into more than one batch.
    start_times += [
        datetime(2025, 1, 1) + timedelta(hours=n) for n in range(runs.RUNS_PER_PASS - 2)
    ]
    runs_df = make_input_df(
        spark, "screen_runs", [(n, AS_OF, start) for n, start in enumerate(start_times)]
    )
    input_dfs = make_input_df(spark, "price_feed", feed_rows), make_input_df(
        spark, "listings", make_listing_rows("A")
    )
    alerts_df = runs.compute_run_alerts(*input_dfs, runs_df, SETTINGS).select(
        "run_id", "close"
    )
    assert dict(alerts_df.collect()) == {
        0: FALLING_CLOSES[-1],
        2: 70,
        3: FALLING_CLOSES[-2],
    }


def test_run_log_is_collected_to_driver_in_batches(spark, monkeypatch):
    start_times = [
        make_evening_timestamp(AS_OF) + timedelta(seconds=n / 2) for n in (0, 1, 1, 2)
    ]
    days = [AS_OF, AS_OF + timedelta(days=1)]
    cutoffs = [(days[0], start) for start in start_times] + [
        (days[1], start) for start in start_times[:2]
    ]
    runs_df = make_input_df(
        spark, "screen_runs", [(-n, *cutoff) for n, cutoff in enumerate(cutoffs)]
    )
    feed_df = make_input_df(
        spark, "price_feed", make_price_records("A", FALLING_CLOSES)
    )
    collect_results = []
    original_collect = type(runs_df).collect

    def spy_collect(df):
        collect_results.append(original_collect(df))
        return collect_results[-1]

    monkeypatch.setattr(runs, "RUNS_PER_PASS", 2)
    monkeypatch.setattr(type(runs_df), "collect", spy_collect)
    alerts_df = runs.compute_run_alerts(
        feed_df,
        make_input_df(spark, "listings", make_listing_rows("A")),
        runs_df,
        SETTINGS,
    )
    run_ids_by_batch = [
        sorted(row.run_id for row in original_collect(batch_df))
        for batch_df in runs.iter_run_batches(runs_df)
    ]
    assert max(map(len, collect_results)) == 3 and run_ids_by_batch == [
        [-5, -4],
        [-3, -2],
        [-1, 0],
    ]
    assert sorted(row.run_id for row in original_collect(alerts_df)) == [*range(-5, 1)]
    assert [
        original_collect(batch_df)
        for batch_df in runs.iter_run_batches(runs_df.limit(0))
    ] == [[]]


@pytest.mark.parametrize(
    "make",
    [
        lambda: replace(SETTINGS, lookback_days=-1),
        lambda: DigestSettings(skip_weekdays=(7,)),
        lambda: AgentSettings(discount=1),
        lambda: AgentSettings(learning_rate=-0.1),
    ],
)
def test_invalid_settings_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
