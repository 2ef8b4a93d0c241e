"""Tests for the paper trader against a bar-by-bar reference implementation."""

from collections import defaultdict
from datetime import date

import pyarrow as pa
import pytest

from ebbline.jobs import backtest
from ebbline.operators.trader import simulate_paper_trades
from ebbline.settings import AgentSettings
from tests.helpers import (
    SETTINGS,
    assert_same_rows,
    group_rows_by_key,
    make_listing_rows,
    make_price_records,
    save,
)
from tests.odd_market import generate_random_walk


def reference_direction(bars, column):
    readings = [bar[column] for bar in bars]
    if len(readings) < 4 or None in readings:
        return None
    return "down" if readings[-1] < sum(readings[:3]) / 3 - 1e-9 else "up"


def reference_state(rsi, macd_hist):
    if rsi is None or macd_hist is None or abs(macd_hist) <= 1e-9 or rsi >= 100 - 1e-9:
        return None
    upper_bound = next(bound for bound in (25, 50, 75, 100) if rsi < bound - 1e-9)
    return f"RSI<{upper_bound} & MACD {'<' if macd_hist < 0 else '>'} 0"


def reference_q_updates(bars, rate, discount):
    q_table = defaultdict(lambda: dict.fromkeys("BSH", 0.0))
    prev_state, shares, cash = None, 0, 0.0
    for index, bar in enumerate(bars):
        recent_bars = bars[max(index - 3, 0) : index + 1]
        close = bar["close"]
        directions = reference_direction(recent_bars, "rsi"), reference_direction(
            recent_bars, "macd_hist"
        )
        state = reference_state(bar["rsi"], bar["macd_hist"]), *directions
        if None in state or close is None or close <= 0:
            prev_state = None
            continue
        if prev_state:
            price_change = close - bars[index - 1]["close"]
            max_q = max(q_table[state].values())
            for action, reward in zip("BSH", (price_change, -price_change, 0)):
                q_table[prev_state][action] += rate * (
                    reward + discount * max_q - q_table[prev_state][action]
                )
        candidate_action = "S" if shares else "B"
        action = (
            candidate_action
            if q_table[state][candidate_action] > q_table[state]["H"] + 1e-9
            else "H"
        )
        share_delta = {"B": 1, "S": -1, "H": 0}[action]
        prev_state = state
        shares = shares + share_delta
        cash = cash - share_delta * close
        yield bar["ticker"], bar[
            "date"
        ], close, *state, action, shares, cash + shares * close


def assert_matches_reference(actual, history, rate=0.8, discount=0.5):
    series = group_rows_by_key(history, "ticker", order="date").values()
    expected_rows = [
        row for bars in series for row in reference_q_updates(bars, rate, discount)
    ]
    assert_same_rows(
        actual, pa.table([*map(list, zip(*expected_rows))], schema=actual.schema)
    )


def test_trading_decisions_match_causal_reference(query, defined):
    actual = query("agent_trading_job")
    assert_matches_reference(actual, defined("causal_signal_history"))
    assert set(actual["action"].to_pylist()) == set("BSH")
    assert (
        set(actual["position"].to_pylist()) == {0, 1}
        and actual["position"].type == pa.int32()
    )


def test_applies_custom_learning_rate_and_discount(spark, defined):
    history = defined("causal_signal_history").sort_by("ticker").slice(0, 5000)
    settings = AgentSettings(learning_rate=0.1, discount=0.9)
    actual = simulate_paper_trades(spark.createDataFrame(history), settings).toArrow()
    assert_matches_reference(actual, history, rate=0.1, discount=0.9)


def test_agent_buys_uptrend_sells_downtrend_and_skips_q_update_across_gap(spark):
    closes = [9.0, 9.0, 9.0, 10.0, 11.0, 13.0, 0.0, 3.0, 2.0, 1.0]
    rows = [
        ("A", date(2025, 1, n + 1), close, 40.0, 1.0) for n, close in enumerate(closes)
    ]
    history_df = spark.createDataFrame(
        rows, ["ticker", "date", "close", "rsi", "macd_hist"]
    )
    decisions = sorted(simulate_paper_trades(history_df).collect())
    assert {row[3:6] for row in decisions} == {("RSI<50 & MACD > 0", "up", "up")}
    assert [row[6:] for row in decisions] == [
        ("H", 0, 0),
        ("B", 1, 0),
        ("H", 1, 2),
        ("H", 1, -8),
        ("S", 0, -9),
        ("H", 0, -9),
    ]


def test_paper_trading_has_no_lookahead_and_rerun_overwrites_decisions(spark, tmp_path):
    listings_path = save(tmp_path / "sheet", "listings", make_listing_rows("A"))
    bars = make_price_records("A", generate_random_walk(3, 120))

    def run_job(rows, **hyperparams):
        feed_path = save(tmp_path / "feed", "price_feed", rows)
        backtest.run_paper_trading(
            spark, feed_path, listings_path, str(tmp_path), SETTINGS, **hyperparams
        )
        return sorted(spark.read.parquet(f"{tmp_path}/decisions").collect())

    assert run_job(bars)[: 80 - 17] == run_job(bars[:80])
    assert run_job([]) == []
    with pytest.raises(ValueError, match="discount"):
        run_job(bars, discount=1.0)
