"""Tests for trend fitting against worked examples and brute-force search."""

import numpy as np
import pytest

from ebbline.operators import trend
from tests.helpers import make_closes_df, collect_columns_by_date, group_rows_by_key
from tests.odd_market import generate_random_walk


def test_detrend_matches_worked_example(spark):
    actual = collect_columns_by_date(
        trend.detrend(make_closes_df(spark, A=[1.0, 3.0, None, 2.0, 6.0]))
    )
    assert actual["n"] == [0, 1, 2, 3]
    assert (actual["slope"][0], actual["intercept"][0]) == pytest.approx((1.4, 0.9))
    assert actual["detrended_price"] == pytest.approx([0.1, 0.7, -1.7, 0.9])
    assert actual["detrended_price_adj"] == pytest.approx([1.8, 2.4, 0, 2.6])


def test_causal_detrending_ignores_later_bars(spark):
    closes = generate_random_walk(0, 80)
    detrended_df = trend.detrend_causally(
        make_closes_df(spark, WHOLE=closes, START=closes[:50])
    )
    rows_by_ticker = group_rows_by_key(detrended_df.toArrow(), "ticker", order="date")
    prefix_series, full_series = (
        [row["detrended_price_adj"] for row in rows_by_ticker[ticker]]
        for ticker in sorted(rows_by_ticker)
    )
    assert full_series[:50] == prefix_series


def test_rolling_detrend_is_numerically_stable_on_long_series(spark):
    closes = (1e6 + np.random.default_rng(0).normal(size=40_000).cumsum()).tolist()
    actual = collect_columns_by_date(
        trend.rolling_detrend(make_closes_df(spark, A=closes))
    )
    assert len(actual["trend"]) == 40_000 - 249
    for end in (250, 251, 500, 39_877, 40_000):
        slope, intercept = np.polyfit(np.arange(-249, 1), closes[end - 250 : end], 1)
        assert actual["slope"][end - 250] == pytest.approx(slope, abs=1e-9)
        assert actual["trend"][end - 250] == pytest.approx(intercept, abs=1e-7)


def compute_mean_absolute_error(closes, slope):
    residuals = closes - slope * np.arange(len(closes))
    return np.abs(residuals - np.median(residuals)).mean()


def test_robust_trend_error_matches_brute_force_minimum(spark):
    rng = np.random.default_rng(0)
    closes_by_ticker = {
        "ONE": [5.0],
        "TWO": [5.0, 9.0],
        "FLAT": [20.1] * 9,
        "LINE": [3 + 0.1 * n for n in range(30)],
        "SPIKE": [1e9 if n == 28 else 3 + 0.1 * n for n in range(30)],
        **{f"WALK{n}": generate_random_walk(n, n + 3) for n in range(30)},
        **{
            f"TIES{n}": rng.integers(0, 3, n + 3).astype(float).tolist()
            for n in range(30)
        },
    }
    fits = {
        row.ticker: row
        for row in trend.robust_trend(
            make_closes_df(spark, **closes_by_ticker)
        ).collect()
    }
    assert (fits["ONE"].slope, fits["ONE"].intercept) == (0, 5)
    assert fits["SPIKE"].slope == pytest.approx(0.1)
    for ticker, closes in closes_by_ticker.items():
        pairwise_slopes = [
            (b - a) / (j - i)
            for j, b in enumerate(closes)
            for i, a in enumerate(closes[:j])
        ]
        min_error = min(
            compute_mean_absolute_error(closes, slope)
            for slope in [0, *pairwise_slopes]
        )
        assert fits[ticker].mean_abs_error == pytest.approx(
            min_error, rel=1e-12, abs=1e-8
        ), ticker


def test_robust_trend_minimizes_mean_absolute_error_on_market_data(query, defined):
    rows_by_ticker = group_rows_by_key(defined("numbered_closes"), "ticker", order="n")
    fits = query("robust_trend").to_pylist()
    assert sorted(fit["ticker"] for fit in fits) == sorted(rows_by_ticker)
    for fit in fits:
        closes = np.array([row["close"] for row in rows_by_ticker[fit["ticker"]]])
        fitted_values = fit["intercept"] + fit["slope"] * np.arange(fit["bars"])
        assert fit["mean_abs_error"] == pytest.approx(
            np.abs(closes - fitted_values).mean(), abs=1e-9
        )
        for slope_delta in (-1e-5, 1e-5):
            assert (
                compute_mean_absolute_error(closes, fit["slope"] + slope_delta)
                >= fit["mean_abs_error"] - 1e-9
            )
