"""Test smoothing functions and indicators against worked examples, pandas and invariants."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.operators import indicators, smoothing
from ebbline.operators.series import Series
from tests.helpers import (
    AS_OF,
    make_closes_df,
    collect_columns_by_date,
    make_date_range,
    group_rows_by_key,
)


def approx(values):
    return pytest.approx(values, abs=1e-6)


@pytest.mark.parametrize(("nulls_age", "last"), [(False, 2.333333), (True, 2.6)])
@pytest.mark.parametrize("series", [Series(), Series(max_rows=4)])
def test_ewma_forward_fills_nulls_with_optional_weight_decay(
    spark, series, nulls_age, last
):
    closes_df = make_closes_df(spark, A=[None, 1.0, None, 3.0])
    ewma_df = smoothing.with_ewma(
        closes_df, "close", {"mean": 0.5}, series, nulls_age=nulls_age
    )
    assert collect_columns_by_date(ewma_df)["mean"] == approx([None, 1, 1, last])


@pytest.mark.parametrize("nulls_age", [False, True])
def test_ewma_matches_pandas_across_blocks_and_long_gaps(spark, nulls_age):
    rng = np.random.default_rng(0)
    closes = pd.Series(500 + rng.normal(size=20_000).cumsum()).mask(
        rng.random(20_000) < 0.1
    )
    closes[6_000:12_000] = np.nan
    decays = {"quick": 0.5, "usual": 0.8, "slow": 0.999}
    closes_df = make_closes_df(spark, A=closes.replace(np.nan, None).tolist())
    actual = collect_columns_by_date(
        smoothing.with_ewma(closes_df, "close", decays, nulls_age=nulls_age)
    )
    for name, decay in decays.items():
        expected = closes.ewm(alpha=1 - decay, ignore_na=not nulls_age).mean()
        np.testing.assert_allclose(np.array(actual[name], float), expected, rtol=1e-12)


@pytest.mark.parametrize("add", [indicators.with_macd, indicators.with_momentum])
def test_indicators_drop_temporary_columns(spark, add):
    columns = add(make_closes_df(spark, A=[1.0])).columns
    assert not [name for name in columns if name.startswith("_")]


def test_ewma_rejects_out_of_range_decay(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        smoothing.with_ewma(make_closes_df(spark, A=[1.0]), "close", {"mean": 0})


def test_trailing_min_and_mean_match_brute_force_reference(spark):
    rng = np.random.default_rng(1)
    rows = [
        {
            "ticker": "A",
            "date": day,
            "value": None if value > 80 else int(value) * 2**56 + 1,
        }
        for day, value in zip(make_date_range(AS_OF, 900), rng.integers(-100, 100, 900))
        if rng.random() < 0.3
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    df = smoothing.with_trailing_min(df, "value", 9, "least")
    actual = collect_columns_by_date(
        smoothing.with_trailing_integer_mean(df, "value", 9, "mean")
    )
    for day, minimum, mean in zip(
        actual["date"], actual["least"], actual["mean"], strict=True
    ):
        window_values = [
            row["value"]
            for row in rows
            if day - timedelta(days=9) <= row["date"] <= day
        ]
        values = [value for value in window_values if value is not None]
        total = sum(values)
        assert minimum == min(values, default=None)
        assert mean == (
            (1 if total > 0 else -1) * (abs(total) // len(values)) if values else None
        )


def test_macd_matches_worked_example(spark):
    macd = collect_columns_by_date(
        indicators.with_macd(make_closes_df(spark, A=[10.0, 11.0, 13.0, 12.0]))
    )
    assert macd["macd"] == approx([0, 0.022436, 0.090608, 0.083288])
    assert macd["signal_line"] == approx([0, 0.012464, 0.04449, 0.057633])
    assert macd["macd_hist"] == approx([0, 0.009972, 0.046117, 0.025655])
    assert macd["hist_delta"][0] is None


def test_rsi_matches_worked_examples(spark):
    closes_df = make_closes_df(
        spark,
        MIXED=np.cumsum([100.0] + [1] * 7 + [-3] * 7).tolist(),
        RISING=[0.1 * day for day in range(15)],
        FLAT=[20.1] * 15,
        HOLED=[*map(float, range(20)), None, *map(float, range(20))],
    )
    rows_by_ticker = group_rows_by_key(
        indicators.with_rsi(closes_df).toArrow(), "ticker", order="date"
    )
    rsi = {
        ticker: [row["rsi"] for row in rows] for ticker, rows in rows_by_ticker.items()
    }
    assert rsi["MIXED"] == [None] * 14 + [25]
    assert rsi["RISING"] == [None] * 14 + [100]
    assert rsi["FLAT"] == [None] * 15
    assert rsi["HOLED"] == [None] * 14 + [100] * 6 + [None] * 15 + [100] * 6


def test_daily_and_accumulated_chaikin_match_worked_example(spark):
    values = {
        "high": [12.0, 12.0, 11.0, 14.0],
        "low": [10.0, 10.0, 11.0, 10.0],
        "close": [12.0, 10.0, 11.0, 13.0],
        "volume": [100, 50, 70, 200],
    }
    table = pa.table({"ticker": ["A"] * 4, "date": make_date_range(AS_OF, 4), **values})
    daily = collect_columns_by_date(
        indicators.with_chaikin(spark.createDataFrame(table))
    )
    assert daily["money_flow_volume"] == [100, -50, 0, 100]
    assert daily["ch_osc"] == approx([0, -7.142857, -5.487058, 3.338936])
    accumulated = collect_columns_by_date(
        indicators.with_accumulated_chaikin(spark.createDataFrame(table))
    )
    assert accumulated["ad_line"] == [100, 50, 50, 150]
    assert accumulated["ch_osc"] == approx([0, -5.833333, -6.312292, 14.698845])


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 10**6), min_size=20, max_size=60), st.integers(0, 19))
def test_macd_and_rsi_are_invariant_to_price_shift(spark, prices_in_cents, null_index):
    def make_shifted_closes(shift):
        return [
            None if day == null_index else cents / 100 + shift
            for day, cents in enumerate(prices_in_cents)
        ]

    momentum_df = indicators.with_momentum(
        make_closes_df(
            spark, A=make_shifted_closes(0), B=make_shifted_closes(250)
        ).repartition(3)
    )
    rows_by_ticker = group_rows_by_key(momentum_df.toArrow(), "ticker", order="date")
    for baseline, shifted in zip(rows_by_ticker["A"], rows_by_ticker["B"], strict=True):
        assert baseline["rsi"] is None or 0 <= baseline["rsi"] <= 100
        for name in ("macd", "macd_hist", "rsi"):
            assert shifted[name] == approx(baseline[name])
