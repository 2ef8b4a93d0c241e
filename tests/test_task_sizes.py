"""Tests that task count, not task size, grows with the feed, using a lowered per-task row limit."""

import math
from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest

from ebbline.operators import studies
from ebbline.operators.bars import get_bars_partitioned_by_ticker, current_bars
from ebbline.plans.catalog import QUERIES
from ebbline.sources import tables
from ebbline.streaming.feed import monitor_feed
from tests.helpers import (
    assert_same_rows,
    make_date_range,
    make_evening_timestamp,
    make_input_df,
    make_listing_rows,
    make_price_record,
    save,
)
from tests.meters import measure_max_task_rows_per_stage

TICKERS = [f"T{number}" for number in range(200)]
DAYS = make_date_range(date(2025, 1, 20), 60)
NUM_BARS = len(TICKERS) * len(DAYS)
ROWS_PER_TASK = 1500
# Allow headroom because hash and range partitioning don't distribute rows perfectly evenly.
MAX_TASK_ROWS = 2 * ROWS_PER_TASK

SERIES_QUERIES = [
    "causal_signal_history",
    "q_update_replay",
    "distinct_signal_tickers",
    "portfolio_backtest_job",
    "threshold_sweep",
    "action_log",
    "agent_gain_report",
    "training_steps",
    "q_learning_next_state",
    "agent_walk_forward_tuning",
    "moving_averages",
    "agent_trading_job",
    "macd_crossovers",
    "weekly_signals",
    "shared_agent_training",
    "direction_classifier",
    "signal_round_trips",
    "signal_history",
    "signal_forward_returns",
    "oversold_episodes",
    "next_return_regression",
]
FULLY_BOUNDED_QUERIES = [
    "distinct_signal_tickers",
    "threshold_sweep",
    "agent_gain_report",
    "training_steps",
    "q_learning_next_state",
    "shared_agent_training",
    "oversold_episodes",
    "next_return_regression",
]


@pytest.fixture(scope="module")
def backfill():
    """Return synthetic price records for every ticker and day, all with the same fetch time."""
    return [
        make_price_record(
            ticker,
            day,
            50 + 9 * math.sin(phase + step / 6),
            fetched_at=make_evening_timestamp(DAYS[-1]),
        )
        for phase, ticker in enumerate(TICKERS)
        for step, day in enumerate(DAYS)
    ]


@pytest.fixture(scope="module")
def market_dir(backfill, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("backfill")
    save(input_dir / "price_feed.parquet", "price_feed", backfill)
    save(input_dir / "listings.parquet", "listings", make_listing_rows(*TICKERS))
    return str(input_dir)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def few_partitions(spark, many_partitions):
    """Temporarily set the session's shuffle partition count too low for the feed."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_monitor_deduplicates_backfill_with_bounded_task_size(
    spark, backfill, tmp_path
):
    def fake_drain(spark, schema, output_dir, process_batch):
        for batch_id, rows in enumerate([backfill + backfill[::2], backfill]):
            feed_df = make_input_df(spark, "price_feed", rows)
            *_, write_task_rows, count_task_rows = measure_max_task_rows_per_stage(
                spark, lambda: process_batch(feed_df, batch_id), NUM_BARS
            )
            assert max(write_task_rows, count_task_rows) <= MAX_TASK_ROWS

    (hourly_stats,) = monitor_feed(
        spark, SimpleNamespace(drain=fake_drain), str(tmp_path)
    ).collect()
    assert hourly_stats == (
        DAYS[-1],
        22,
        NUM_BARS,
        0,
        0,
        NUM_BARS - len(TICKERS),
        len(DAYS) - 1,
    )


def test_partition_count_scales_with_feed_size(spark, backfill, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    cores = spark.sparkContext.defaultParallelism
    null_close_record = make_price_record(
        TICKERS[0], DAYS[0], None, fetched_at=make_evening_timestamp(DAYS[-1])
    )
    for tasks_per_core in (2, 6):
        feed_df = make_input_df(
            spark,
            "price_feed",
            [null_close_record, null_close_record, *backfill][
                : 10 * cores * tasks_per_core
            ],
        )
        assert (
            get_bars_partitioned_by_ticker(feed_df).rdd.getNumPartitions()
            == cores * tasks_per_core
        )
        assert_same_rows(
            get_bars_partitioned_by_ticker(feed_df).toArrow(),
            current_bars(feed_df).toArrow(),
        )


@pytest.mark.parametrize("name", SERIES_QUERIES)
def test_series_queries_have_bounded_task_size(spark, market_dir, name):
    _, *series_task_rows = measure_max_task_rows_per_stage(
        spark, lambda: QUERIES[name](spark, market_dir).toArrow(), NUM_BARS
    )
    assert max(series_task_rows) <= MAX_TASK_ROWS


@pytest.mark.parametrize("name", FULLY_BOUNDED_QUERIES)
def test_task_size_stays_bounded_with_few_shuffle_partitions(
    spark, market_dir, few_partitions, monkeypatch, name
):
    results = []

    def run_query():
        results.append(QUERIES[name](spark, market_dir).toArrow())

    assert (
        max(measure_max_task_rows_per_stage(spark, run_query, MAX_TASK_ROWS))
        <= MAX_TASK_ROWS
    )
    monkeypatch.setattr(tables, "ROWS_PER_TASK", NUM_BARS)
    run_query()
    assert_same_rows(*results)


def test_hot_key_deduplication_bounds_task_size_and_keeps_latest_record(
    spark, backfill, few_partitions
):
    polled_records = [
        make_price_record("POLLED", DAYS[-1], close)
        for close in (*map(float, range(NUM_BARS // 3)), None)
    ]
    stale_record = make_price_record(
        "POLLED", DAYS[-1], 1.0, fetched_at=make_evening_timestamp(DAYS[0])
    )
    feed_df = make_input_df(
        spark,
        "price_feed",
        [*polled_records, polled_records[-1], stale_record, *backfill],
    )
    assert (
        max(
            measure_max_task_rows_per_stage(
                spark, get_bars_partitioned_by_ticker(feed_df).toArrow, MAX_TASK_ROWS
            )
        )
        <= MAX_TASK_ROWS
    )
    assert_same_rows(
        get_bars_partitioned_by_ticker(feed_df).toArrow(),
        current_bars(feed_df).toArrow(),
    )
    assert [
        bar.close
        for bar in get_bars_partitioned_by_ticker(feed_df)
        .filter("ticker = 'POLLED'")
        .collect()
    ] == [None]


def test_task_size_stays_bounded_for_large_forward_return_groups(
    spark, market_dir, few_partitions, monkeypatch
):
    results = []

    def run_query():
        results.append(QUERIES["signal_forward_returns"](spark, market_dir).toArrow())

    # Cap the values buffered per median at a fifth of the per-task row limit, the default ratio.
    capped_median_input = partial(
        studies.with_median_input, max_group_values=ROWS_PER_TASK // 5
    )
    monkeypatch.setattr(studies, "with_median_input", capped_median_input)
    assert (
        max(measure_max_task_rows_per_stage(spark, run_query, MAX_TASK_ROWS))
        <= MAX_TASK_ROWS
    )
    monkeypatch.undo()
    run_query()
    assert_same_rows(*results)


def test_shuffle_partitions_increase_only_when_needed_and_are_restored(
    spark, few_partitions
):
    get_shuffle_partitions = partial(spark.conf.get, "spark.sql.shuffle.partitions")
    df = spark.range(1)
    with tables.enough_partitions(df, ROWS_PER_TASK):
        assert get_shuffle_partitions() == "2"
    with pytest.raises(InterruptedError), tables.enough_partitions(df, NUM_BARS):
        assert int(get_shuffle_partitions()) >= NUM_BARS / ROWS_PER_TASK
        raise InterruptedError
    assert get_shuffle_partitions() == "2"


def test_chart_computation_has_bounded_task_size(spark, market_dir):
    publish = QUERIES["chart_store_job"]
    _, chart_task_rows, _ = measure_max_task_rows_per_stage(
        spark, lambda: publish(spark, market_dir), NUM_BARS
    )
    assert chart_task_rows <= MAX_TASK_ROWS
