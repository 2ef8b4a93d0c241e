"""Tests for the physical plan properties that let queries scale to large data."""

import pytest
from pyspark.sql import functions as F

from ebbline.operators import screen
from ebbline.operators.payloads import (
    judge_responses,
    parse_payloads,
    get_valid_payload_records,
)
from ebbline.operators.research import BY_FILE, parse_research_files
from ebbline.operators.trend import detrend
from ebbline.plans.catalog import QUERIES
from ebbline.plans.dataset import SCREEN_SETTINGS, Dataset
from ebbline.sources.inputs import read_payloads, read_research_files
from tests.helpers import make_input_df

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "macd_crossovers",
        "moving_averages",
        "chaikin_accumulated",
        "rolling_detrend",
        "trend_holdout",
        "series_breaks",
        "state_transitions",
        "training_steps",
        "q_learning_next_state",
    ],
)
def test_shuffles_once_for_bars_and_once_for_all_windows(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert plan.count("Exchange") == 2
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    ("name", "sorts"),
    [("macd_indicator", 3), ("chaikin_oscillator", 2), ("rsi_indicator", 1)],
)
def test_windows_after_moving_average_reuse_its_sort(
    spark, small_dir, plan_of, name, sorts
):
    window_plan, _, _ = plan_of(QUERIES[name](spark, small_dir)).partition("Exchange")
    assert window_plan.count("Sort [") == sorts


@pytest.mark.parametrize(
    "name", ["screen_funnel", "signal_round_trips", "weekly_signals"]
)
def test_raw_records_are_partially_aggregated_before_first_shuffle(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    above_scan = plan[: plan.index("FileScan parquet [record_id")]
    assert "partial_max" in above_scan[above_scan.rindex("Exchange") :]
    assert "Broadcast" not in plan and "SinglePartition" not in plan


def test_lookback_filter_is_pushed_down_and_columns_are_pruned(
    spark, small_dir, plan_of
):
    dataset = Dataset(spark, small_dir)
    plan = plan_of(
        screen.get_latest_alert_readings(
            dataset.feed(), dataset.listings(), SCREEN_SETTINGS
        ),
        "formatted",
    )
    assert (
        "GreaterThanOrEqual(date_text,2024-06-30), LessThan(date_text,2025-07-01)"
        in plan
    )
    assert "high" not in plan


def test_watch_list_sorts_only_top_k_candidates(spark, plan_of, monkeypatch):
    # Twelve stocks tie transitively on RSI, so the MACD histogram breaks the tie.
    rsi = F.when(F.col("id") < 12, 20 + F.col("id") * 9e-10).otherwise(
        21 + F.col("id") / 100
    )
    readings = spark.range(3000).select(
        F.col("id").cast("string").alias("ticker"),
        rsi.alias("rsi"),
        (F.col("id") * -1.0).alias("macd_hist"),
        *(
            F.lit(10**6).alias(name)
            for name in ("date", "close", "mean_volume", "action_signal")
        ),
    )
    sort_row_counts = []
    staged_plans = []
    original_sort = screen.with_tied_position
    original_stage = screen.stage

    def sort_spy(df, *args):
        sort_row_counts.append(df.count())
        return original_sort(df, *args)

    def stage_spy(df):
        staged_plans.append(plan_of(df))
        return original_stage(df)

    monkeypatch.setattr(screen, "with_tied_position", sort_spy)
    monkeypatch.setattr(screen, "stage", stage_spy)
    ranked_df = screen.rank_most_oversold(
        readings, make_input_df(spark, "listings", []), SCREEN_SETTINGS
    )
    assert [row.ticker for row in sorted(ranked_df.collect())] == [
        "11",
        "10",
        "9",
        "8",
        "7",
    ]
    assert sort_row_counts == [12] and "row_number(), 5, Partial" in staged_plans[0]


def test_each_response_is_parsed_once(spark, small_dir, plan_of):
    responses = read_payloads(spark, Dataset(spark, small_dir).payloads_path)
    assert (
        plan_of(get_valid_payload_records(parse_payloads(responses))).count("from_json")
        == 1
    )


def test_responses_are_validated_without_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        judge_responses(spark.read.parquet(Dataset(spark, small_dir).payloads_path))
    )
    assert plan.count("from_json") == 1 and "Exchange" not in plan


def test_bars_are_aligned_without_rescanning_feed(spark, small_dir, plan_of):
    assert "record_id" not in plan_of(QUERIES["align_by_position"](spark, small_dir))


@pytest.mark.parametrize("name", ["mean_volume", "latest_bar"])
def test_per_ticker_aggregates_use_no_window(spark, small_dir, plan_of, name):
    assert "Window" not in plan_of(QUERIES[name](spark, small_dir))


def test_research_files_are_shuffled_once(spark, small_dir, plan_of):
    files = read_research_files(spark, Dataset(spark, small_dir).files_path)
    assert plan_of(detrend(parse_research_files(files), BY_FILE)).count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    ["agent_gain_report", "agent_seed_stability", "robust_trend", "state_values"],
)
def test_numpy_udf_runs_once_and_reuses_series_partitioning(
    spark, small_dir, plan_of, name
):
    _, udf_input_plan = plan_of(QUERIES[name](spark, small_dir)).split(
        "ArrowEvalPython"
    )
    assert udf_input_plan.count("Exchange") == 2


def test_tuning_reuses_series_partitioning_for_training_and_evaluation(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["agent_walk_forward_tuning"](spark, small_dir))
    _, udf_input_plan = plan.split("ArrowEvalPython")
    assert (
        udf_input_plan.count("Exchange") == 2
        and "record_id" in udf_input_plan
        and "Join" not in plan
    )
