"""Test the agents' action logs and Q-tables by replaying training step by step."""

import math
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from ebbline.functions.signals import ACTION_VALUES, STATES, best_action, market_state
from ebbline.operators import agents
from ebbline.plans.definitions import load_definition, resolve_dependencies
from ebbline.settings import AgentSettings
from tests.helpers import assert_same_rows, group_rows_by_key

STEP_COLUMNS = ["step", "date", "state", "reward", "price", "epsilon"]


def select_greedy_action(q_values):
    return max("BSH", key=q_values.get)


def get_action_values(row):
    return {action: row[column] for action, column in zip("BSH", ACTION_VALUES)}


def replay_and_verify_log(log, agent="ticker", settings=AgentSettings()):
    """Verify each logged action choice and Q-value update, and return the final Q-values."""
    q_tables = defaultdict(lambda: dict.fromkeys("BSH", 0.0))
    for row in log.sort_by("step").to_pylist():
        q_values = q_tables[row[agent], row["state"]]
        action = row["action"]
        if len(set(q_values.values())) == 1:
            assert row["action_choice"] == "random"
        else:
            assert row["action_choice"] == (
                "greedy" if action == select_greedy_action(q_values) else "explore"
            )
        target = row["reward"] + settings.discount * q_values[action]
        q_values[action] += settings.learning_rate * target
        assert row["q_value"] == q_values[action]
    return q_tables


def assert_outcomes_match_probabilities(trials):
    outcomes, probabilities = zip(*trials)
    std_dev = math.sqrt(sum(p * (1 - p) for p in probabilities))
    assert abs(sum(outcomes) - sum(probabilities)) < 4 * std_dev


def test_market_state_and_best_action_boundary_values(spark):
    cases = {
        (25.0, -1.0): "RSI<50 & MACD < 0",
        (25 - 1e-12, -1.0): "RSI<50 & MACD < 0",
        (24.9, 1.0): "RSI<25 & MACD > 0",
        (100.0, 1.0): None,
        (50.0, 1e-12): None,
        (None, 1.0): None,
    }
    state_exprs = [
        market_state(F.lit(rsi).cast("double"), F.lit(hist)) for rsi, hist in cases
    ]
    q_values_df = spark.sql("SELECT -1.0 AS q_buy, 0.0 AS q_sell, 0.0 AS q_hold")
    assert list(q_values_df.select(*state_exprs, best_action()).first()) == [
        *cases.values(),
        "S",
    ]


def test_action_log_matches_training_steps(query, defined):
    columns = ["ticker", *STEP_COLUMNS]
    assert_same_rows(
        query("action_log").select(columns), defined("training_steps").select(columns)
    )


def test_action_frequencies_match_expected_probabilities(query):
    log = query("action_log").sort_by("step").to_pylist()
    random_rows = [row for row in log if row["action_choice"] == "random"]
    for action in "BSH":
        assert_outcomes_match_probabilities(
            (row["action"] == action, 1 / 3) for row in random_rows
        )
    epsilon_greedy_rows = [row for row in log if row["action_choice"] != "random"]
    assert_outcomes_match_probabilities(
        (row["action_choice"] == "explore", row["epsilon"])
        for row in epsilon_greedy_rows
    )

    q_tables = defaultdict(lambda: dict.fromkeys("BSH", 0.0))
    first_alternative_trials = []
    for row in log:
        q_values = q_tables[row["ticker"], row["state"]]
        if row["action_choice"] == "explore":
            first_alternative_trials.append(
                (
                    row["action"]
                    == "BSH".replace(select_greedy_action(q_values), "")[0],
                    1 / 2,
                )
            )
        q_values[row["action"]] = row["q_value"]
    assert_outcomes_match_probabilities(first_alternative_trials)


def test_q_tables_match_final_logged_values(query, defined):
    log = query("action_log")
    final_q_values = replay_and_verify_log(log)
    visits = group_rows_by_key(log, "ticker", "state")
    q_tables = group_rows_by_key(query("q_table"), "ticker", "state")
    tickers = set(defined("current_bars")["ticker"].to_pylist())
    assert set(q_tables) == {(ticker, state) for ticker in tickers for state in STATES}
    for key, (row,) in q_tables.items():
        assert get_action_values(row) == final_q_values[key]
        assert row["visits"] == len(visits.get(key, []))
        assert row["epsilon"] == pytest.approx(0.9 * 0.975 ** row["visits"])


def test_q_values_extracted_from_log_match_q_table(spark, query):
    logged = agents.extract_q_values_from_log(
        spark.createDataFrame(query("action_log"))
    ).toArrow()
    visited = query("q_table").filter(pc.field("visits") > 0)
    assert_same_rows(logged, visited.drop_columns("epsilon"))


def test_agent_depends_on_settings_but_not_row_order_or_other_tickers(spark, query):
    log = query("action_log")
    ticker = Counter(log["ticker"].to_pylist()).most_common(1)[0][0]
    ticker_log = log.filter(pc.field("ticker") == ticker).sort_by("step")
    steps_df = spark.createDataFrame(
        ticker_log.select(["ticker", *STEP_COLUMNS])
    ).repartition(5)
    assert_same_rows(agents.action_log(steps_df).toArrow(), ticker_log)

    reseeded_log = (
        agents.action_log(steps_df, AgentSettings(seed=-7)).toArrow().sort_by("step")
    )
    assert reseeded_log["action"].to_pylist() != ticker_log["action"].to_pylist()
    custom_settings = AgentSettings(learning_rate=0.1, discount=0.2)
    replay_and_verify_log(
        agents.action_log(steps_df, custom_settings).toArrow(), settings=custom_settings
    )


def test_research_job_trains_one_agent_per_file(query, defined):
    # Alias file_name as ticker to reuse the feed's training-step SQL for the research files.
    connection = duckdb.connect()
    prices = connection.from_arrow(defined("parse_research_csv"))
    prices.select("file_name AS ticker, date, close").to_table("current_bars")
    upstream = {*resolve_dependencies("current_bars"), "current_bars"}
    for name in (
        dependency
        for dependency in resolve_dependencies("training_steps")
        if dependency not in upstream
    ):
        connection.execute(f"CREATE TABLE {name} AS {load_definition(name)}")
    steps = connection.sql(load_definition("training_steps")).to_arrow_table()
    log = query("research_training_job")
    columns = ["file_name", *STEP_COLUMNS]
    expected = steps.rename_columns({"ticker": "file_name"})
    assert_same_rows(log.select(columns), expected.select(columns))
    replay_and_verify_log(log, agent="file_name")


def test_seed_stability_reports_agreement_across_seeds(query):
    q_tables = group_rows_by_key(query("q_table"), "ticker", "state")
    seed_results = group_rows_by_key(
        query("agent_seed_stability"), "ticker", "state", order="seed"
    )
    assert set(seed_results) == {
        key for key, (row,) in q_tables.items() if row["visits"]
    }
    for key, rows in seed_results.items():
        assert [row["seed"] for row in rows] == list(range(42, 52))
        assert get_action_values(rows[0]) == get_action_values(q_tables[key][0])
        action_counts = Counter(row["best_action"] for row in rows)
        for row in rows:
            assert row["visits"] == q_tables[key][0]["visits"]
            assert row["best_action"] == select_greedy_action(get_action_values(row))
            assert row["agreement"] == action_counts[row["best_action"]] / 10
    assert any(rows[0]["agreement"] < 0.5 for rows in seed_results.values())


def test_gain_report_matches_replayed_action_log(query):
    expected = []
    for ticker, rows in group_rows_by_key(
        query("action_log"), "ticker", order="step"
    ).items():
        position, trades, gain = False, 0, 0.0
        for row, next_row in zip(rows, [*rows[1:], rows[-1]]):
            new_position = position if row["action"] == "H" else row["action"] == "B"
            trades = trades + (new_position != position)
            position = new_position
            gain += position * (next_row["price"] - row["price"])
        gains = {"agent_gain": gain, "hold_gain": rows[-1]["price"] - rows[0]["price"]}
        expected.append(
            {"ticker": ticker, "steps": len(rows), "trades": trades, **gains}
        )
    assert_same_rows(query("agent_gain_report"), pa.Table.from_pylist(expected))


def test_next_state_q_values_match_sequential_reference(query, defined):
    expected = []
    for ticker, rows in group_rows_by_key(
        defined("market_states"), "ticker", order="step"
    ).items():
        q_table = defaultdict(lambda: dict.fromkeys(ACTION_VALUES, 0.0))
        update_counts = Counter()
        for row, next_row in zip(rows, rows[1:]):
            if row["state"] and next_row["state"]:
                max_next_q = max(q_table[next_row["state"]].values())
                q_values = q_table[row["state"]]
                for column, sign in zip(ACTION_VALUES, (1, -1, 0)):
                    q_values[column] += 0.8 * (
                        sign * next_row["reward"] + 0.5 * max_next_q - q_values[column]
                    )
                update_counts[row["state"]] += 1
        for state, count in update_counts.items():
            expected.append(
                {"ticker": ticker, "state": state, "updates": count, **q_table[state]}
            )
    assert_same_rows(query("q_learning_next_state"), pa.Table.from_pylist(expected))
