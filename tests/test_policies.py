"""Tests comparing the shared Q-table and walk-forward tuning with sequential implementations."""

from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from ebbline.functions.signals import ACTION_VALUES
from ebbline.operators import agents, policies, states, trend
from ebbline.settings import AgentSettings
from tests.helpers import AS_OF, make_closes_df, group_rows_by_key
from tests.odd_market import generate_random_walk
from tests.test_agents import select_greedy_action, get_action_values


def test_shared_q_table_satisfies_bellman_equation_over_all_transitions(query, defined):
    transitions = defaultdict(list)
    for rows in group_rows_by_key(
        defined("market_states"), "ticker", order="step"
    ).values():
        for row, next_row in zip(rows, rows[1:]):
            if row["state"] and next_row["state"]:
                scale = max(abs(row["price"]), abs(next_row["price"]))
                reward = next_row["reward"] / scale if scale else 0
                transitions[row["state"]].append(
                    (row["ticker"], reward, next_row["state"])
                )
    q_table = {row["state"]: row for row in query("shared_agent_training").to_pylist()}
    max_q = {
        state: max(get_action_values(row).values()) for state, row in q_table.items()
    }
    assert set(q_table) == set(transitions)
    for state, row in q_table.items():
        assert row["steps"] == len(transitions[state])
        assert row["tickers"] == len({ticker for ticker, _, _ in transitions[state]})
        assert row["best_action"] == select_greedy_action(get_action_values(row))
        for name, sign in zip(ACTION_VALUES, (1, -1, 0)):
            target = fmean(
                sign * reward + 0.5 * max_q.get(next_state, 0)
                for _, reward, next_state in transitions[state]
            )
            assert row[name] == pytest.approx(target, abs=1e-10)


def test_every_ticker_gets_shared_policy_action_for_latest_state(query, defined):
    best_actions = {
        row["state"]: row["best_action"]
        for row in query("shared_agent_training").to_pylist()
    }
    state_history = defined("market_states").filter(pc.field("date") <= AS_OF)
    expected = dict.fromkeys(
        defined("typed_feed")["ticker"].unique().to_pylist(), (None, None)
    )
    for ticker, rows in group_rows_by_key(
        state_history, "ticker", order="date"
    ).items():
        expected[ticker] = rows[-1]["date"], best_actions.get(rows[-1]["state"])
    actual = group_rows_by_key(query("shared_agent_advice"), "ticker")
    assert {
        ticker: (row["date"], row["action"]) for ticker, (row,) in actual.items()
    } == expected


def compute_positions_by_year(rows, settings):
    """Train on one ticker and return the greedy policy and update count at each year's start."""
    q_values = defaultdict(lambda: {0: 0.0, -1: 0.0, 1: 0.0})
    visits = Counter()
    snapshots = {}
    for prev_row, row in zip([{"state": None}, *rows], rows):
        policy = {
            state: max(action_values, key=action_values.get)
            for state, action_values in q_values.items()
        }
        snapshots.setdefault(row["date"].year, (policy, visits.total()))
        if (state := prev_row["state"]) and row["state"]:
            draws = agents._draw_uniform_pair(
                np.array([row["draw_key"]]), np.array([settings.seed])
            )
            explore_draw, action_draw = (draw.item() for draw in draws)
            should_explore = (
                explore_draw
                < settings.initial_epsilon * settings.epsilon_decay ** visits[state]
            )
            side = (
                (1, -1, 0)[int(3 * action_draw)]
                if should_explore
                else policy.get(state, 0)
            )
            target = side * row["reward"] + settings.discount * max(
                q_values[row["state"]].values()
            )
            q_values[state][side] += settings.learning_rate * (
                target - q_values[state][side]
            )
            visits[state] += 1
    return snapshots


def test_every_decision_is_scored_by_agents_trained_on_all_earlier_years(spark):
    crash_closes = [
        *generate_random_walk(2, 700),
        *(close / 10 for close in generate_random_walk(3, 300)),
    ]
    closes = make_closes_df(
        spark,
        A=generate_random_walk(1, 9000),
        B=crash_closes,
        C=[1.0],
        D=generate_random_walk(4, 300),
    )
    states_df = spark.createDataFrame(
        states.market_states(trend.detrend_causally(closes)).toArrow()
    )
    settings = AgentSettings(learning_rate=0.3, epsilon_decay=0.9)
    scores = policies.compute_walk_forward_scores(
        states_df, [AgentSettings(), settings]
    )
    score = scores.filter("test_year = 2024 AND learning_rate = 0.3").first()

    steps = states_df.withColumn("draw_key", F.xxhash64("ticker", "step")).toArrow()
    decisions, training_steps = [], 0
    for rows in group_rows_by_key(steps, "ticker", order="step").values():
        positions, visits = compute_positions_by_year(rows, settings)[2024]
        training_steps += visits
        for row, next_row in zip(rows, rows[1:]):
            if row["date"].year == 2024 and row["state"]:
                side = positions.get(row["state"], 0)
                decisions.append((side, side * (next_row["price"] / row["price"] - 1)))
    assert (score.decisions, score.training_steps) == (len(decisions), training_steps)
    assert training_steps > 5000 and score.jumps >= 1
    assert score.mean_return == pytest.approx(fmean(gain for _, gain in decisions))
    assert score.hit_rate == pytest.approx(
        fmean(gain > 0 for side, gain in decisions if side)
    )


def test_hyperparameters_are_selected_using_only_earlier_years(query):
    rows_by_year = group_rows_by_key(
        query("agent_walk_forward_tuning"), "test_year", order="test_year"
    )
    cumulative_returns = defaultdict(float)

    def get_params(row):
        return tuple(row[name] for name in policies.TUNED_SETTINGS)

    for rows in rows_by_year.values():
        assert len(rows) == len(policies.CANDIDATE_SETTINGS)
        chosen_returns = [
            cumulative_returns[get_params(row)] for row in rows if row["is_chosen"]
        ]
        assert chosen_returns == (
            [pytest.approx(max(cumulative_returns.values()))]
            if cumulative_returns
            else []
        )
        for row in rows:
            cumulative_returns[get_params(row)] += row["mean_return"] * row["decisions"]
    (best_params,) = {
        get_params(row)
        for rows in rows_by_year.values()
        for row in rows
        if row["is_recommended"]
    }
    assert cumulative_returns[best_params] == pytest.approx(
        max(cumulative_returns.values())
    )
