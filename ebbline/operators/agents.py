"""Tabular reinforcement learning agents, one per series.

The standard agent is epsilon-greedy with a decaying epsilon, and updates the chosen Q-value to
`Q + learning_rate * (reward + discount * Q)`. This is an experiment, not a trading policy: the rule
has no next-state term and its reward ignores the action, so Q-values are unbounded and training is
limited to a horizon. `train_next_state_q_values` implements the conventional update rule.

A step reads and writes only the Q-values of its own state, and actions don't affect later states.
Each (agent, state) pair therefore trains independently, on at most `horizon` steps.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.grids import rows_literal
from ebbline.functions.signals import (
    ACTION_VALUES,
    ACTIONS,
    BUY,
    SELL,
    STATES,
    best_action,
)
from ebbline.operators.series import BY_TICKER, Series
from ebbline.operators.states import get_step_pairs, state_index, state_name
from ebbline.settings import AgentSettings
from ebbline.sources.tables import repartition_by_row_count

# How an action was selected: at random (all Q-values tied), as a non-greedy action, or greedily.
ACTION_CHOICES = ("random", "explore", "greedy")
# Position in shares after each of `ACTIONS`, for update rules whose reward depends on the action.
POSITIONS = (1, -1, 0)
# The hyperparameters that identify each variant in the output of a training run.
VARIANT_COLUMNS = ("seed", "learning_rate", "discount", "epsilon_decay")


def decayed_epsilon(visits: Column, settings: AgentSettings) -> Column:
    """Return a state's exploration rate after `visits` visits."""
    return settings.initial_epsilon * F.pow(F.lit(settings.epsilon_decay), visits)


def filter_to_horizon(steps: DataFrame, settings: AgentSettings) -> DataFrame:
    """Keep the steps within the training horizon. Step 0 is excluded because it has no reward."""
    return steps.filter(F.col("step").between(1, settings.horizon))


def training_steps(
    states: DataFrame,
    settings: AgentSettings = AgentSettings(),
    series: Series = BY_TICKER,
) -> DataFrame:
    """Return the steps within the horizon that have a state, adding `visit` and `epsilon`."""
    return (
        filter_to_horizon(states, settings)
        .filter(F.col("state").isNotNull())
        .withColumn("visit", series.split_by("state").ordinal() + 1)
        .withColumn("epsilon", decayed_epsilon(F.col("visit") - 1, settings))
    )


def action_log(
    steps: DataFrame,
    settings: AgentSettings = AgentSettings(),
    series: Series = BY_TICKER,
) -> DataFrame:
    """Train on `steps` and return each with its `action`, `action_choice` and updated `q_value`."""

    @F.arrow_udf("action array<int>, choice array<int>, q_value array<double>")
    def train_and_log(rewards: pa.Array, draw_keys: pa.Array) -> pa.Array:
        offsets = _list_offsets(rewards)
        log_columns = [
            np.empty(offsets[-1], dtype) for dtype in (np.int32, np.int32, np.float64)
        ]
        q_values = np.zeros((len(rewards), 1, len(ACTIONS)))
        for rows, *outputs in _train_q_values_in_place(
            q_values, rewards, draw_keys, [settings]
        ):
            for column, output in zip(log_columns, outputs):
                column[rows] = output[:, 0]
        list_arrays = [
            pa.ListArray.from_arrays(offsets, column) for column in log_columns
        ]
        return pa.StructArray.from_arrays(list_arrays, ["action", "choice", "q_value"])

    log_entries = F.arrays_zip("visits", "log.action", "log.choice", "log.q_value")
    return (
        _group_visits_by_state(steps, series, series.order, "price", "epsilon")
        .withColumn("log", train_and_log("visits.reward", "visits.draw_key"))
        .select(
            *series.keys,
            "state",
            F.inline(log_entries).alias("visit", "action", "choice", "q"),
        )
        .select(
            *series.keys,
            "visit.step",
            f"visit.{series.order}",
            "state",
            "visit.reward",
            "visit.price",
            "visit.epsilon",
            F.lit(list(ACTIONS))[F.col("action")].alias("action"),
            F.lit(list(ACTION_CHOICES))[F.col("choice")].alias("action_choice"),
            F.col("q").alias("q_value"),
        )
    )


def train_q_values(
    steps: DataFrame, variants: Sequence[AgentSettings], series: Series = BY_TICKER
) -> DataFrame:
    """Train each variant on `steps` and return the final Q-values of every visited state.

    All variants are trained together in a single pass over the steps.
    """

    @F.arrow_udf("array<struct<q_buy: double, q_sell: double, q_hold: double>>")
    def compute_final_q_values(rewards: pa.Array, draw_keys: pa.Array) -> pa.Array:
        q_values = np.zeros((len(rewards), len(variants), len(ACTIONS)))
        for _ in _train_q_values_in_place(q_values, rewards, draw_keys, variants):
            pass
        rows = pa.StructArray.from_arrays(
            list(q_values.reshape(-1, len(ACTIONS)).T), ACTION_VALUES
        )
        return pa.ListArray.from_arrays(
            np.arange(len(rewards) + 1) * len(variants), rows
        )

    variant_params = rows_literal(
        {name: getattr(variant, name) for name in VARIANT_COLUMNS}
        for variant in variants
    )
    return (
        _group_visits_by_state(steps, series)
        .select(
            *series.keys,
            "state",
            F.size("visits").cast("bigint").alias("visits"),
            compute_final_q_values("visits.reward", "visits.draw_key").alias("finals"),
        )
        .select(
            "*",
            F.inline(F.arrays_zip(variant_params, "finals")).alias("variant", "final"),
        )
        .select("variant.*", *series.keys, "state", "visits", "final.*")
    )


def _group_visits_by_state(
    steps: DataFrame, series: Series, *extra_cols: str
) -> DataFrame:
    """Return one row per agent and state, with its `visits` sorted by step.

    Each visit's `draw_key` makes its random draws independent of partitioning and of other agents.
    """
    draw_key = F.xxhash64(*series.keys, "step").alias("draw_key")
    visits = F.sort_array(
        F.collect_list(F.struct("step", "reward", draw_key, *extra_cols))
    )
    return steps.groupBy(*series.keys, "state").agg(visits.alias("visits"))


def _list_offsets(list_array: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in `list_array.flatten()`, plus the final end offset."""
    offsets = list_array.offsets.to_numpy()
    return offsets - offsets[0]


def _draw_uniform_pair(
    draw_keys: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two independent [0, 1) draws per key and seed, from the halves of a SplitMix64 output."""
    bits = (
        draw_keys.astype(np.uint64)[:, None]
        + seeds.astype(np.uint64) * 0x9E3779B97F4A7C15
    )
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    bits ^= bits >> 31
    return (bits >> 32) / 2**32, (bits & 0xFFFFFFFF) / 2**32


def _settings_to_arrays(variants: Sequence[AgentSettings]) -> list[np.ndarray]:
    names = "seed", "learning_rate", "discount", "initial_epsilon", "epsilon_decay"
    return [
        np.array([getattr(variant, name) for variant in variants]) for name in names
    ]


def _train_q_values_in_place(
    q_values: np.ndarray,
    rewards: pa.ListArray,
    draw_keys: pa.ListArray,
    variants: Sequence[AgentSettings],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Update `q_values` (group, variant, action) in place, vectorized over all groups' k-th visits.

    Yields the flat indices of those visits and, for each variant, the action, its index into
    `ACTION_CHOICES` and the updated Q-value.
    """
    seeds, learning_rate, discount, epsilon, decay = _settings_to_arrays(variants)
    offsets = _list_offsets(rewards)
    variant_indices = np.arange(len(variants))
    lengths = np.diff(offsets)
    flat_rewards = rewards.flatten().to_numpy()
    flat_keys = draw_keys.flatten().to_numpy()
    for visit in range(lengths.max(initial=0)):
        groups = np.flatnonzero(lengths > visit)
        rows = offsets[groups] + visit
        explore_draw, action_draw = _draw_uniform_pair(flat_keys[rows], seeds)
        current_q = q_values[groups]
        greedy_action = current_q.argmax(axis=2)
        all_equal = (current_q == current_q[:, :, :1]).all(axis=2)
        choice = np.select(
            [all_equal, explore_draw < epsilon * decay**visit], [0, 1], 2
        )
        random_action = (action_draw * len(ACTIONS)).astype(int)
        explore_action = (
            greedy_action + 1 + (action_draw * (len(ACTIONS) - 1)).astype(int)
        ) % len(ACTIONS)
        action = np.choose(choice, [random_action, explore_action, greedy_action])
        q_index = (groups[:, None], variant_indices, action)
        q_values[q_index] += learning_rate * (
            flat_rewards[rows, None] + discount * q_values[q_index]
        )
        yield rows, action, choice, q_values[q_index]


def init_q_tables(
    agents: DataFrame,
    settings: AgentSettings = AgentSettings(),
    series: Series = BY_TICKER,
) -> DataFrame:
    """Return a zero-initialized Q-table, with one row per state, for each distinct agent."""
    return (
        agents.select(*series.keys)
        .distinct()
        .select(
            *series.keys,
            F.explode(F.lit(list(STATES))).alias("state"),
            F.lit(0).cast("bigint").alias("visits"),
            F.lit(float(settings.initial_epsilon)).alias("epsilon"),
            *(F.lit(0.0).alias(name) for name in ACTION_VALUES),
        )
    )


def extract_q_values_from_log(
    action_log: DataFrame, series: Series = BY_TICKER
) -> DataFrame:
    """Return each visited state's final Q-values from `action_log` output, without retraining."""

    def last_q_value(action: str) -> Column:
        return F.max_by("q_value", F.when(F.col("action") == action, F.col("step")))

    return action_log.groupBy(*series.keys, "state").agg(
        F.count("*").alias("visits"),
        *(
            F.coalesce(last_q_value(a), F.lit(0.0)).alias(q)
            for a, q in zip(ACTIONS, ACTION_VALUES)
        ),
    )


def q_tables(
    q_values: DataFrame,
    agents: DataFrame,
    settings: AgentSettings = AgentSettings(),
    series: Series = BY_TICKER,
) -> DataFrame:
    """Expand `q_values` to all states of all `agents`, zero-filling gaps and adding `epsilon`."""
    join_keys = [*series.keys, "state"]
    return (
        init_q_tables(agents, settings, series)
        .select(*join_keys)
        .join(q_values, join_keys, "left")
        .withColumns(
            {name: F.coalesce(name, F.lit(0)) for name in ("visits", *ACTION_VALUES)}
        )
        .withColumn("epsilon", decayed_epsilon(F.col("visits"), settings))
        .select(*join_keys, "visits", "epsilon", *ACTION_VALUES)
    )


def compute_seed_stability(
    steps: DataFrame, variants: Sequence[AgentSettings]
) -> DataFrame:
    """Return the final Q-values per seed and the fraction of seeds that agree on the best action."""
    best_action_window = Window.partitionBy("ticker", "state", "best_action")
    return (
        train_q_values(steps, variants)
        .select("seed", "ticker", "state", "visits", *ACTION_VALUES)
        .withColumn("best_action", best_action())
        .withColumn("agreement", F.count("*").over(best_action_window) / len(variants))
    )


def replay_signals(
    steps: DataFrame, settings: AgentSettings = AgentSettings()
) -> DataFrame:
    """Apply the Q-value update deterministically, using each step's `action_signal` as the action."""
    buy, sell, hold = ACTIONS
    signal = F.col("action_signal")
    action = F.when(signal == BUY, buy).when(signal == SELL, sell).otherwise(hold)
    rewards = F.sort_array(F.collect_list(F.struct("step", "reward")))["reward"]
    q_value = F.aggregate(
        rewards,
        F.lit(0.0),
        lambda q, reward: q + settings.learning_rate * (reward + settings.discount * q),
    )
    return steps.groupBy("ticker", "state", action.alias("action")).agg(
        F.count("*").alias("updates"),
        F.max("step").alias("last_step"),
        q_value.alias("q_value"),
    )


def train_next_state_q_values(
    states: DataFrame, settings: AgentSettings = AgentSettings()
) -> DataFrame:
    """Train each ticker in one pass with the conventional Q-learning update, which stays bounded.

    Every transition updates all three actions: buy earns the next reward, sell its negation and
    hold zero. Q-values depend on those of other states, so each series is trained sequentially.
    """
    initial_row = {
        "updates": F.lit(0).cast("bigint"),
        **dict.fromkeys(ACTION_VALUES, 0.0),
    }

    def update_q_table(q_table: Column, transition: Column) -> Column:
        next_row = q_table[transition["target"]]
        next_reward = transition["next_reward"]
        future_value = settings.discount * F.greatest(
            *(next_row[name] for name in ACTION_VALUES)
        )

        def update_row(row: Column, index: Column) -> Column:
            q_values = (
                (
                    row[name]
                    + settings.learning_rate * (reward + future_value - row[name])
                ).alias(name)
                for name, reward in zip(ACTION_VALUES, (next_reward, -next_reward, 0.0))
            )
            updated_row = F.struct((row["updates"] + 1).alias("updates"), *q_values)
            return F.when(index == transition["source"], updated_row).otherwise(row)

        return F.transform(q_table, update_row)

    transitions = get_step_pairs(states).withColumns(
        {"source": state_index("state"), "target": state_index("next_state")}
    )
    sorted_transitions = F.sort_array(
        F.collect_list(F.struct("step", "source", "target", "next_reward"))
    )
    return (
        transitions.groupBy("ticker")
        .agg(
            F.aggregate(
                sorted_transitions,
                rows_literal([initial_row] * len(STATES)),
                update_q_table,
            ).alias("table")
        )
        .select("ticker", F.posexplode_outer("table").alias("index", "row"))
        .filter(F.col("row.updates") > 0)
        .select("ticker", state_name("index"), "row.*")
    )


def train_yearly_policies(
    states: DataFrame, variants: Sequence[AgentSettings], metrics: Mapping[str, Column]
) -> DataFrame:
    """Return each ticker's greedy policy per `state` as of the start of each calendar year.

    One epsilon-greedy agent per variant is trained in a single pass over the series, using the
    bounded Q-learning update. Before each `year`'s first step, the greedy `actions` (one index into
    `ACTIONS` per variant) and the state's cumulative `visits` are snapshotted. An agent holds
    unless another action has a strictly higher Q-value.

    Each of `metrics` is a numeric per-step expression. It becomes a double column holding its sum
    per ticker, year and state, so a policy can be evaluated without a join.
    """
    metric_names = [*metrics]
    metric_fields = "".join(f", `{name}`: double" for name in metric_names)

    @F.arrow_udf(
        f"array<array<struct<visits: bigint, actions: array<int>{metric_fields}>>>"
    )
    def train(ticker_steps: pa.Array) -> pa.Array:
        visits, actions, year_offsets = _train_by_year(ticker_steps, variants)
        action_offsets = np.arange(visits.size + 1) * len(variants)
        action_lists = pa.ListArray.from_arrays(action_offsets, actions.ravel())
        columns = [
            visits.ravel(),
            action_lists,
            *_sum_by_year_and_state(ticker_steps.flatten(), metric_names),
        ]
        state_rows = pa.StructArray.from_arrays(
            columns, ["visits", "actions", *metric_names]
        )
        yearly_policies = pa.ListArray.from_arrays(
            np.arange(len(visits) + 1) * len(STATES), state_rows
        )
        return pa.ListArray.from_arrays(year_offsets, yearly_policies)

    target = F.coalesce(state_index("state"), F.lit(-1))
    year = F.year("date")
    step_cols = {
        "step": F.col("step"),
        "source": F.coalesce(BY_TICKER.previous(target), F.lit(-1)),
        "target": target,
        "reward": F.coalesce("reward", F.lit(0.0)),
        "draw_key": F.xxhash64("ticker", "step"),
        "opens_year": ~year.eqNullSafe(BY_TICKER.previous(year)),
    }
    step_cols |= {
        name: F.coalesce(metric.cast("double"), F.lit(0.0))
        for name, metric in metrics.items()
    }
    return (
        states.withColumns(step_cols)
        .groupBy("ticker")
        .agg(
            F.sort_array(F.collect_list(F.struct(*step_cols))).alias("steps"),
            F.sort_array(F.collect_set(year)).alias("years"),
        )
        .withColumn("policies", train("steps"))
        .select(
            "ticker",
            F.inline_outer(F.arrays_zip("years", "policies")).alias("year", "policy"),
        )
        .select("ticker", "year", F.posexplode("policy").alias("index", "cell"))
        .select("ticker", "year", state_name("index"), "cell.*")
    )


def _sum_by_year_and_state(
    steps: pa.StructArray, metric_names: Sequence[str]
) -> list[np.ndarray]:
    """Sum each metric by (year, state), in the same order as the output of `_train_by_year`."""
    is_year_start, state, *metrics = (
        np.asarray(steps.field(n)) for n in ("opens_year", "target", *metric_names)
    )
    has_state = state >= 0
    n_bins = is_year_start.sum() * len(STATES)
    bins = ((np.cumsum(is_year_start) - 1) * len(STATES) + state)[has_state]
    return [
        np.bincount(bins, metric[has_state], n_bins).astype(float) for metric in metrics
    ]


def _train_by_year(
    ticker_steps: pa.ListArray, variants: Sequence[AgentSettings]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train vectorized over all tickers' k-th steps, snapshotting policies at each year's start.

    Returns visits by (year, state), actions by (year, state, variant) and the offsets of each
    ticker's years.
    """
    seeds, learning_rate, discount, epsilon, decay = _settings_to_arrays(variants)
    _, source, target, reward, draw_key, is_year_start, *_ = map(
        np.asarray, ticker_steps.flatten().flatten()
    )
    offsets = _list_offsets(ticker_steps)
    years_before = np.append(0, np.cumsum(is_year_start))
    lengths = np.diff(offsets)
    variant_indices = np.arange(len(variants))
    q_values = np.zeros((len(ticker_steps), len(STATES), len(variants), len(ACTIONS)))
    visits = np.zeros(q_values.shape[:2], np.int64)
    visit_snapshots = np.empty((years_before[-1], len(STATES)), np.int64)
    action_snapshots = np.empty((*visit_snapshots.shape, len(variants)), np.int32)

    def last_argmax(q_rows: np.ndarray) -> np.ndarray:
        return len(ACTIONS) - 1 - q_rows[..., ::-1].argmax(axis=-1)

    for step in range(lengths.max(initial=0)):
        agents = np.flatnonzero(lengths > step)
        rows = offsets[agents] + step
        new_year_agents = agents[is_year_start[rows]]
        years = years_before[rows[is_year_start[rows]]]
        visit_snapshots[years], action_snapshots[years] = visits[
            new_year_agents
        ], last_argmax(q_values[new_year_agents])

        has_transition = (source[rows] >= 0) & (target[rows] >= 0)
        agents = agents[has_transition]
        rows = rows[has_transition]
        explore_draw, action_draw = _draw_uniform_pair(draw_key[rows], seeds)
        should_explore = (
            explore_draw < epsilon * decay ** visits[agents, source[rows], None]
        )
        greedy_action = last_argmax(q_values[agents, source[rows]])
        action = np.where(
            should_explore, (action_draw * len(ACTIONS)).astype(int), greedy_action
        )
        action_reward = np.take(POSITIONS, action) * reward[rows, None]
        future_value = discount * q_values[agents, target[rows]].max(axis=-1)
        q_index = agents[:, None], source[rows, None], variant_indices, action
        q_values[q_index] += learning_rate * (
            action_reward + future_value - q_values[q_index]
        )
        visits[agents, source[rows]] += 1
    return visit_snapshots, action_snapshots, years_before[offsets]


def build_recommendations(
    latest_states: DataFrame, q_tables: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return each ticker's best action in its latest state, plus its screen signal if it has an alert.

    No action is recommended for a state that the agent never visited.
    """
    visited_states = q_tables.filter(F.col("visits") > 0)
    signals = alerts.select("ticker", F.col("action_signal").alias("screen_signal"))
    return (
        latest_states.join(signals, "ticker", "left")
        .join(visited_states, ["ticker", "state"], "left")
        .select(
            "ticker",
            "date",
            "state",
            F.coalesce("visits", F.lit(0)).alias("visits"),
            best_action().alias("action"),
            F.greatest(*ACTION_VALUES).alias("q_value"),
            "screen_signal",
        )
    )


def build_gain_report(
    action_log: DataFrame, series: Series = BY_TICKER, size: int = 0
) -> DataFrame:
    """Compare each agent's gain on one share with buy-and-hold, ignoring transaction costs.

    `size` is an upper bound on the log's row count, used to size the partitions for the window sort.
    """
    buy, _, hold = ACTIONS
    action = F.col("action")
    is_long = F.last(F.when(action != hold, action == buy), ignorenulls=True)
    position, previous_position = (
        F.coalesce(is_long.over(window), F.lit(False))
        for window in (series.running, series.earlier)
    )
    return (
        repartition_by_row_count(action_log, series.keys, size)
        .withColumns(
            {
                "position": position,
                "before": previous_position,
                "move": series.change("price"),
            }
        )
        .groupBy(*series.keys)
        .agg(
            F.count("*").alias("steps"),
            F.count_if(F.col("position") != F.col("before")).alias("trades"),
            F.sum(F.when(F.col("before"), F.col("move")).otherwise(0.0)).alias(
                "agent_gain"
            ),
            (F.max_by("price", "step") - F.min_by("price", "step")).alias("hold_gain"),
        )
    )
