"""Market states: the agents' observation of each bar, and the transitions between those states."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.signals import STATES, market_state
from ebbline.operators.bars import get_bars_partitioned_by_ticker
from ebbline.operators.indicators import with_momentum
from ebbline.operators.series import BY_TICKER, Series
from ebbline.operators.trend import detrend
from ebbline.operators.universe import with_industry
from ebbline.settings import AgentSettings, ScreenSettings

# The first bars of a series only warm up the indicators and are not emitted as steps.
WARMUP_BARS = 15
AGENT_PRICE_COLUMN = "detrended_price_adj"


def drop_warmup(closes: DataFrame) -> DataFrame:
    """Drop the warm-up rows from indexed closes and renumber the rest from 0 as `step`."""
    return closes.filter(F.col("n") >= WARMUP_BARS).withColumn(
        "step", F.col("n") - WARMUP_BARS
    )


def with_market_state(detrended_df: DataFrame, series: Series = BY_TICKER) -> DataFrame:
    """Add indicators, `state` and `reward` to a detrended series and drop its warm-up rows.

    The reward is the change in the detrended price since the previous step. `price` is the close.
    """
    state_columns = {
        "price": F.col("close"),
        "reward": F.when(F.col("step") > 0, F.col("price_change")),
        "state": market_state(F.col("rsi"), F.col("macd_hist")),
    }
    features_df = with_momentum(detrended_df, series, AGENT_PRICE_COLUMN, denoise=True)
    return drop_warmup(features_df).withColumns(state_columns)


def market_states(detrended_df: DataFrame, series: Series = BY_TICKER) -> DataFrame:
    """Build the agents' feature table: the key and feature columns of `with_market_state`."""
    feature_columns = ("price", "rsi", "macd_hist", "reward", "state")
    steps_df = with_market_state(detrended_df, series)
    return steps_df.select(*series.keys, "step", series.order, *feature_columns)


def compute_feed_states(feed: DataFrame) -> DataFrame:
    """Compute `market_states` for every ticker in the raw feed."""
    return market_states(detrend(get_bars_partitioned_by_ticker(feed, ["close"])))


def get_latest_states(states: DataFrame, as_of: date) -> DataFrame:
    """Return each ticker's latest step on or before `as_of`."""
    return BY_TICKER.latest_rows(states.filter(F.col("date") <= as_of))


def with_next_step(states: DataFrame) -> DataFrame:
    """Add `next_state`, `next_reward` and `next_price` from the ticker's next step."""
    return states.withColumns(
        {
            f"next_{name}": BY_TICKER.following(name)
            for name in ("state", "reward", "price")
        }
    )


def get_step_pairs(states: DataFrame) -> DataFrame:
    """Return pairs of consecutive steps that both have a state. Pairs never span a null state."""
    return with_next_step(states).dropna(subset=["state", "next_state"])


def state_index(state: str) -> Column:
    """Map the state name in column `state` to its zero-based index in `STATES`."""
    return F.array_position(F.lit(list(STATES)), F.col(state)) - 1


def state_name(index_col: str) -> Column:
    """Map the index in `index_col` to its name in `STATES`, aliased as `state`."""
    return F.lit(list(STATES))[F.col(index_col)].alias("state")


def aggregate_transitions(states: DataFrame) -> DataFrame:
    """Compute the count, probability and mean next-step reward of each ticker's transitions."""
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("ticker", "from_state")
    )
    return (
        get_step_pairs(states)
        .withColumnsRenamed({"state": "from_state", "next_state": "to_state"})
        .groupBy("ticker", "from_state", "to_state")
        .agg(
            F.count("*").alias("transitions"), F.avg("next_reward").alias("mean_reward")
        )
        .withColumn("probability", F.col("transitions") / total_outgoing)
        .select(
            "ticker",
            "from_state",
            "to_state",
            "transitions",
            "probability",
            "mean_reward",
        )
    )


def state_values(
    transitions_df: DataFrame, settings: AgentSettings = AgentSettings()
) -> DataFrame:
    """Compute the discounted future reward of holding a ticker in each of its observed states.

    Takes the output of `aggregate_transitions`. Each ticker's values are the exact solution of
    eight linear Bellman equations. All systems in a batch are stacked and solved in one call.
    """
    n_states = len(STATES)

    @F.arrow_udf(
        "array<struct<seen: boolean, next_reward: double, state_value: double>>"
    )
    def solve_bellman(batch: pa.Array) -> pa.Array:
        ticker_idx = np.repeat(np.arange(len(batch)), batch.value_lengths())
        source, target, prob, reward = map(np.asarray, batch.flatten().flatten())
        transition_probs, weighted_rewards = np.zeros(
            (2, len(batch), n_states, n_states)
        )
        (
            transition_probs[ticker_idx, source, target],
            weighted_rewards[ticker_idx, source, target],
        ) = (prob, prob * reward)
        next_reward = weighted_rewards.sum(axis=2, keepdims=True)
        values = np.linalg.solve(
            np.eye(n_states) - settings.discount * transition_probs, next_reward
        )
        is_observed = transition_probs.any(axis=1) | transition_probs.any(axis=2)
        rows = pa.StructArray.from_arrays(
            [is_observed.ravel(), next_reward.ravel(), values.ravel()],
            ["seen", "next_reward", "state_value"],
        )
        return pa.ListArray.from_arrays(np.arange(len(batch) + 1) * n_states, rows)

    transition = F.struct(
        *map(state_index, ("from_state", "to_state")), "probability", "mean_reward"
    )
    return (
        transitions_df.groupBy("ticker")
        .agg(F.collect_list(transition).alias("moves"))
        .select(
            "ticker", F.posexplode_outer(solve_bellman("moves")).alias("index", "row")
        )
        .filter("row.seen")
        .select("ticker", state_name("index"), "row.next_reward", "row.state_value")
    )


def compute_reward_profile(
    states: DataFrame, listings: DataFrame, settings: ScreenSettings
) -> DataFrame:
    """Compute the share of positive current and next-step rewards per industry and state."""
    ticker_counts_df = (
        with_next_step(states)
        .dropna(subset=["state", "reward", "next_reward"])
        .groupBy("ticker", "state")
        .agg(
            F.count("*").alias("steps"),
            F.count_if(F.col("reward") > 0).alias("ups"),
            F.count_if(F.col("next_reward") > 0).alias("next_ups"),
        )
    )
    return (
        with_industry(ticker_counts_df, listings, settings)
        .groupBy("industry", "state")
        .agg(
            F.sum("steps").alias("steps"),
            F.count("*").alias("tickers"),
            (F.sum("ups") / F.sum("steps")).alias("up_share"),
            (F.sum("next_ups") / F.sum("steps")).alias("next_up_share"),
        )
    )
