"""Paper trading simulation: one agent per ticker, which learns online and trades a single share.

A trader state combines the market state with the directions of RSI and of the MACD histogram. The
agent applies the bounded next-state (Q-learning) update for each price change before it acts, so
there is no look-ahead bias. Each series must be processed sequentially, but its length is bounded
by the calendar, and each step is vectorized across all series in a batch.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numeric import TOLERANCE, is_below
from ebbline.functions.signals import ACTIONS, STATES, market_state
from ebbline.operators.agents import POSITIONS
from ebbline.operators.series import BY_TICKER
from ebbline.operators.states import state_index
from ebbline.settings import AgentSettings

TRADER_STATE_COLUMNS = ("state", "rsi_direction", "macd_direction")
# Number of preceding bars whose mean an indicator value is compared with.
DIRECTION_BARS = 3

_BUY, _SELL, _HOLD = range(len(ACTIONS))
_N_TRADER_STATES = 4 * len(STATES)


def indicator_direction(indicator_col: str) -> Column:
    """Return 'down' if below the mean of the preceding values, else 'up'; null if any is missing."""
    lagged_sum = sum(
        BY_TICKER.previous(indicator_col, lag) for lag in range(1, DIRECTION_BARS + 1)
    )
    is_down = is_below(F.col(indicator_col), lagged_sum / DIRECTION_BARS)
    return F.when(is_down, "down").when(~is_down, "up")


def build_trader_states(history: DataFrame) -> DataFrame:
    """Return the bars with a positive close and no nulls in the derived `TRADER_STATE_COLUMNS`.

    Requires `rsi` and `macd_hist`. `move` is the change in the close if the previous bar is also
    valid, and null otherwise.
    """
    state = market_state(F.col("rsi"), F.col("macd_hist"))
    state_columns = dict(
        zip(
            TRADER_STATE_COLUMNS,
            (state, indicator_direction("rsi"), indicator_direction("macd_hist")),
        )
    )
    is_valid = (F.col("close") > 0) & F.concat(*TRADER_STATE_COLUMNS).isNotNull()
    price_change = F.when(BY_TICKER.previous("usable"), BY_TICKER.change("close"))
    return (
        history.withColumns(state_columns)
        .withColumn("usable", is_valid)
        .withColumn("move", price_change)
        .filter("usable")
        .select("ticker", "date", "close", *TRADER_STATE_COLUMNS, "move")
    )


def simulate_paper_trades(
    history: DataFrame, settings: AgentSettings = AgentSettings()
) -> DataFrame:
    """Return each bar of `build_trader_states` with its `action` and resulting `position` and `profit`.

    An agent with no position buys one share at the close if buying has a higher Q-value than
    holding, and an agent with a share sells it if selling does. Profit is marked to market at the
    close, with no transaction costs. Only the learning rate and discount in `settings` apply.
    """

    @F.arrow_udf("array<struct<action: int, position: int, profit: double>>")
    def simulate_batch(
        state_codes: pa.Array, closes: pa.Array, price_changes: pa.Array
    ) -> pa.Array:
        offsets = state_codes.offsets.to_numpy() - state_codes.offsets[0].as_py()
        flat_arrays = (
            arr.flatten().to_numpy(zero_copy_only=False)
            for arr in (state_codes, closes, price_changes)
        )
        decisions = _simulate_decisions(offsets, *flat_arrays, settings)
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(decisions).to_struct_array()
        )

    rsi_up, macd_up = (
        (F.col(name) == "up").cast("int") for name in TRADER_STATE_COLUMNS[1:]
    )
    state_code = (4 * state_index("state") + 2 * rsi_up + macd_up).alias("code")
    sorted_bars = F.sort_array(
        F.collect_list(
            F.struct("date", "close", *TRADER_STATE_COLUMNS, "move", state_code)
        )
    )
    return (
        build_trader_states(history)
        .groupBy("ticker")
        .agg(sorted_bars.alias("bars"))
        .withColumn("log", simulate_batch("bars.code", "bars.close", "bars.move"))
        .select(
            "ticker", F.inline(F.arrays_zip("bars", "log")).alias("bar", "decision")
        )
        .select(
            "ticker",
            *(f"bar.{name}" for name in ("date", "close", *TRADER_STATE_COLUMNS)),
            F.lit(list(ACTIONS))[F.col("decision.action")].alias("action"),
            "decision.position",
            "decision.profit",
        )
    )


def _simulate_decisions(
    offsets: np.ndarray,
    state_codes: np.ndarray,
    closes: np.ndarray,
    price_changes: np.ndarray,
    settings: AgentSettings,
) -> dict[str, np.ndarray]:
    """Simulate all tickers in lockstep, one bar at a time. A NaN price change skips the Q update."""
    lengths = np.diff(offsets)
    q_values = np.zeros((len(lengths), _N_TRADER_STATES, len(ACTIONS)))
    shares = np.zeros(len(lengths), np.int32)
    cash = np.zeros(len(lengths))
    actions, positions = np.empty((2, len(state_codes)), np.int32)
    profits = np.empty(len(state_codes))
    for step in range(lengths.max(initial=0)):
        agents = np.flatnonzero(lengths > step)
        rows = offsets[agents] + step

        should_update = ~np.isnan(price_changes[rows])
        update_agents = agents[should_update]
        update_rows = rows[should_update]
        future_value = settings.discount * q_values[
            update_agents, state_codes[update_rows]
        ].max(axis=1, keepdims=True)
        prev_state_idx = update_agents, state_codes[update_rows - 1]
        rewards = price_changes[update_rows, None] * POSITIONS
        q_values[prev_state_idx] += settings.learning_rate * (
            rewards + future_value - q_values[prev_state_idx]
        )

        current_q = q_values[agents, state_codes[rows]]
        trade_action = np.where(shares[agents], _SELL, _BUY)
        should_trade = (
            current_q[np.arange(len(rows)), trade_action]
            > current_q[:, _HOLD] + TOLERANCE
        )
        actions[rows] = np.where(should_trade, trade_action, _HOLD)
        share_delta = np.take(POSITIONS, actions[rows])
        shares[agents] += share_delta
        cash[agents] -= share_delta * closes[rows]
        positions[rows] = shares[agents]
        profits[rows] = cash[agents] + shares[agents] * closes[rows]
    return {"action": actions, "position": positions, "profit": profits}
