"""Learning across tickers and across years: one shared policy, and tuning the agents' settings."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.grids import rows_literal
from ebbline.functions.signals import ACTION_VALUES, best_action, is_price_jump
from ebbline.operators.agents import POSITIONS, train_yearly_policies
from ebbline.operators.states import get_step_pairs, state_values, with_next_step
from ebbline.settings import AgentSettings
from ebbline.workspace import materialize

TUNED_SETTINGS = ("learning_rate", "discount", "epsilon_decay")
CANDIDATE_SETTINGS = tuple(
    AgentSettings(learning_rate=rate, discount=discount, epsilon_decay=decay)
    for rate, discount, decay in product((0.1, 0.4, 0.8), (0.1, 0.5, 0.9), (0.9, 0.975))
)


def _next_return() -> Column:
    """What holding until the next step earns. A price of 0 or less is a total loss, or no entry."""
    price = F.col("price")
    next_price = F.greatest("next_price", F.lit(0.0))
    return F.when(price > 0, next_price / price - 1).otherwise(0.0)


def _relative_reward() -> Column:
    scale = F.greatest(F.abs("price"), F.abs("next_price"))
    return F.coalesce(F.try_divide("next_reward", scale), F.lit(0.0))


def train_shared_q_table(
    states: DataFrame, settings: AgentSettings = AgentSettings()
) -> DataFrame:
    """One Q-table from the moves of all tickers, with a row per state that some ticker left.

    Updating a single table step by step could not be distributed, and would depend on the order of
    the tickers. This computes what such next-state updates converge to: the moves are summed up per
    pair of states, and the Bellman equation is solved on those 64 sums. Buying earns the next
    reward, selling its opposite and holding nothing. Every move counts. Its reward is taken
    relative to the larger of its two prices, so that neither dear stocks nor bad prints dominate.
    """
    per_ticker = (
        get_step_pairs(states)
        .groupBy("ticker", "state", "next_state")
        .agg(
            F.count("*").alias("steps"),
            F.sum(_relative_reward()).alias("reward"),
        )
    )
    pair_no = F.row_number().over(
        Window.partitionBy("ticker", "state").orderBy("next_state")
    )
    leaving = F.sum("steps").over(Window.partitionBy("from_state"))
    pooled = materialize(
        per_ticker.withColumn("counts_ticker", pair_no == 1)
        .groupBy(
            F.col("state").alias("from_state"), F.col("next_state").alias("to_state")
        )
        .agg(
            F.sum("steps").alias("steps"),
            F.count_if("counts_ticker").alias("tickers"),
            (F.sum("reward") / F.sum("steps")).alias("mean_reward"),
        )
        .withColumn("probability", F.col("steps") / leaving)
    )

    def expected(value: Column | str) -> Column:
        return F.sum(F.col("probability") * F.coalesce(value, F.lit(0.0)))

    # Actions don't move the market, so the best one earns the size of the expected reward.
    best_reward = F.abs(expected("mean_reward").over(Window.partitionBy("from_state")))
    market = pooled.withColumns({"ticker": F.lit("market"), "mean_reward": best_reward})
    values = state_values(market, settings).select(
        F.col("state").alias("to_state"), "state_value"
    )
    reward = expected("mean_reward")
    future = settings.discount * expected("state_value")
    return (
        pooled.join(values, "to_state", "left")
        .groupBy(F.col("from_state").alias("state"))
        .agg(
            F.sum("steps").alias("steps"),
            F.sum("tickers").alias("tickers"),
            reward.alias("mean_reward"),
            (future + reward).alias("q_buy"),
            (future - reward).alias("q_sell"),
            future.alias("q_hold"),
        )
        .withColumn("best_action", best_action())
    )


def build_shared_recommendations(
    tickers: DataFrame, latest_states: DataFrame, shared: DataFrame
) -> DataFrame:
    """The shared table's best action in each ticker's latest state, however short its history.

    Each of `tickers` gets a row. One that is still in its warm-up has no state and no action.
    """
    policy = shared.select(
        "state",
        F.col("best_action").alias("action"),
        F.greatest(*ACTION_VALUES).alias("q_value"),
    )
    # The shared table has at most one row for each of the eight states.
    known = tickers.join(latest_states, "ticker", "left")
    advised = known.join(F.broadcast(policy), "state", "left")
    return advised.select("ticker", "date", "step", "state", "action", "q_value")


def compute_walk_forward_scores(
    states: DataFrame, candidates: Sequence[AgentSettings] = CANDIDATE_SETTINGS
) -> DataFrame:
    """Score each candidate in every `test_year`, after training on all the years before it.

    Through the year each ticker's agent keeps to its entry of `yearly_policies`: long after B,
    short after S, out after H. Every step with a state and a next price is a decision, however far
    the price then moves; `jumps` counts those that look like splits or bad prints. `mean_return` is
    what a decision earned, `hold_return` what staying long would have, and `hit_rate` the share of
    positions that won. `states` has to come from `detrend_causally`, or the past would know the
    future.
    """
    steps = with_next_step(
        states.select("ticker", "step", "date", "price", "reward", "state")
    )
    gain = _next_return()
    decided = F.col("next_price").isNotNull() & ~F.isnan("next_price")
    counts = {
        "decisions": F.lit(True),
        "jumps": is_price_jump(F.col("price"), F.col("next_price")),
        "ups": gain > 0,
        "downs": gain < 0,
    }
    tallies = {
        name: F.when(decided, tally)
        for name, tally in (counts | {"gain": gain}).items()
    }
    labels = rows_literal(
        {name: getattr(c, name) for name in TUNED_SETTINGS} for c in candidates
    )
    position = F.lit(list(POSITIONS))[F.col("action")]
    hits = F.when(position > 0, F.col("ups")).when(position < 0, F.col("downs"))
    positions = F.sum(F.abs(position) * F.col("decisions"))
    return (
        train_yearly_policies(steps, candidates, tallies)
        .withColumns({name: F.col(name).cast("bigint") for name in counts})
        .select(
            "*", F.inline(F.arrays_zip(labels, "actions")).alias("candidate", "action")
        )
        .groupBy(
            F.col("year").alias("test_year"),
            *(f"candidate.{n}" for n in TUNED_SETTINGS),
        )
        .agg(
            F.sum("visits").alias("training_steps"),
            F.sum("decisions").alias("decisions"),
            F.sum("jumps").alias("jumps"),
            positions.alias("positions"),
            F.try_divide(F.sum(hits), positions).alias("hit_rate"),
            F.try_divide(F.sum(position * F.col("gain")), F.sum("decisions")).alias(
                "mean_return"
            ),
            F.try_divide(F.sum("gain"), F.sum("decisions")).alias("hold_return"),
        )
        .filter(F.col("decisions") > 0)
    )


def with_selection_flags(scores: DataFrame) -> DataFrame:
    """Mark the winners among `walk_forward_scores`, which has a few rows per year.

    `is_chosen` marks the candidate with the best `past_return`, the one that could have been picked
    when the year began; its scores show what tuning is really worth. `is_recommended` marks the
    candidate with the best `overall_return`, the one to use from now on.
    """
    candidate = Window.partitionBy(*TUNED_SETTINGS).orderBy("test_year")

    def mean_return(last_row: int) -> Column:
        years = candidate.rowsBetween(Window.unboundedPreceding, last_row)
        earned = F.sum(F.col("mean_return") * F.col("decisions")).over(years)
        return earned / F.sum("decisions").over(years)

    def is_best(score: str) -> Column:
        ranking = [F.round(score, 12).desc(), *TUNED_SETTINGS]
        place = F.row_number().over(Window.partitionBy("test_year").orderBy(*ranking))
        return (place == 1) & F.col(score).isNotNull()

    return (
        scores.withColumn("past_return", mean_return(-1))
        .withColumn("overall_return", mean_return(Window.unboundedFollowing))
        .withColumn("is_chosen", is_best("past_return"))
        .withColumn("is_recommended", is_best("overall_return"))
    )
