"""Queries that derive market states and use them to train and evaluate agents."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import backtest, training
from ebbline.operators import agents, policies, states
from ebbline.operators.trend import detrend, detrend_causally
from ebbline.plans.dataset import SCREEN_SETTINGS, Dataset
from ebbline.settings import AgentSettings
from ebbline.workspace import create_scratch_dir, stage

SEED_VARIANTS = tuple(
    AgentSettings(seed=AgentSettings().seed + offset) for offset in range(10)
)


def market_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent features: detrended-price RSI and MACD histogram, state and reward."""
    return Dataset(spark, data_dir).market_states()


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticker's transitions between the eight market states."""
    return states.aggregate_transitions(market_states(spark, data_dir))


def state_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discounted future reward of holding each ticker in each state."""
    return states.state_values(state_transitions(spark, data_dir))


def state_reward_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each state predicts the next bar's reward or only reflects the current one."""
    data = Dataset(spark, data_dir)
    return states.compute_reward_profile(
        data.market_states(), data.listings(), SCREEN_SETTINGS
    )


def training_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's training steps with the exploration rate for each state visit."""
    steps = agents.training_steps(market_states(spark, data_dir))
    return steps.select(
        "ticker", "step", "date", "state", "reward", "price", "visit", "epsilon"
    )


def action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every action taken by each ticker's agent during training."""
    data = Dataset(spark, data_dir)
    return training.write_action_log(
        spark, data.feed_path, create_scratch_dir(spark, "log")
    )


def q_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's Q-values and exploration rates after training."""
    data = Dataset(spark, data_dir)
    return training.write_q_tables(
        spark, data.feed_path, create_scratch_dir(spark, "agents")
    )


def research_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one agent per downloaded CSV file and return the action log."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "research")
    return training.train_on_research_files(spark, data.files_path, output_dir)


def agent_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trained agent's recommendation for its latest bar, with the screen's alert."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "advice")
    training.write_q_tables(spark, data.feed_path, output_dir)
    paths = data.feed_path, data.listings_path, f"{output_dir}/q_tables"
    return training.recommend(spark, *paths, output_dir, SCREEN_SETTINGS)


def agent_gain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's simulated gain with a buy-and-hold baseline."""
    actions = agents.action_log(training_steps(spark, data_dir))
    return agents.build_gain_report(
        actions, size=Dataset(spark, data_dir).feed().count()
    )


def agent_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each agent with ten random seeds to measure how seed-dependent its policy is."""
    return agents.compute_seed_stability(training_steps(spark, data_dir), SEED_VARIANTS)


def q_update_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Q-values by replaying the screen's signals as the agent's actions."""
    history = Dataset(spark, data_dir).past_signals()
    signals = detrend(history.select("ticker", "date", "close", "action_signal"))
    return agents.replay_signals(
        agents.training_steps(states.with_market_state(signals))
    )


def q_learning_next_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's Q-values using the standard next-state update rule."""
    return agents.train_next_state_q_values(market_states(spark, data_dir))


def shared_agent_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single shared Q-table on the steps of all tickers."""
    return policies.train_shared_q_table(market_states(spark, data_dir))


def shared_agent_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared Q-table's recommendation for every ticker.

    Includes tickers with too little history to train their own agent.
    """
    steps = stage(market_states(spark, data_dir).drop("rsi", "macd_hist"))
    latest_states = states.get_latest_states(steps, SCREEN_SETTINGS.as_of)
    tickers = Dataset(spark, data_dir).feed().select("ticker").distinct()
    return policies.build_shared_recommendations(
        tickers, latest_states, policies.train_shared_q_table(steps)
    )


def agent_walk_forward_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate hyperparameters with yearly walk-forward validation and flag the best."""
    steps = states.market_states(
        detrend_causally(Dataset(spark, data_dir).series("close"))
    )
    return policies.with_selection_flags(policies.compute_walk_forward_scores(steps))


def agent_trading_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paper-trade one share per online-learning agent and return the actions and profit."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "trading")
    return backtest.run_paper_trading(
        spark, data.feed_path, data.listings_path, output_dir, SCREEN_SETTINGS
    )
