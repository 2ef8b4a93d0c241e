"""Jobs that backtest historical alerts and simulate paper trading by Q-learning agents."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import portfolio
from ebbline.operators.bars import get_bars_partitioned_by_ticker
from ebbline.operators.histories import causal_history
from ebbline.operators.indicators import with_momentum
from ebbline.operators.screen import SCREEN_VALUE_COLUMNS
from ebbline.operators.trader import simulate_paper_trades
from ebbline.operators.universe import filter_eligible
from ebbline.settings import AgentSettings, ScreenSettings
from ebbline.sources.inputs import read_feed, read_listings
from ebbline.sources.tables import write_table
from ebbline.workspace import stage


def run_backtest(
    spark: SparkSession,
    feed_path: str,
    listings_path: str,
    output_dir: str,
    settings: ScreenSettings,
    stake: float = portfolio.STAKE,
) -> DataFrame:
    """Backtest all historical alerts, and write the trade `ledger` and daily `portfolio` tables."""
    bars = get_bars_partitioned_by_ticker(
        read_feed(spark, feed_path), SCREEN_VALUE_COLUMNS
    )
    eligible_bars = filter_eligible(bars, read_listings(spark, listings_path), settings)
    holdings = stage(
        portfolio.simulate_holdings(causal_history(eligible_bars, settings), stake)
    )
    write_table(portfolio.build_trade_ledger(holdings), f"{output_dir}/ledger")
    return write_table(
        portfolio.compute_daily_portfolio_values(holdings), f"{output_dir}/portfolio"
    )


def run_paper_trading(
    spark: SparkSession,
    feed_path: str,
    listings_path: str,
    output_dir: str,
    settings: ScreenSettings,
    learning_rate: float = AgentSettings.learning_rate,
    discount: float = AgentSettings.discount,
) -> DataFrame:
    """Paper trade each eligible ticker's full history with a learning agent; write `decisions`."""
    agent_settings = AgentSettings(learning_rate=learning_rate, discount=discount)
    bars = get_bars_partitioned_by_ticker(read_feed(spark, feed_path), ["close"])
    eligible_bars = filter_eligible(bars, read_listings(spark, listings_path), settings)
    return write_table(
        simulate_paper_trades(with_momentum(eligible_bars), agent_settings),
        f"{output_dir}/decisions",
    )
