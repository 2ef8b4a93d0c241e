"""Jobs that train and save agents and models, and run inference with the saved artifacts."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators import agents, models, research, screen, states
from ebbline.operators.bars import get_bars_partitioned_by_ticker, get_valid_records
from ebbline.operators.indicators import with_momentum
from ebbline.operators.research import BY_FILE
from ebbline.operators.trend import detrend
from ebbline.operators.universe import filter_eligible
from ebbline.settings import AgentSettings, ScreenSettings
from ebbline.sources.inputs import read_feed, read_listings, read_research_files
from ebbline.sources.schemas import Q_TABLES
from ebbline.sources.tables import read_table, write_table
from ebbline.workspace import stage


def train_on_research_files(
    spark: SparkSession,
    files_path: str,
    output_dir: str,
    settings: AgentSettings = AgentSettings(),
) -> DataFrame:
    """Train one agent per CSV file and write `action_log`, `q_tables` and `research_rejects`."""
    files = read_research_files(spark, files_path)
    parsed_lines = stage(research.parse_research_lines(files))
    write_table(
        research.research_rejects(parsed_lines), f"{output_dir}/research_rejects"
    )
    prices = detrend(
        research.get_research_prices(parsed_lines.repartition("file_name")), BY_FILE
    )
    steps = agents.training_steps(
        states.market_states(prices, BY_FILE), settings, BY_FILE
    )
    action_log = write_table(
        agents.action_log(steps, settings, BY_FILE), f"{output_dir}/action_log"
    )
    q_tables = agents.q_tables(
        agents.extract_q_values_from_log(action_log, BY_FILE), files, settings, BY_FILE
    )
    write_table(q_tables, f"{output_dir}/q_tables")
    return action_log


def write_action_log(
    spark: SparkSession,
    feed_path: str,
    output_dir: str,
    settings: AgentSettings = AgentSettings(),
) -> DataFrame:
    """Train one agent per ticker in the feed and write every action to `action_log`."""
    steps = agents.training_steps(
        states.compute_feed_states(read_feed(spark, feed_path)), settings
    )
    return write_table(agents.action_log(steps, settings), f"{output_dir}/action_log")


def write_q_tables(
    spark: SparkSession,
    feed_path: str,
    output_dir: str,
    settings: AgentSettings = AgentSettings(),
) -> DataFrame:
    """Train one agent per ticker in the feed and write the final `q_tables`."""
    feed = read_feed(spark, feed_path)
    steps = agents.training_steps(states.compute_feed_states(feed), settings)
    q_values = agents.train_q_values(steps, [settings])
    q_tables = agents.q_tables(q_values, get_valid_records(feed), settings)
    return write_table(q_tables, f"{output_dir}/q_tables")


def recommend(
    spark: SparkSession,
    feed_path: str,
    listings_path: str,
    q_tables_path: str,
    output_dir: str,
    settings: ScreenSettings,
) -> DataFrame:
    """Apply saved Q-tables to each ticker's latest state and write `recommendations`."""
    q_tables = read_table(spark, q_tables_path, Q_TABLES)
    feed = read_feed(spark, feed_path)
    latest_states = states.get_latest_states(
        states.compute_feed_states(feed), settings.as_of
    )
    alerts = screen.get_latest_alert_readings(
        feed, read_listings(spark, listings_path), settings
    )
    recommendations = agents.build_recommendations(latest_states, q_tables, alerts)
    return write_table(recommendations, f"{output_dir}/recommendations")


def build_direction_examples(
    spark: SparkSession, feed_path: str, listings_path: str, settings: ScreenSettings
) -> DataFrame:
    """Build examples for the direction model from the full history of the eligible symbols."""
    bars = get_bars_partitioned_by_ticker(read_feed(spark, feed_path), ["close"])
    eligible_bars = filter_eligible(bars, read_listings(spark, listings_path), settings)
    return models.direction_examples(with_momentum(eligible_bars))


def train_direction_model(
    spark: SparkSession,
    feed_path: str,
    listings_path: str,
    output_dir: str,
    settings: ScreenSettings,
    test_from: date,
) -> DataFrame:
    """Fit and save `direction_model` on data before `test_from`, then score the test period."""
    examples = stage(
        build_direction_examples(spark, feed_path, listings_path, settings)
    )
    model = models.fit_direction_model(examples, before=test_from)
    model.write().overwrite().save(f"{output_dir}/direction_model")
    return models.predict_direction(model, examples.filter(F.col("date") >= test_from))


def load_direction_model(output_dir: str) -> PipelineModel:
    """Load the model saved by `train_direction_model`, for use with `models.predict_direction`."""
    return PipelineModel.load(f"{output_dir}/direction_model")
