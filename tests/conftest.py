"""Shared fixtures: one Spark session, dataset and DuckDB database for the whole test run."""

import os
from functools import cache

import duckdb
import pyarrow as pa
import pytest

from ebbline.plans import definitions
from ebbline.plans.catalog import QUERIES
from ebbline.plans.dataset import TABLES
from ebbline.session import get_session
from tests import odd_market

# On small tables the JVM's optimizing JIT compiler takes more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def pytest_addoption(parser):
    parser.addoption(
        "--data-dir", help="check the named queries on the tables in this folder"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "ebbline-tests",
        **{
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic plans on large data."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the smallest sample tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    """Return `--data-dir` if set, otherwise a directory of the medium samples plus edge cases."""
    if custom_dir := request.config.getoption("--data-dir", default=None):
        return custom_dir
    sample_dir = tmp_path_factory.mktemp("market")
    odd_market.write_samples_with_edge_cases(
        f"{os.environ['TEST_DATA_DIR']}/sf0.01", sample_dir
    )
    return str(sample_dir)


@pytest.fixture(scope="session")
def query(spark, data_dir):
    """Return a memoized function that runs a named Spark query on `data_dir`."""
    return cache(lambda name: QUERIES[name](spark, data_dir).toArrow())


@pytest.fixture(scope="session")
def defined(data_dir):
    """Return a memoized function that runs a named SQL definition on `data_dir` in DuckDB."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)

    def run_definition(name: str) -> pa.Table:
        for step in (*definitions.resolve_dependencies(name), name):
            connection.execute(
                f"CREATE TABLE IF NOT EXISTS {step} AS {definitions.load_definition(step)}"
            )
        return connection.table(name).to_arrow_table()

    return cache(run_definition)
