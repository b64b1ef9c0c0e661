"""Shared fixtures for the Spark session and test data."""

from contextlib import ExitStack

import pytest

from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.helpers import changed_settings
from tonegauge.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Disable the optimizing JIT compiler, which costs more than it saves on tiny tables.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": "SparkListenerTaskStart,SparkListenerTaskEnd",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for the current test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture(scope="session")
def awkward():
    """Return edge-case rows for every table: nulls, ties, boundary values and hot keys."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward, tmp_path_factory):
    """Write the edge-case tables to a temporary directory and return its path."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)
