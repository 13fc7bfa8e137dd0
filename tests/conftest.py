"""Shared fixtures for local Spark sessions and test data folders."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from propmart.operators.sizing import ROWS_PER_TASK_SETTING
from propmart.operators.skew import MAX_GROUP_ROWS_SETTING
from propmart.session import build_session
from propmart.sources.namespace import Namespace
from tests.awkward import generate_edge_case_tables
from tests.support import write_data_folder

# Each Hypothesis example runs Spark jobs, so tests use a few large examples.
settings.register_profile("spark", max_examples=8, deadline=None, derandomize=True)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large tables: no auto-broadcast and a low skew threshold."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="session")
def small_tasks(spark: SparkSession) -> SparkSession:
    """Return a session that targets 100 rows per task."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "100")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def namespace(spark: SparkSession, tmp_path) -> Namespace:
    return Namespace(spark, str(tmp_path / "namespace"))
