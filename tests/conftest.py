from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from formline.operators.sequences import MIN_CHUNK_ROWS_SETTING
from formline.session import build_session
from tests.support.awkward import write_edge_case_tables
from tests.support.league import write_league_tables

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A session in a time zone with daylight saving; results must not depend on the time zone."""
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """A session with a low chunk threshold, so keys with a few dozen rows are split as if skewed."""
    session = spark.newSession()
    session.conf.set(MIN_CHUNK_ROWS_SETTING, "8")
    return session


@pytest.fixture(scope="session")
def tables_dir() -> str:
    """The root directory of the shared test datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(tables_dir: str) -> str:
    """The directory of the smallest shared test dataset."""
    return os.path.join(tables_dir, "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of edge-case data: nulls, malformed values, duplicates and ties."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def league_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of league data in which team strengths vary, giving models a signal to learn."""
    data_dir = tmp_path_factory.mktemp("league")
    write_league_tables(data_dir)
    return str(data_dir)
