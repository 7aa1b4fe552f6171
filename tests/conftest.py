"""Shared fixtures: a small Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from riskfuse.lake import Lake
from riskfuse.session import build_session
from tests import builders
from tests.edge_values import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.host": "127.0.0.1",
        "spark.driver.bindAddress": "127.0.0.1",
    }
    # Use four cores and retry failed tasks once.
    session = build_session("riskfuse-tests", "local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(spark, small_data, tmp_path_factory) -> str:
    """Return a copy of the small dataset with random nulls in nullable fields and many duplicate rows."""
    return builders.write_dirty_copy(small_data, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def edge_data(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("edge"), seed=1)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a factory that writes a data directory with the given rows; all other tables are empty."""
    return lambda **rows: builders.write_tables(
        tmp_path_factory.mktemp("tables"), **rows
    )


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"))
