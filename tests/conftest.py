"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import sample_graphs
from tests.support import create_edges_df


@pytest.fixture(scope="session")
def spark():
    """Local SparkSession with a deliberately non-UTC time zone, since results must not depend on it."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("routegraph-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _tables(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not Path(root, scale).is_dir():
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the test tables in {scale}/",
            pytrace=False,
        )
    return str(Path(root, scale))


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Path to the smallest test tables (scale factor 0.001)."""
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Path to the medium test tables (scale factor 0.01), which have enough rows to train a model."""
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Path to the largest test tables (scale factor 0.1), used to measure model accuracy."""
    return _tables("sf0.1")


@pytest.fixture(scope="session")
def odd_edges(spark):
    """``sample_graphs.EDGE_CASE_GRAPH`` as a DataFrame."""
    return create_edges_df(spark, sample_graphs.EDGE_CASE_GRAPH)
