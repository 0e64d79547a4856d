"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import sys

import pytest

from renown.session import build_session
from tests.odd_tables import write_edge_case_tables

# The tests compile thousands of tiny stages, and Hadoop spawns a process for each local file.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
if sys.platform == "linux":
    JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark():
    """Yield a local four-core session that retries failed tasks once to mimic a cluster."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("renown-tests", "local[4, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample input tables."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of sample tables at one tenth the scale of ``sample_dir``."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a directory of edge-case tables with nulls, ties, duplicates and malformed content."""
    output_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(output_dir)
    return output_dir


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def tables_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
