"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from outlay.session import (
    BROADCAST_BYTES,
    SLICE_ROWS,
    WHOLE_FILE_BYTES,
    get_session,
    session_settings,
)
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("outlay-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to the medium-sized sample tables (scale factor 0.01)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(sample_tables) -> str:
    """Return the path to the largest sample tables (scale factor 0.1)."""
    return str(Path(sample_tables).with_name("sf0.1"))


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    """Write small edge-case tables with nulls, ties, duplicates and malformed text."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark):
    """Force large-data code paths: disable size-based broadcasts and treat all keys as skewed."""
    settings = {
        BROADCAST_BYTES: -1,
        SLICE_ROWS: 3,
        WHOLE_FILE_BYTES: 10,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request) -> str:
    """Parametrize a test over the sample and edge-case input tables."""
    return request.getfixturevalue(request.param)
