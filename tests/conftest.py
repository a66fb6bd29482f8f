"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from crashworks.session import create_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    repo_root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = create_session(
        "crashworks-tests",
        {
            # Allow one retry per task so tests can inject task failures.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # The next four settings only speed up the many small jobs.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Tests read stage metrics. Above this limit Spark evicts stages, starting with skipped ones.
            "spark.ui.retainedStages": "1000000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with a UTC offset and DST to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_tables():
    """The smallest set of sample tables."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_tables():
    """Sample tables large enough to contain a hot crash key and to train models on."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small edge-case tables with many nulls, duplicates, ties and unusual strings."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
