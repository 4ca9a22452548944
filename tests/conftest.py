"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from millplan.session import STARTUP_SETTINGS, TASK_ROWS_SETTING
from tests.odd_exports import generate_edge_case_tables
from tests.support import configured, write_tables

settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    max_examples=10,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        # The tests run many tiny queries, which do not benefit from JIT optimisation or large memory pages.
        .config(
            "spark.driver.extraJavaOptions",
            "-Xmn600m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.ui.explainMode", "simple")
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # This time zone has a DST transition within the sample data, which must not affect any result.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample exports at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    """Return a source directory of small exports with dirty, edge-case data."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    """Return a source directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), export_files=[])


@pytest.fixture
def tiny_tasks(spark):
    """Lower the per-task row limit so that small tables exercise the code paths for large ones."""
    with configured(spark, {TASK_ROWS_SETTING: "8"}):
        yield
