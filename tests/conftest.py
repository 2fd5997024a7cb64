"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from halfstar.session import build_session
from tests.runs import JobRuns
from tests.tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session in a non-UTC time zone with DST; results must not depend on the zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("halfstar tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""

    @contextmanager
    def override_conf(key: str, value: object) -> Iterator[None]:
        original_value = spark.conf.get(key)
        spark.conf.set(key, value)
        yield
        spark.conf.set(key, original_value)

    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(override_conf(key, value))


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable automatic broadcast joins and partition coalescing to get large-table query plans."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small() -> str:
    """Return the path to the supplied dataset with about 5,500 ratings."""
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Return the path to the supplied dataset with about 55,000 ratings."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Write a small dataset with invalid records, ties and edge cases, and return its path."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty, and return its path."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def job_runs(spark, odd) -> JobRuns:
    """Provide end-to-end job results, shared across read-only tests."""
    return JobRuns(spark, planned=odd)


@pytest.fixture
def output(tmp_path) -> str:
    """Return the path to an output directory that does not exist yet."""
    return str(tmp_path / "output")
