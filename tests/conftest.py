"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from growthlens.runtime import session_override, start_session
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import DataFrameFactory, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Start a local Spark session in a non-UTC time zone with DST. Results must not depend on the time zone."""
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frames(spark: SparkSession) -> DataFrameFactory:
    """Return a factory that builds DataFrames from hand-written rows."""
    return DataFrameFactory(spark)


@pytest.fixture(scope="session")
def small_source() -> str:
    """Return the path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_source() -> str:
    """Return the path to a sample dataset with enough users to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with many nulls, duplicates, ties, boundary dates and malformed strings."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def scratch_home(
    tmp_path_factory: pytest.TempPathFactory, monkeypatch: pytest.MonkeyPatch
) -> Path:
    """Redirect this test's scratch directories to an isolated root and return its path."""
    scratch_root = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr(
        "growthlens.runtime._shared_folder", lambda spark: str(scratch_root)
    )
    return scratch_root


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins for the duration of the test."""
    with session_override(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
