"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import write_messy_tables
from tickwarden.operators.blocks import MIN_BLOCK_ROWS_SETTING
from tickwarden.sources.folders import Folder
from tickwarden.sources.tables import Tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Default Spark session. Uses a non-UTC time zone because results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def splitting(spark: SparkSession) -> SparkSession:
    """Spark session that splits every skewed key (over a quarter of the rows), regardless of table size."""
    session = spark.newSession()
    session.conf.set(MIN_BLOCK_ROWS_SETTING, "1")
    return session


def _sample_path(name: str) -> str:
    data_root = os.environ.get("TEST_DATA_DIR") or pytest.fail(
        f"set TEST_DATA_DIR to the folder that holds {name}"
    )
    return str(Path(data_root) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the smallest sample dataset."""
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a sample dataset large enough to evaluate estimates and models."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small synthetic tables with a hot key and edge-case rows."""
    data_dir = tmp_path_factory.mktemp("rough")
    write_messy_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def rough(spark: SparkSession, rough_dir: str) -> Tables:
    """Synthetic edge-case tables bound to the default session."""
    return Tables(spark, rough_dir)


@pytest.fixture(scope="session")
def medium(spark: SparkSession, medium_dir: str) -> Tables:
    """Medium sample tables bound to the default session."""
    return Tables(spark, medium_dir)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    """Temporary job output directory that has not been created yet."""
    return Folder(spark, str(tmp_path / "output"))
