"""Shared fixtures: a local Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flagfall.session import get_spark
from tests import awkward
from tests.records import write_tables


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory) -> Path:
    """Temporary directory that simulates the cluster's shared storage."""
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_dir, tmp_path_factory) -> Iterator[SparkSession]:
    """Local Spark session in a daylight saving time zone, to expose results that depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Fast JIT compilation and a small young generation speed up the hundreds of tiny test jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn256m",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(shared_dir),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_spark("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample dataset of about 40,000 realistic trips."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Dataset ten times the sample size, large enough for sampling and sketches to be approximate."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Dataset of a few thousand trips with dense clusters, ties and other edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset with lookup tables but no trips."""
    return write_tables(tmp_path_factory.mktemp("empty"))
