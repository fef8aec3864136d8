"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(sf: str) -> str:
    return os.path.join(DATA_ROOT, sf)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="quarry-test-")


def read_lines(spark, path: str) -> list[str]:
    """A written text report, its files in the order of their names."""
    by_file = spark.read.text(path).select("value", "_metadata.file_name", F.monotonically_increasing_id().alias("place"))
    return [r.value for r in sorted(by_file.collect(), key=lambda r: (r.file_name, r.place))]
