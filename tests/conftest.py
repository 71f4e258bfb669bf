"""Shared fixtures: one local Spark session and the folders of the test lakes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("fitlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fitlake-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def lake_small():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def lake_odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="fitlake-test-")
