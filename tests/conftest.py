"""Shared fixtures: one local Spark session in UTC and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the environment
variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from datasets import data_dir

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[*]").appName("asset-ledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="asset-ledger-test-"))
    yield session


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="asset-ledger-scratch-")
