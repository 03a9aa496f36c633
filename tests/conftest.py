"""Shared fixtures: one local Spark session and the test tables folder."""

from __future__ import annotations

import os
import sys
import tempfile
import time
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from table_folders import data_dir


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from sidecar_lake.session import configure

    session = (
        SparkSession.builder.master("local[8]")
        .appName("sidecar-lake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="sidecar-lake-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture()
def work_dir() -> str:
    return tempfile.mkdtemp(prefix="sidecar-lake-run-")
