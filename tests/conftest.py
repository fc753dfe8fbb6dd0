"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    """The small scale used for comparisons with reference SQL."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("rankline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rankline-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def base(request, data_root) -> str:
    """Each comparison runs on a clean scale and on the odd tables."""
    return os.path.join(data_root, request.param)


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="rankline-out-")
