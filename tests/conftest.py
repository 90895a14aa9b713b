from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from adoptima.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def workdir() -> str:
    return tempfile.mkdtemp(prefix="adoptima-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(workdir: str) -> SparkSession:
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("adoptima-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", f"{workdir}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{workdir}/warehouse")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root: str) -> str:
    return f"{data_root}/sf0.001"
