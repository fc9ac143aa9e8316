"""Shared Spark session for the tests.

Input tables come from the folder named by TEST_DATA_DIR, which holds the
sf0.001, sf0.01 and sf0.1 folders and the odd folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fxlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="fxlake-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.conf.set("spark.fxlake.tableFolder", f"fxlake-test-{uuid.uuid4().hex[:12]}")
    yield session


@pytest.fixture
def fresh_tables(spark):
    """A table folder of its own for one test."""
    before = spark.conf.get("spark.fxlake.tableFolder")
    spark.conf.set("spark.fxlake.tableFolder", f"fxlake-test-{uuid.uuid4().hex[:12]}")
    yield
    spark.conf.set("spark.fxlake.tableFolder", before)
