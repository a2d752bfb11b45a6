"""Shared fixtures: one local Spark session and the input folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` input tables is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="stopcounts-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("stopcounts-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_folder():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="stopcounts-case-")
