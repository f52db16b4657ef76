"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from caskade.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoint = None
    from pyspark.sql import SparkSession
    active = SparkSession.getActiveSession()
    if active is None:
        probe = build_session(master="local[*]", shuffle_partitions=8)
        if not probe.conf.get("spark.checkpoint.dir", None):
            checkpoint = tempfile.mkdtemp(prefix="caskade-test-checkpoint-")
            probe.conf.set("spark.checkpoint.dir", checkpoint)
            probe.sparkContext.setCheckpointDir(checkpoint)
        active = probe
    active.sparkContext.setLogLevel("ERROR")
    yield active


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
