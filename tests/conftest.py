"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``
table sets comes from ``TEST_DATA_DIR``.  The session gets fresh
checkpoint and output folders of its own, since a local test run has no
cluster folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from metrolens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("metrolens-tests", master="local[4]", shuffle_partitions=4,
                            extra_conf={"spark.driver.memory": "4g",
                                        "spark.metrolens.output.dir": tempfile.mkdtemp(prefix="metrolens-out-")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="metrolens-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture(scope="session")
def tiny() -> str:
    return f"{data_root()}/sf0.001"
