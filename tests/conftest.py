"""Shared fixtures: one local Spark session and the folder of input tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set for the tests that read those tables.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cdnpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cdnpulse-test-")
    session = build_session("local[8]", "cdnpulse-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
    })
    yield session
    session.stop()


def data_dir(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    return folder


@pytest.fixture(scope="session")
def sf_small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf_check() -> str:
    return data_dir("sf0.01")
