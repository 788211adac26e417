"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table sets; there is deliberately no default.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set next to the scale-factor folders")
    return path


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tillroll-test-")


@pytest.fixture(scope="session")
def spark(scratch_dir):
    from tillroll.session import build_session

    session = build_session(
        "local[4]", app_name="tillroll-tests",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.default.parallelism": "8",
              "spark.driver.memory": "6g",
              "spark.checkpoint.dir": os.path.join(scratch_dir, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
