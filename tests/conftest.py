"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR must name the folder that holds the sf0.001, sf0.01 and sf0.1 table
folders (and the small ``odd`` folder with nulls and repeated rows).
"""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    from starmart.session import build_session

    scratch = tempfile.mkdtemp(prefix="starmart-tests-")
    session = build_session("local[4]", app_name="starmart-tests", shuffle_partitions=4,
                            extra={"spark.local.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def tmp_store(tmp_path) -> str:
    return str(tmp_path)
