"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd is given by the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from meterdrop.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder that holds the test tables")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="meterdrop-tests",
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.sql.adaptive.coalescePartitions.minPartitionNum": "1"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="meterdrop-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def drop_dir(request) -> str:
    """Folders whose tables the jobs are compared on: a small scale and the odd copy."""
    return os.path.join(data_root(), request.param)


@pytest.fixture
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="meterdrop-test-")
