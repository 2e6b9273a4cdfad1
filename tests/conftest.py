"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from voxdesk.session import build_session, ensure_checkpoint_dir


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="voxdesk-")
    session = build_session("local[4]", app_name="voxdesk-tests", shuffle_partitions=4,
                            conf={"spark.sql.warehouse.dir": f"{folder}/warehouse"})
    ensure_checkpoint_dir(session, f"{folder}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(_data_root(), "..", "odd")
    path = os.path.normpath(path)
    if not os.path.isdir(path):
        path = os.path.join(_data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the test data")
    return path
