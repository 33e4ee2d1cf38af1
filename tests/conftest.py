"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the generated tables (``sf0.001``, ``sf0.01``, ``sf0.1``
and a small ``odd`` copy with nulls, repeated rows and repeated keys) comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from rxledger.session import local_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="rxledger-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rxledger-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = f"{data_dir()}/odd"
    return path if os.path.isdir(path) else f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
