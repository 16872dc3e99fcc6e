"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the scale-factor folders comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from portstar.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale factors")
    return path


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="portstar-tests-")
    session = build_session(
        "local[4]",
        app_name="portstar-tests",
        shuffle_partitions=4,
        extra={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "6g"},
    )
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
