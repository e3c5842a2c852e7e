"""Shared fixtures: one local session per test run and the test-table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable; tests that need it fail when
it is unset.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from driftwood.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="driftwood-tests-")
    session = build_session("local[4]", shuffle_partitions=8, app_name="driftwood-tests",
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                   "spark.local.dir": f"{scratch}/local",
                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf0.001 test tables")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="driftwood-t-")
