"""Shared fixtures: one local Spark session and the test tables.

The tables live in the folder named by the TEST_DATA_DIR environment
variable, which holds one sub-folder per scale (sf0.001, sf0.01, sf0.1).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from txrisk.session import build_session

    session = build_session(
        "local[4]", shuffle_partitions=8, app="txrisk-tests", checkpoint_dir=tempfile.mkdtemp(prefix="txrisk-test-")
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")
