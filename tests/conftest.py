"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparer."""

from __future__ import annotations

import os
import tempfile

import pytest

from lendwise.session import build_session
from lendwise.sources.tables import SCHEMAS

LIBRARY_TABLES = sorted(SCHEMAS)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="lendwise-test-ckpt-")
    session = build_session("local[4]", "lendwise-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": checkpoint,
                                   "spark.sql.autoBroadcastJoinThreshold": "-1"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
