"""Shared fixtures: one local Spark session and the folders of test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table folders (and the
``odd`` folder of tables with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerflow.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        "ledgerflow-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": tempfile.mkdtemp(prefix="ledgerflow-tests-")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
