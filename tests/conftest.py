"""Shared fixtures: one local Spark session and the folders of sample tables.

The folder holding the sample scales (sf0.001, sf0.01, sf0.1) and the small
``odd`` copy is named by the environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest

from slatework.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sample tables")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        app_name="slatework-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    return data_root()
