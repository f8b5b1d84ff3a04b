"""Shared fixtures: a Spark session, the sample tables under ``TEST_DATA_DIR``, an output path and config overrides."""

from __future__ import annotations

import os
from functools import partial

import pytest

from quayside.session import build_session, changed_settings

pytest.register_assert_rewrite("tests.comparison")


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""
    return partial(changed_settings, spark)
