"""Shared fixtures: the Spark session, the test data directory and input-size settings."""

import os
from pathlib import Path

import pytest

from tests.support import LARGE_INPUT_SETTINGS, settings
from wardlens.runtime.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "wardlens-tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn256m",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def as_large(spark):
    """Force the plans for large and skewed data by making inputs exceed every size threshold."""
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run a test once with the small-input plans and once with the large-input plans."""
    with settings(spark, LARGE_INPUT_SETTINGS if request.param == "large" else {}):
        yield
