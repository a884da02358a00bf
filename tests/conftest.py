"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from tests.support import messy
from tripmart.schemas import INPUT_TABLES
from tripmart.session import BROADCAST_BYTES, GROUP_ROWS, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark config values, and unset them after the test."""
    overridden_keys = set()

    def set_conf(key, value):
        overridden_keys.add(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def either_plan(request, configure):
    """Run a test twice: with default thresholds, then with ones that force the large-table plans."""
    if request.param == "large":
        configure(BROADCAST_BYTES, 0)
        configure(GROUP_ROWS, 50)


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def messy_dir(small_dir, tmp_path_factory):
    """Write the small tables plus edge-case rows far more extreme than any feed should contain."""
    return messy.write_tables(
        tmp_path_factory.mktemp("messy"), messy.make_messy_tables(small_dir)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return messy.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_TABLES, [])
    )
