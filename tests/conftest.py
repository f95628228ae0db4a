"""Shared fixtures: a local Spark session and the test feed directories."""

import os
from pathlib import Path

import pytest

from hooplake import Warehouse, build_session
from hooplake.session import scoped_settings
from tests.compare import assert_same_rows
from tests.rough_feeds import LOW_ROW_LIMITS, make_dirty_tables
from tests.rows import write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_feeds(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_feeds(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_feeds(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("rough"), make_dirty_tables(seed=7))


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that asserts a query's result rows when only the given feed tables are populated."""

    def assert_query_returns(query, expected_rows, **tables):
        assert_same_rows(
            query(spark, write_feeds(tmp_path, tables)).collect(), expected_rows
        )

    return assert_query_returns


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def tight_limits(spark):
    """Lower the row limits so that small datasets exercise the code paths for skewed keys and large lookups."""
    with scoped_settings(spark, LOW_ROW_LIMITS):
        yield


@pytest.fixture(params=["default_limits", "tight_limits"])
def either_limits(request):
    """Run a test on both the default code paths and those for skewed keys and large lookups."""
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")
