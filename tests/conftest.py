"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from contextlib import contextmanager

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tests.support import made_up
from tests.support.tables import Tables

hypothesis.settings.register_profile("repeatable", deadline=None, derandomize=True)
hypothesis.settings.load_profile("repeatable")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR that the jobs are checked on",
    )
    parser.addoption(
        "--no-broadcast",
        action="store_true",
        help="run every test on the plans meant for large tables",
    )


LARGE_TABLE_PLANS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # The tests run thousands of tiny stages, so startup overhead matters more than peak throughput.
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset so that tests catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config(map=LARGE_TABLE_PLANS if pytestconfig.getoption("no_broadcast") else {})
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def large_table_plans(configured):
    """Force large-table query plans by disabling automatic broadcast joins and partition coalescing."""
    with configured(LARGE_TABLE_PLANS):
        yield


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sample tables at each scale factor. Skips dependent tests if it is not configured."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def sample(data_root, pytestconfig):
    """The sample tables selected by ``--tables``."""
    return Tables(os.path.join(data_root, pytestconfig.getoption("tables")))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small synthetic tables covering edge cases: dirty data, ties and skew."""
    return Tables.write(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Tables without rows."""
    return Tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    """The delivered tables, and the awkward ones on the plans meant for large tables."""
    if request.param == "awkward":
        request.getfixturevalue("large_table_plans")
    return request.getfixturevalue(request.param)
