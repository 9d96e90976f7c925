"""Shared Spark session and test data fixtures."""

import os

import pytest

from quotemill.session import build_session
from quotemill.sources.warehouse import Warehouse
from tests.support.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)
