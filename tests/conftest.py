"""Shared fixtures for the Spark session, sample data and generated test tables."""

import os
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import INPUT_TABLES, settings, write_tables
from truetally import Warehouse, build_session
from truetally.operators.skew import HOT_KEY_ROWS_SETTING
from truetally.plans.channels import standard_channels

# Disable the optimizing JIT compiler: its overhead outweighs the gain on thousands of tiny queries.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = {name: [] for name in INPUT_TABLES} | {
        "channels": generate_edge_case_tables()["channels"]
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def channels(spark):
    return standard_channels(spark)


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_plan(spark, request):
    """Run a test twice: with default settings, and with a hot-key threshold of five rows."""
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: "5"} if request.param == "hot keys" else {}
    ):
        yield
