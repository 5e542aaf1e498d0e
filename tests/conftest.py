"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from outskirts.session import get_session
from outskirts.sources.files import Location
from tests import made_up


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="comma-separated folders under TEST_DATA_DIR, 'awkward', or for the SQL tests also 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("tables") or getattr(
            metafunc.module, "DEFAULT_TABLES", "awkward"
        )
        metafunc.parametrize("data_dir", datasets.split(","), indirect=True)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler: its overhead outweighs the speedup on small inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # This time zone has a DST gap within the feed's date range, which must not shift timestamp_ntz values.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def data_dir(request, awkward_dir, tmp_path_factory):
    if request.param == "awkward":
        return awkward_dir
    if request.param == "empty":
        only_centers = {
            "supplied_centers": made_up.make_edge_case_tables()["supplied_centers"]
        }
        return made_up.write_tables(tmp_path_factory.mktemp("empty"), only_centers)
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "out"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple tasks, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
