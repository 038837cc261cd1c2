"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest

from kerbside.operators.timeline import SLICE_ROWS_SETTING
from kerbside.session import build_session
from kerbside.sources.warehouse import Warehouse
from tests.awkward_messages import make_raw_tables
from tests.awkward_tables import make_stored_tables
from tests.compare import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Tests run many small queries, for which the JVM's optimizing compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # These two settings share the codegen cache across tests and their streaming sessions.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A time zone with a half-hour offset and DST exposes any logic that does not use UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_dir_for_scale(scale: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return str(Path(root) / scale)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return data_dir_for_scale("sf0.001")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return data_dir_for_scale("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in (make_stored_tables() | make_raw_tables()).items():
        write_table(output_dir, name, rows)
    return str(output_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    """Run a test against both the city dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_slices(spark):
    """Use a tiny slice size to force the timeline splits only hot keys trigger in production."""
    spark.conf.set(SLICE_ROWS_SETTING, "7")
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)
