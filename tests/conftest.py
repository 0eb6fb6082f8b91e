"""Shared fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from starloom import Warehouse
from starloom.models import SALES_MODEL
from starloom.operators.skew import HOT_KEY_ROWS_SETTING
from starloom.session import local_session
from tests.odd_tables import write_edge_case_tables
from tests.support import NOW


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = local_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_scale_spark(spark):
    """Return a session that forces large-table query plans and uses a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set(HOT_KEY_ROWS_SETTING, "10")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the test tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), SALES_MODEL, clock=lambda: NOW)
