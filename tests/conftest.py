import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from lectern.cli import main
from lectern.session import (
    BROADCAST_BYTES,
    MIN_SPLIT_ROWS,
    build_session,
    session_settings,
)
from tests.odd_tables import write_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # This rule evaluates expressions on literal rows early, bypassing the optimizer rewrites that file inputs get.
        "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation",
        # A time zone with daylight saving exposes unintended conversions through the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("lectern-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_scale_plans(spark) -> Iterator[None]:
    """Force large-scale query plans on small inputs by disabling broadcast joins and splitting every hot key."""
    with session_settings(spark, {BROADCAST_BYTES.name: -1, MIN_SPLIT_ROWS.name: 1}):
        yield


@pytest.fixture
def odd_tables_at_scale(odd_tables, large_scale_plans) -> str:
    return odd_tables


@pytest.fixture(params=["small_tables", "odd_tables_at_scale"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lectern(spark, capsys) -> Callable[..., list[str]]:
    """Provide a function that runs the CLI and returns its stdout lines."""

    def run_cli(*args) -> list[str]:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out.splitlines()

    return run_cli
