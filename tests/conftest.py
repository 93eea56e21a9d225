"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tillhouse.operators.skew import FILTER_KEYS_SETTING, ROWS_PER_TASK_SETTING
from tillhouse.session import build_session, session_settings

pytest.register_assert_rewrite("tests.comparison")

# These settings force a few hundred rows through the code paths for large, skewed tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_TASK_SETTING: "4",
    FILTER_KEYS_SETTING: "1000000",
}
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Australia/Adelaide",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    FILTER_KEYS_SETTING: "0",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "tillhouse tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "20",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), rows=600)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(params=["sample", "odd", "odd-as-if-large", "empty"])
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield sample, edge-case and empty datasets. Edge cases also run with large-data and non-default settings."""
    dataset, _, variant = request.param.partition("-")
    with session_settings(
        spark, {**LARGE_DATA_CONF, **NON_DEFAULT_SESSION_CONF} if variant else {}
    ):
        yield request.getfixturevalue(f"{dataset}_dir")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as-if-large"])
def at_any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, {} if request.param == "small" else LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def in_any_mode(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield
