"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans.inputs import FROM_SOURCES, Mart, get_mart_table
from lapsewatch.session import build_session
from lapsewatch.sources.outputs import OutputStore

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("lapsewatch tests", master="local[*]", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def stored(
    spark: SparkSession, data_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> Mart:
    """Build and store the full feature table for the sample dataset once per session."""
    outputs = OutputStore(spark, str(tmp_path_factory.mktemp("mart")))
    get_mart_table(outputs).replace(
        FROM_SOURCES.rows(spark, data_dir), FROM_SOURCES.snapshots(spark)
    )
    return Mart(outputs.path)


@pytest.fixture(scope="session")
def mart(spark: SparkSession, stored: Mart) -> DataFrame:
    return stored.stored_rows(spark)


@pytest.fixture
def outputs(spark: SparkSession, tmp_path) -> OutputStore:
    return OutputStore(spark, str(tmp_path / "out"))


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small inputs exercise cross-partition merge logic."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
