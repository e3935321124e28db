"""Shared fixtures for the Spark session and the input datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marketframe.session import build_session
from marketframe.storage import Database
from tests.awkward import write_edge_case_tables
from tests.support import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session in a time zone far from every exchange, to expose time zone dependencies."""
    session = build_session(
        os.environ.get("TEST_SPARK_MASTER", "local[*]"),
        {
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Honolulu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    yield session
    session.stop()


@pytest.fixture
def database(spark: SparkSession) -> Database:
    return Database.scratch(spark)


@pytest.fixture(scope="session")
def market() -> Dataset:
    """The sf0.01 dataset: about sixty stocks over seven years."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder that holds sf0.01")
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """A small generated dataset that covers many edge cases."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return Dataset(folder)


@pytest.fixture(scope="session", params=["awkward", "market"])
def data(request: pytest.FixtureRequest) -> Dataset:
    return request.getfixturevalue(request.param)
