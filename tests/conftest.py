"""Shared fixtures for the local Spark session and test archives."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from martwright.schema import DELIVERY_COLUMNS, Feed, Table
from martwright.session import build_session
from martwright.sinks.warehouse import Warehouse
from martwright.sources.landing import Landing
from tests.archives import create_arrow_table, generate_edge_case_tables, write_archive
from tests.shop import SHOP_DROPS, write_drop


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("martwright-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def unfriendly_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a large UTC offset and auto-broadcast disabled, so lookups use the large-table path."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_archive(data_folder: Path) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def large_archive(data_folder: Path) -> str:
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> Landing:
    """Create a landing area containing the three drops from ``tests.shop``."""
    for drop_date, feeds in SHOP_DROPS.items():
        write_drop(tmp_path / "landing", drop_date, **feeds)
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def rows_of(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory for dict rows of a table or feed (with delivery columns). Omitted columns are null."""

    def create_df(schema: Table | Feed, *rows: dict) -> DataFrame:
        columns = schema.columns | (
            DELIVERY_COLUMNS if isinstance(schema, Feed) else {}
        )
        return spark.createDataFrame(create_arrow_table(columns, list(rows)))

    return create_df
