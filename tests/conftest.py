"""Shared fixtures: the Spark session, sample datasets, and empty warehouses for tests to populate."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from keyloom.session import build_session
from tests.scramble import write_fuzzed_tables
from tests.support import SampleDataset, WarehouseFixture


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session in a time zone with daylight saving, since results must not depend on the time zone."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # The suite runs thousands of queries too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("keyloom-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> SampleDataset:
    """A sample warehouse with a few thousand rows per table."""
    return SampleDataset(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sample", "scrambled"])
def any_sample(request: pytest.FixtureRequest) -> SampleDataset:
    """Parametrize a test over the sample and fuzzed warehouses."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def scrambled(
    data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> SampleDataset:
    """A small warehouse fuzzed with nulls, duplicates, collisions and extreme values."""
    output_dir = tmp_path_factory.mktemp("scrambled")
    write_fuzzed_tables(data_root / "sf0.001", output_dir)
    return SampleDataset(output_dir)


@pytest.fixture
def tables(spark: SparkSession, tmp_path: Path) -> WarehouseFixture:
    """An empty warehouse."""
    return WarehouseFixture(spark, tmp_path)
