"""Shared fixtures for the Spark session and sample data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators import partitioning
from tests.random_tables import write_random_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Spark session with a large UTC offset, to expose results that depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tallyhouse tests")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Directory of sample tables at a scale factor that covers every kind of data quality issue."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory) -> str:
    """Directory of empty tables with the same schemas as the sample tables."""
    output_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(data_dir).glob("*.parquet"):
        pq.write_table(
            pq.ParquetDataset(table_path).schema.empty_table(),
            output_dir / table_path.name,
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def random_dir(spark, tmp_path_factory) -> str:
    """Directory of synthetic tables with far more data quality issues than the sample."""
    output_dir = tmp_path_factory.mktemp("random")
    write_random_tables(output_dir, seed=1)
    return str(output_dir)


@pytest.fixture
def folders(tmp_path) -> SimpleNamespace:
    """Paths for the raw, cleaned and output layers; only the raw directory is created."""
    (tmp_path / "raw").mkdir()
    layer_paths = {name: str(tmp_path / name) for name in ("raw", "cleaned", "output")}
    return SimpleNamespace(**layer_paths)


@pytest.fixture(
    params=[500_000, 80, 1], ids=["none crowded", "some crowded", "all crowded"]
)
def any_crowding(request, monkeypatch) -> None:
    """Treat no keys, keys with over ten rows, or all keys of a small table as skewed."""
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", request.param)
