"""Shared fixtures for the Spark session, test datasets and warehouses."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spectadeck.operators.slicing import MIN_SLICE_ROWS_SETTING
from spectadeck.session import build_session
from spectadeck.sources.dataset import create_scratch_warehouse
from spectadeck.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_dataset
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test inputs are tiny, so prefer fast JIT compilation to fully optimized code.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return create_scratch_warehouse(spark)


@pytest.fixture
def small_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum slice size so that small inputs exercise the skewed-key code path."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "1"}):
        yield
