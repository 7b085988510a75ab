"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("postwire-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_rows(tables_dir: str, name: str) -> list[dict]:
    """All rows of a landed table as Python dicts (for brute-force checks)."""
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
