"""Shared fixtures: a local Spark session, the test-data folder and small line tables."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("feedlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def make_folder(spark: SparkSession, tmp_path) -> Callable[..., str]:
    """Write line tables given as lists of lines (None for a lost line) into a fresh data folder.

    ``line_id`` is the 1-based position of the line in its list.
    """

    def build(**tables: list[str | None]) -> str:
        folder = str(tmp_path / "data")
        for name, lines in tables.items():
            rows = [(i + 1, line) for i, line in enumerate(lines)]
            df = spark.createDataFrame(rows, "line_id BIGINT, line STRING")
            df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
        return folder

    return build


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
