"""Shared fixtures: one local Spark session and access to the parquet test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.tables import FLIGHT_COLUMNS, FLIGHT_RECORDS_DDL


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="tarmac-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tarmac-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    return session


@pytest.fixture()
def scratch_dir() -> str:
    """A new folder for files a test writes."""
    return tempfile.mkdtemp(prefix="tarmac-test-run-")


def flight_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A flight_records table from partial rows; missing columns are null.

    ``source_file`` and ``line_no`` default to a single made-up file with
    consecutive line numbers.
    """
    full = []
    for i, row in enumerate(rows, start=1):
        values = {"source_file": "made_up_0000.csv", "line_no": i, **row}
        full.append(tuple(values.get(c) for c in FLIGHT_COLUMNS))
    return spark.createDataFrame(full, FLIGHT_RECORDS_DDL)


def _null_first(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    """The rows of ``df`` as sorted tuples of ``cols``; nulls sort first."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_null_first)
