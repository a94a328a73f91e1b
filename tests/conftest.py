"""Shared fixtures: one local Spark session, the test data folders, and DuckDB views."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from shoplens.sources.tables import ALL_TABLES, table_path


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("shoplens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(_data_root(), "odd")


def duck_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = table_path(source_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or (not isinstance(v, (list, tuple, dict)) and pd.isna(v)):
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        # DuckDB hands a DATE to pandas as a midnight timestamp; compare both that way.
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.floating):
        return float(v)
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    return v


def _close(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_df, duck_rows_df, key: list[str] | None = None, rel: float = 1e-9):
    """Compare a Spark result with a pandas frame: same columns, same rows in key order."""
    left = spark_df.toPandas()
    right = duck_rows_df
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    cols = key or list(left.columns)
    left = left.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    right = right.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    for i in range(len(left)):
        for c in left.columns:
            a, b = left.at[i, c], right.at[i, c]
            if hasattr(a, "to_pydatetime"):
                a = a.to_pydatetime()
            if hasattr(b, "to_pydatetime"):
                b = b.to_pydatetime()
            assert _close(a, b, rel), (c, i, a, b, left.iloc[i].to_dict(), right.iloc[i].to_dict())
