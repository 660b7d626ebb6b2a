"""Shared fixtures: one local Spark session and DuckDB views over the stored tables."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("zones", "fhv_trips", "fhvhv_trips", "green_trips", "yellow_trips")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small ``odd`` copy), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripline-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tripline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir=tempfile.gettempdir())


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, f"{v:.6g}" if abs(v) >= 1e-9 else "0")
    if isinstance(v, Decimal):
        return (1, str(v.normalize()))
    if isinstance(v, (datetime, date)):
        return (1, v.isoformat())
    return (1, str(v))


def normalise(rows) -> list:
    """Rows as a sorted multiset of comparable tuples (floats to 6 significant digits)."""
    return sorted(tuple(_norm_value(v) for v in r) for r in rows)


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    """The Spark result has the SQL result's columns and the same rows (in order when ``ordered``)."""
    rel = con.sql(sql)
    expected = rel.fetchall()
    actual = [tuple(r) for r in df.collect()]
    assert df.columns == rel.columns
    if ordered:
        assert [tuple(_norm_value(v) for v in r) for r in actual] == [
            tuple(_norm_value(v) for v in r) for r in expected
        ]
    else:
        assert normalise(actual) == normalise(expected)
