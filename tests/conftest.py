"""Shared fixtures: one local Spark session, the test tables, and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["articles", "topics", "labelled_headlines", "order_lines", "products"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("lexitrend-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "6g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="lexitrend-test-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return round(float(value), places) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, places)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v, places) for v in value)
    return value


def normalize_rows(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def assert_same_rows(actual_rows, expected_rows, places: int = 6) -> None:
    a = normalize_rows(actual_rows, places)
    e = normalize_rows(expected_rows, places)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"rows differ: {sum((e - a).values())} missing, {sum((a - e).values())} "
                             f"extra\nmissing: {missing}\nextra: {extra}")
