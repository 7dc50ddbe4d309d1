"""Shared fixtures: one local Spark session, the test-data folder, and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark import SparkConf

from adpulse.session import build_session

TABLES = [
    "user_visit_action",
    "ad_click_messages",
    "ad_click_batches",
    "agent_log",
    "text_files",
    "people",
    "product_info",
    "city_info",
    "black_list",
    "user_ad_count",
    "area_city_ad_count",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    if not SparkConf().get("spark.checkpoint.dir"):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="adpulse-test-")
    session = build_session("adpulse-tests", master="local[8]", extra_conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no copy of the tables with odd rows next to the scale factors")
    return folder


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(tables_dir: str, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in duck(tables_dir).sql(sql).fetchall())


def assert_same(df, tables_dir: str, sql: str) -> None:
    got, want = rows_of(df), sql_rows(tables_dir, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} expected; extra {extra}; missing {missing}")
