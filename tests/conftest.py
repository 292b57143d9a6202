"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB connection over the landed tables for reference answers."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import pytest

from tripworks.session import build_session

TABLES = ("yellow_trips", "green_trips", "taxi_zones", "payment_codes", "ride_pages")


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = str(tmp_path_factory.mktemp("checkpoint"))
    session = build_session("local[4]", "tripworks-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoint,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    })
    yield session
    session.stop()


def duck(data_dir: str):
    """A DuckDB connection with every landed table registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    """Multiset of a Spark DataFrame's rows, values normalised for comparison."""
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got, want = rows_of(df), duck_rows(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
