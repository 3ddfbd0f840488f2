"""Shared fixtures: one local Spark session, the table folders, and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
# The test tables end at this instant, and this secret, which is made up for tests, signs their webhooks.
os.environ["MAILRILL_AS_OF"] = "2025-09-01T00:00:00+00:00"
os.environ["MAILRILL_SIGNING_SECRET"] = "whsec_ghU+2TCaKC7tGNAe9E53M+S8FDCpGJU7G6CQ8ZviPfw="
time.tzset()


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from mailrill.session import SESSION_SETTINGS

    work = tempfile.mkdtemp(prefix="mailrill-test-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("mailrill-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", work)
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")


TABLES = [
    "email_status", "email_queue", "email_events", "event_messages",
    "webhook_deliveries", "unsubscribe_requests", "unsubscribes", "reactivation_campaign",
]


def duckdb_rows(sql: str, tables: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if hasattr(value, "__float__") and not isinstance(value, (int, bool)):
        return round(float(value), 6)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v) if not isinstance(v, (int, float)) else (v is None, "num", v) for v in row)


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalize(v) for v in r) for r in df.collect()]


def assert_same_rows(df, sql: str, tables: str):
    """The DataFrame and the DuckDB query give the same multiset of rows, column names included."""
    cols, got = rows_of(df)
    exp_cols, exp = duckdb_rows(sql, tables)
    assert cols == exp_cols
    exp = [tuple(normalize(v) for v in r) for r in exp]
    assert sorted(got, key=_key) == sorted(exp, key=_key)
