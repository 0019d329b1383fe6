"""Shared fixtures: one local Spark session, the sample-table folders, and a
helper that compares a DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from forecourt.config import build_session

TABLES = ["stations", "fuel_sales", "store_sales", "inventory", "fuel_inventory",
          "dashboard_metrics", "products", "market_bases"]


def data_dir(scale: str) -> str:
    """Folder of the sample tables at a scale ('sf0.001', 'sf0.01', 'sf0.1' or 'odd')."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "forecourt-tests", shuffle_partitions=8)
    scratch = tempfile.mkdtemp(prefix="forecourt-tests-")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return data_dir("odd")


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9e}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches_sql(df, root: str, sql: str, ordered: bool = False):
    """Compare a DataFrame with a DuckDB query over the raw tables of ``root``."""
    got = rows_of(df)
    want = [tuple(_norm(v) for v in r) for r in duck(root).execute(sql).fetchall()]
    assert len(df.columns) == len(duck(root).execute(sql).description)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n duckdb {w}"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
