"""Shared fixtures: one local Spark session, the data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from touchback.session import build_session
from touchback.sources.schemas import TABLES

TABLE_NAMES = tuple(TABLES)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "touchback-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture
def scratch() -> str:
    """A new empty folder for one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_query(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every landed table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)) or getattr(value, "ndim", 0) == 1:
        return tuple(_norm(v) for v in list(value))
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if pd.isna(value) if not isinstance(value, (str, bytes)) else False:
        return None
    return value


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                           for v in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None, rel_tol=1e-6):
    """Compare a Spark result with an expected pandas frame as multisets of rows."""
    columns = list(columns or spark_df.columns)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for gv, wv, name in zip(g, w, columns):
            if isinstance(gv, float) or isinstance(wv, float):
                assert gv is not None and wv is not None, f"{name}: {g} vs {w}"
                assert math.isclose(float(gv), float(wv), rel_tol=rel_tol, abs_tol=1e-6), \
                    f"{name}: {g} vs {w}"
            else:
                assert gv == wv, f"{name}: {g} vs {w}"
