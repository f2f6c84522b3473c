"""Shared fixtures: one local Spark session and helpers to compare results."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os
from decimal import Decimal

import duckdb
import pytest

from riskatlas.session import build_session, checkpoint_root
from riskatlas.sources.tables import SCHEMAS


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd copy)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="riskatlas-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every delivered table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("d", v.isoformat())
    return ("s", v)


def _key(row):
    return tuple((x is None, "" if x is None else repr(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) != len(b):
            return False
        if a and a[0] == "n" and b[0] == "n" and len(a) == 2:
            x, y = a[1], b[1]
            return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
        return all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list, expected: list, ordered: bool = False):
    """Compare two row lists as multisets (or in order), numbers with a tolerance."""
    g = [_norm(tuple(r)) for r in got]
    e = [_norm(tuple(r)) for r in expected]
    assert len(g) == len(e), f"row counts differ: {len(g)} vs {len(e)}"
    if not ordered:
        g = sorted(g, key=_key)
        e = sorted(e, key=_key)
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
