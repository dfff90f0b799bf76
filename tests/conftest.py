"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd is given by TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tessera.session import build_session, checkpoint_dir


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str = "sf0.01") -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app="tessera-tests")
    checkpoint_dir(s)
    yield s
    s.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "replace") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, sql: str, folder: str, rel: float = 1e-6):
    """The Spark result equals the DuckDB result as a multiset of rows, floats within ``rel``."""
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert list(df.columns) == names, (df.columns, names)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    key = lambda r: tuple((x is None, str(_norm(x, 6))) for x in r)
    g = sorted((tuple(_norm(x, 12) for x in r) for r in got), key=key)
    e = sorted((tuple(_norm(x, 12) for x in r) for r in expected), key=key)
    bad = [(a, b) for a, b in zip(g, e) if not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, bad[:5]
