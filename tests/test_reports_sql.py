"""Every report with a SQL twin returns what DuckDB computes from the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from cellscope import entrypoints
from cellscope.operators import customers, explore, gate, history, movement, network, quality, star, watch
from cellscope.sources.tables import TABLES

MODULES = (network, customers, explore, quality, gate, star, watch, history, movement)
IGNORED = {"load_ts", "quarantine_ts"}


def twins():
    out = {}
    for name in dir(entrypoints):
        if name.startswith("_") or not callable(getattr(entrypoints, name)):
            continue
        for module in MODULES:
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql:
                out[name] = sql
    return out


TWINS = twins()


def norm(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    return value


@pytest.fixture(scope="module")
def duck(medium):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(medium, table)}.parquet')")
    yield con
    con.close()


def test_most_reports_have_a_twin():
    assert len(TWINS) >= 50


@pytest.mark.parametrize("name", sorted(TWINS))
def test_report_matches_sql(spark, medium, duck, name):
    df = getattr(entrypoints, name)(spark, medium)
    result = duck.execute(TWINS[name])
    columns = [c[0] for c in result.description]
    assert df.columns == columns
    keep = [i for i, c in enumerate(columns) if c not in IGNORED]
    got = sorted(repr(tuple(norm(r[i]) for i in keep)) for r in df.collect())
    want = sorted(repr(tuple(norm(r[i]) for i in keep)) for r in result.fetchall())
    assert got == want
