"""Each batch plan equals its DuckDB reference SQL (eventflow/plans/sql)."""

import collections
import datetime as dt

import duckdb
import pytest

from tables import folder
from eventflow.plans import (
    approx,
    archive,
    ledger,
    lateness,
    log,
    orders,
    outputs,
    publish,
    quality,
    repair,
    state,
    unified,
)
from eventflow.plans.reference_sql import reference_sql

TABLES = ("order_messages", "archived_event_lines", "order_state", "checkpoint_offsets")
MODULES = (quality, orders, lateness, log, approx, state, archive, outputs, publish, ledger, unified)
SQL = reference_sql()


def plan(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, bytearray):
        return bytes(v)
    return v


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def con(request):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder(request.param)}/{t}.parquet')")
    return folder(request.param), c


@pytest.mark.parametrize("name", sorted(SQL))
def test_plan_equals_reference_sql(spark, con, name):
    path, c = con
    rel = c.sql(SQL[name])
    expected = collections.Counter(tuple(norm(v) for v in r) for r in rel.fetchall())
    df = plan(name)(spark, path)
    assert [x.lower() for x in df.columns] == [x.lower() for x in rel.columns]
    got = collections.Counter(tuple(norm(v) for v in r) for r in df.collect())
    assert got == expected
