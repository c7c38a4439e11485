"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import datetime as dt
import glob
import importlib
import math
import os
from decimal import Decimal

import duckdb
import pytest

from hostpulse.plans.sql import reference_sql

from conftest import data_dir

_MODULES = ["hostpulse.plans.reports", "hostpulse.plans.messages", "hostpulse.plans.quality", "hostpulse.plans.rollups",
            "hostpulse.plans.alert_analytics", "hostpulse.plans.dated", "hostpulse.plans.models", "hostpulse.streaming.jobs"]


def job(name):
    for m in _MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return ("s", v)


def _same(a, b):
    if a[0] == "n" and b[0] == "n" and a[1] is not None and b[1] is not None:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((x[0], "" if x[1] is None else str(x[1])) for x in row)


def compare(spark_rows, duck_rows):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), (x, y)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, name, scale):
    folder = os.path.join(os.path.dirname(data_dir("sf0.01")), scale)
    expected = duck(folder).sql(reference_sql()[name]).fetchall()
    got = [tuple(r) for r in job(name)(spark, folder).collect()]
    compare(got, expected)
