"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import importlib
import inspect
import math

import duckdb
import pandas as pd

TABLES = ["devices", "sensors", "devicedata", "sensordata", "published"]
MODULES = ["basics", "readings", "cleaning", "rollups", "audits", "publishing", "streams", "probes", "analysis"]


def queries_with_sql():
    """(name, function, sql) for every query function that has a <NAME>_SQL statement beside it."""
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"siltwave.queries.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, name.upper() + "_SQL", None)
            if sql is not None and fn.__module__ == mod.__name__:
                out.append((name, fn, sql))
    return sorted(out, key=lambda x: x[0])


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def canon(df: pd.DataFrame, cols):
    rows = [tuple(_norm(x) for x in r) for r in df[cols].itertuples(index=False)]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def compare(spark, folder, fn, sql):
    got = fn(spark, folder).toPandas()
    want = duck(folder).execute(sql).df()
    cols = list(got.columns)
    assert set(cols) <= set(want.columns), (cols, list(want.columns))
    a, b = canon(got, cols), canon(want, cols)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"rows {len(a)} vs {len(b)}; spark only {list(sa - sb)[:3]}; sql only {list(sb - sa)[:3]}")
