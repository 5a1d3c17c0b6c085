"""Running expected-result SQL in DuckDB and comparing its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = ("measurements", "series", "start_params", "published_models", "value_lines", "folder_requests", "folder_models", "density_rows", "gamma_rows")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, key: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    """Assert that ``spark_df`` and the SQL give the same rows, matched by ``key``."""
    cols, drows = duck_rows(tables_dir, sql)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    kidx = [cols.index(k) for k in key]
    skeys = {tuple(r[i] for i in kidx): r for r in srows}
    dkeys = {tuple(r[i] for i in kidx): r for r in drows}
    assert len(skeys) == len(srows), "duplicate keys in the Spark result"
    assert len(dkeys) == len(drows), "duplicate keys in the SQL result"
    assert set(skeys) == set(dkeys), (sorted(set(skeys) - set(dkeys))[:5], sorted(set(dkeys) - set(skeys))[:5])
    bad = []
    for k, sr in skeys.items():
        dr = dkeys[k]
        for c, a, b in zip(cols, sr, dr):
            if not close(a, b, rel, abs_):
                bad.append((k, c, a, b))
    assert not bad, bad[:10]
