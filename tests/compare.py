"""Row-set comparison of a Spark result with a DuckDB result (order-free, float-tolerant)."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd

TABLES = ["yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "payment_types", "feed_messages",
          "trip_messages", "api_responses", "retry_control", "dead_letter_lake", "customer_snapshots"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records):
    out = [tuple(_norm(v) for v in rec) for rec in records]
    return sorted(out, key=lambda r: tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in r))


def _same(x, y):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6)
    return x == y


def duck_result(con, sql: str):
    """(column names, rows) of a DuckDB query as plain Python values."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, expected):
    cols, records = expected
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    a = rows_of([tuple(r) for r in spark_df.collect()])
    b = rows_of(records)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
