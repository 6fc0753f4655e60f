"""Row-set comparison of a Spark result with DuckDB running reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

TABLES = ("codes", "clubs", "divisions", "bridges", "people", "memberships", "club_members",
          "checkins", "club_events", "event_divisions", "event_attendance", "api_requests", "membership_changes",
          "request_sessions")


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5):
    """Return a description of the differences, or None when the rows agree."""
    cols, expected = duck_rows(tables_dir, sql)
    got_rows = spark_df.collect()
    got = Counter(tuple(norm(r[c]) for c in cols) for r in got_rows)
    want = Counter(tuple(norm(r) for r in row) for row in expected)
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (f"spark {sum(got.values())} rows, duckdb {sum(want.values())} rows; "
            f"only in spark: {extra}; only in duckdb: {missing}")
