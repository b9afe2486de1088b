"""Comparing a Spark result with a DuckDB result row by row, order-free."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("purchases", "commission_lists", "participant_lists", "price_details", "country_codes", "ad_insights",
          "media_items", "media_details", "account_metrics", "follower_counts", "audience_breakdowns")


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, int):
        return ("d", Decimal(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, base_dir: str, sql: str, float_tol: float = 1e-6):
    cols, expected = duckdb_rows(base_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = normalized(spark_df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "f" and b[0] == "f":
                assert a[1] is not None and b[1] is not None and math.isclose(a[1], b[1], rel_tol=float_tol,
                                                                              abs_tol=1e-9), (g, w)
            elif isinstance(a, tuple) and isinstance(b, tuple) and a and b and {a[0], b[0]} == {"f", "d"}:
                assert math.isclose(float(a[1]), float(b[1]), rel_tol=float_tol), (g, w)
            else:
                assert a == b, (g, w)
