"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

LANDED = ("watchlist", "feeds", "quotes", "price_bars", "feed_payloads", "article_pages",
          "filing_index", "filing_files")


def norm(v, digits: int = 6):
    """A comparable form of a value: rounded floats, NaN as text, UTC timestamps, tuples."""
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def sql_rows(con, sql: str, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return sorted((tuple(norm(r[names.index(c)]) for c in cols) for r in res.fetchall()), key=repr)
