"""Comparing a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb

BUSINESS_TABLES = [
    "status_catalog", "unit", "item", "city", "shopper", "employee", "placed_order",
    "order_item", "order_status", "delivery", "box", "item_in_box",
]


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches_sql(df, sql: str, folder: str):
    """The Spark DataFrame ``df`` holds the same bag of rows, with the same column names, as
    ``sql`` run by DuckDB over ``folder``."""
    cols, expected = duck_rows(sql, folder)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    a, b = normalise(got), normalise(expected)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b, [x for x in zip(a, b) if x[0] != x[1]][:5]
