"""Run a DuckDB statement over the landed tables of a folder and compare result sets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ("customers_raw", "customer_changes_raw", "products_raw", "orders_raw", "order_items_raw", "returns_raw")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return Decimal(repr(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(got: list[tuple], want: list[tuple], tolerance: Decimal = Decimal(0)) -> None:
    """Equal as multisets; numbers may differ by ``tolerance`` (for ratios rounded from doubles)."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    if tolerance == 0:
        mismatches = [(a, b) for a, b in zip(g, w) if a != b]
        assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
        return
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, Decimal) and isinstance(y, Decimal):
                assert abs(x - y) <= tolerance, (a, b)
            else:
                assert x == y, (a, b)
