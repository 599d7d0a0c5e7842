"""A tiny hand-made shop whose every row exercises one cleaning or modelling rule.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopwright.sources.feeds import FEEDS

LANDED = dt.datetime(2024, 8, 1, 12, 0, 0)

CUSTOMERS = [
    ("C1", " jean-pierre o'NEIL ", "jp@example.test", "FRANCE", "particulier", "03/04/2023"),
    ("C2", "ÉLODIE martin", "", " belgique", "PRO", "25/12/2023"),
    ("C1", "Duplicate Row", "dup@example.test", "France", "Premium", "01/01/2023"),
    ("C3", "Bad Date", "c3@example.test", "France", "Pro", "31/02/2023"),
    ("C3", "Good Twin", "c3@example.test", "France", "Pro", "01/02/2023"),
]
CUSTOMER_CHANGES = [
    ("C1", "2024-08-01", "premium"),
    ("C2", "2024-07-15", "particulier"),
    ("C2", "2024-07-15", "PREMIUM"),
    ("C2", "never", "pro"),
    ("C9", "2024-07-10", "pro"),
]
PRODUCTS = [
    ("P1", None, " Jardin ", "6", "10"),
    ("P2", None, "", "unknown", "20"),
    ("P3", None, "Jardin", "5", ""),
]
ORDERS = [
    ("O1", "C1", "2024-07-31", " Completed ", "WEB"),
    ("O2", "C1", "2024-08-01", "completed", "mobile"),
    ("O3", "C2", "2024-07-15", "COMPLETED", "web"),
    ("O4", "C2", "2024-10-02", "completed", "web"),
    ("O5", "C2", "2024-10-05", "cancelled", "web"),
    ("", "C1", "2024-07-20", "completed", "web"),
    ("O6", "C1", "not a date", "completed", "web"),
]
ORDER_ITEMS = [
    ("I1", "O1", "P1", "4", "10", "0.1"),
    ("I2", "O1", "P2", "1", "", ""),
    ("I3", "O2", "P1", "2", "12", "0"),
    ("I4", "O3", "P2", "3", "20", "0.25"),
    ("I5", "O4", "P1", "5", "10", "0"),
    ("I1", "O1", "P1", "9", "10", "0"),
    ("I6", "O2", "P1", "0", "10", "0"),
    ("I7", "O2", "P3", "1", "10", "0"),
    ("I8", "O5", "P1", "1", "10", "0"),
    ("I9", "O6", "P1", "1", "10", "0"),
]
RETURNS = [
    ("R1", "I1", "1", "2024-08-10"),
    ("R2", "I3", "1", "2024-08-05"),
    ("R3", "I3", "2", "2024-08-06"),
    ("R1", "I1", "3", "2024-08-11"),
    ("R4", "I4", "x", "2024-08-01"),
    ("R5", "I7", "1", "2024-08-03"),
    ("R6", "I4", "1", "never"),
]

ROWS = {
    "customers": CUSTOMERS,
    "customer_changes": CUSTOMER_CHANGES,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "returns": RETURNS,
}


def feed_frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    feed = FEEDS[name]
    out = []
    for i, r in enumerate(rows):
        row = (*r, i)
        if feed.timed:
            row = (*row, LANDED)
        out.append(row)
    return spark.createDataFrame(out, feed.schema)


def golden_feeds(spark: SparkSession, **overrides: list[tuple]) -> dict[str, DataFrame]:
    rows = {**ROWS, **overrides}
    return {name: feed_frame(spark, name, r) for name, r in rows.items()}
