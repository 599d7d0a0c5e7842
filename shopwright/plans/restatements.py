"""Monthly revenue as it stood at past closings, computed in one pass over the feeds.

A closing knows only the rows landed before it, so which copy of a repeated
line or return counts as the first, and how many returned units a line has, is
decided anew at each one. Instead of building the fact once per closing, every
line carries the closings at which it is the first of its id, every order the
first closing that knows it, and every line's returns one total per closing.
Closings are numbered from 0; the number after the last one stands for today.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.dates import year_month
from shopwright.operators.validation import FIRST, REASON
from shopwright.plans import cleaning
from shopwright.plans.fact import capped_returns, sales_measures


def first_closing(closings: Sequence[dt.date]) -> Column:
    """Number of the first closing after a row landed; a row without landing time is known today only."""
    starts = F.array(*[F.lit(dt.datetime(c.year, c.month, c.day, tzinfo=dt.timezone.utc)) for c in closings])
    landed = F.size(F.filter(starts, lambda c: c <= F.col("received_at")))
    return F.when(F.col("received_at").isNull(), F.lit(len(closings))).otherwise(landed)


def mark_first_at_closings(df: DataFrame, key: str, closings: Sequence[dt.date]) -> DataFrame:
    """Add ``_at``, the closings at which a row is the first of its ``key``, and whether there is any.

    As with the plain first-of-key rule, the first positions come from an
    aggregation and are joined back on the unique line position.
    """
    known, today = first_closing(closings), len(closings)
    firsts = df.groupBy(key).agg(
        F.array(*[F.min(F.when(known <= k, F.col("line_no"))) for k in range(today + 1)]).alias("_firsts")
    )
    placed = firsts.select("_firsts", F.explode(F.array_distinct(F.array_compact("_firsts"))).alias("line_no"))
    numbers = F.sequence(F.lit(0), F.lit(today))
    placed = placed.select(
        "line_no", F.filter(numbers, lambda k: F.get("_firsts", k) == F.col("line_no")).alias("_at")
    )
    return df.join(placed, "line_no", "left").withColumn(FIRST, F.col("_at").isNotNull())


def revenue_restatements(feeds: dict[str, DataFrame], products: DataFrame, closings: Sequence[dt.date]) -> DataFrame:
    """Net revenue per closing (00:00 UTC of its day) and month of sale, beside the month's figure today.

    ``feeds`` are the raw feeds and ``products`` the cleaned catalogue, which is
    taken as complete at every closing. Months without sales at a closing have
    no row for it.
    """
    today = len(closings)

    def mark(df: DataFrame, key: str) -> DataFrame:
        return mark_first_at_closings(df, key, closings)

    now = F.current_timestamp()
    kept = F.col(REASON).isNull()
    items = cleaning.clean_order_items(feeds["order_items"], products, now, mark).tagged.where(kept)
    returns = cleaning.clean_returns(feeds["returns"], None, now, mark).tagged.where(kept)
    orders = cleaning.clean_orders(feeds["orders"], now).rows.where(F.col("status") == "completed")
    returned = returns.groupBy("order_item_id").agg(
        F.array(
            *[F.sum(F.when(F.array_contains("_at", k), F.col("qty_returned"))) for k in range(today + 1)]
        ).alias("_returned")
    )
    lines = (
        items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct", "_at")
        .join(orders.select("order_id", "order_date", first_closing(closings).alias("_known")), "order_id")
        .join(products.select("product_id"), "product_id", "left")  # repeated products repeat their lines
        .join(returned, "order_item_id", "left")
        .withColumn("_closing", F.explode(F.filter("_at", lambda k: k >= F.col("_known"))))
        .withColumn("qty_returned", capped_returns(F.get("_returned", F.col("_closing")), F.col("quantity")))
        .withColumn("unit_cost", F.lit(0).cast("decimal(14,4)"))
    )
    months = (
        sales_measures(lines)
        .groupBy("_closing", year_month("order_date").alias("year_month"))
        .agg(F.sum("net_after_returns").cast("decimal(38,11)").alias("net_revenue"))
    )
    # One row per closing and month.
    final = F.max(F.when(F.col("_closing") == today, F.col("net_revenue"))).over(Window.partitionBy("year_month"))
    return (
        months.withColumn("final_net_revenue", final)
        .where(F.col("_closing") < today)
        .select(
            F.get(F.array(*[F.lit(c) for c in closings]), F.col("_closing")).alias("closing_date"),
            "year_month",
            "net_revenue",
            "final_net_revenue",
        )
    )
