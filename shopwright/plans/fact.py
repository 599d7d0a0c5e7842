"""The sales fact: one row per line of a completed order, with six money measures.

Measures (exact decimals, never rounded):

* ``gross_amount`` = quantity x unit price; ``net_amount`` = gross x (1 - discount)
* ``returned_amount`` = returned quantity x unit price (returns are refunded
  without the discount)
* ``net_after_returns`` = net - returned; ``total_cost`` = ordered quantity x
  unit cost (an unknown cost counts as zero); ``margin`` = net after returns - cost

Returns belong to the order's day whatever their own date: they are summed
per line, truncated toward zero, capped at the ordered quantity and truncated
again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from shopwright.operators.joins import join_point_in_time
from shopwright.session import stored_aside

MEASURE = DecimalType(38, 11)

FACT_SCHEMA = StructType(
    [
        StructField("order_item_id", StringType()),
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("customer_sk", LongType()),
        StructField("segment_at_order", StringType()),
        StructField("product_id", StringType()),
        StructField("order_date", DateType()),
        StructField("channel", StringType()),
        StructField("quantity", DecimalType(12, 3)),
        StructField("qty_returned", LongType()),
        StructField("discount_pct", DecimalType(7, 4)),
        StructField("unit_price", DecimalType(14, 4)),
        StructField("unit_cost", DecimalType(14, 4)),
        StructField("gross_amount", MEASURE),
        StructField("net_amount", MEASURE),
        StructField("returned_amount", MEASURE),
        StructField("net_after_returns", MEASURE),
        StructField("total_cost", MEASURE),
        StructField("margin", MEASURE),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)
# The columns that :func:`sales_measures` works the others out from.
SOLD_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields if f.dataType != MEASURE)


def returns_per_line(returns: DataFrame) -> DataFrame:
    """Per order line of the cleaned returns: count, exact total, first and last return day.

    Totals are neither capped nor truncated.
    """
    return returns.groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("return_count"),
        F.sum("qty_returned").cast(DecimalType(38, 3)).alias("qty_returned_total"),
        F.min("return_date").alias("first_return_date"),
        F.max("return_date").alias("last_return_date"),
    )


def capped_returns(total: Column, quantity: Column) -> Column:
    """Returned units of a line: total (0 if none) truncated, capped at the quantity, truncated."""
    truncated = F.coalesce(total, F.lit(0)).cast("long")
    return F.least(truncated.cast(DecimalType(20, 0)), quantity).cast("long")


def sales_measures(df: DataFrame) -> DataFrame:
    """Add the six measures from quantity, unit price, discount, returned units and unit cost.

    Intermediate decimal types are chosen so that no fraction digit is lost.
    """
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount_pct")
    gross = q * p
    net = gross * (F.lit(1).cast(DecimalType(1, 0)) - d)
    returned = F.col("qty_returned").cast(DecimalType(12, 0)) * p
    after = net - returned
    cost = q * F.col("unit_cost")
    return df.withColumns(
        {
            "gross_amount": gross.cast(MEASURE),
            "net_amount": net.cast(MEASURE),
            "returned_amount": returned.cast(MEASURE),
            "net_after_returns": after.cast(MEASURE),
            "total_cost": cost.cast(MEASURE),
            "margin": (after - cost).cast(MEASURE),
        }
    )


def quarter_start(day: dt.date) -> dt.date:
    """First day of the calendar quarter of ``day``."""
    return dt.date(day.year, day.month - (day.month - 1) % 3, 1)


def _with_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    return lines.join(returns_per_line(returns).select("order_item_id", "qty_returned_total"), "order_item_id", "left")


def sold_orders(
    orders: DataFrame, dim_customer: DataFrame, quarters: DataFrame, days: tuple[dt.date, dt.date] | None = None, few: bool = False
) -> DataFrame:
    """Completed orders, optionally only those dated within ``days``, with the customer version valid on their date.

    ``quarters`` are those with orders; for ``few`` days they follow from the days.
    """
    completed = orders.filter(F.col("status") == "completed")
    if days is not None:
        completed = completed.filter(F.col("order_date").between(F.lit(days[0]), F.lit(days[1])))
        first = quarter_start(days[0])
        if few:
            span = F.sequence(F.lit(first), F.lit(days[1]), F.expr("interval 3 months"))
            quarters = orders.sparkSession.range(1).select(span)
        else:
            quarters = quarters.select(F.filter("quarters", lambda q: q.between(F.lit(first), F.lit(days[1]))))
    versions = dim_customer.select(
        "customer_id", "valid_from", "valid_to", "customer_sk",
        F.col("segment").alias("segment_at_order"),
        F.col("country").alias("_country"), F.col("signup_date").alias("_signup_date"),
    )
    return join_point_in_time(
        completed.select("order_id", "customer_id", "order_date", "channel"), versions, "customer_id", "order_date", quarters,
        take=["customer_sk", "segment_at_order", "_country", "_signup_date"],
    )


def sold_lines(
    items: DataFrame | None,
    orders: DataFrame,
    products: DataFrame,
    returns: DataFrame,
    dim_customer: DataFrame,
    quarters: DataFrame,
    days: tuple[dt.date, dt.date] | None = None,
    items_of: Callable[[DataFrame], DataFrame] | None = None,
    some: bool = False,
    clean: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Lines of completed orders without the measures, optionally only those dated within ``days``.

    Every cleaned line is paired with each completed cleaned order of its id
    and each catalogue row of its product, so repeated orders or products
    multiply lines, and lines of unknown orders vanish. The customer version is
    the one valid on the order date. Besides ``SOLD_COLUMNS`` the result
    carries ``_country`` and ``_signup_date`` for reports. ``quarters`` are those
    with orders. ``returns`` may be the cleaned returns or returns checked by
    every rule but the parent-line one: the join to cleaned lines makes both
    give the same fact. ``items_of`` suits short spans of days: it finds the items of the
    orders, which are stored first, and only the returns of those lines are totalled.
    ``some`` suits a caller that keeps a small part of the days: lines meet their orders
    before their products, so that the others are left behind sooner.
    With ``clean`` the ``items`` are the first delivered line of every id, lying together
    by id; it finishes cleaning those that were sold.
    """
    # Orders look up the customer's version before they meet their lines, which are more and wider.
    sold = sold_orders(orders, dim_customer, quarters, days, items_of is not None)
    if items_of:
        sold = stored_aside(sold, "sold-orders")
        lines = stored_aside(items_of(sold).join(sold, "order_id"), "sold-lines")
        lines = _with_returns(lines, returns.join(lines.select("order_item_id").distinct(), "order_item_id", "left_semi"))
    elif clean:
        lines = _with_returns(items, returns)
        lines = lines.join(sold, "order_id") if some else lines
    else:  # lines of other orders are not moved again
        lines = _with_returns(items.join(sold, "order_id"), returns)
    lines = _with_values(clean(lines) if clean else lines, products)
    if clean and not (items_of or some):  # lines that lie together by order take less room when they are moved on
        lines = lines.join(sold, "order_id")
    return lines.select(*SOLD_COLUMNS, "_country", "_signup_date")


def _with_values(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the unit cost and the returned units to cleaned lines with their total of returns."""
    return lines.join(products.select("product_id", "unit_cost"), "product_id", "left").withColumns(
        {
            "unit_cost": F.coalesce("unit_cost", F.lit(0).cast(DecimalType(14, 4))),
            "qty_returned": capped_returns(F.col("qty_returned_total"), F.col("quantity")),
        }
    )


def valued_lines(items: DataFrame, products: DataFrame, returns: DataFrame) -> DataFrame:
    """Cleaned lines with all that the fact takes from elsewhere than their order: returned units and unit cost.

    Stored once, they serve any number of loads (:func:`sold_valued_lines`).
    """
    lines = _with_values(_with_returns(items, returns), products)
    return lines.select(
        "order_item_id", "order_id", "product_id", "quantity", "qty_returned", "discount_pct", "unit_price", "unit_cost"
    )


def sold_valued_lines(
    lines: DataFrame, orders: DataFrame, dim_customer: DataFrame, quarters: DataFrame, days: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """The result of :func:`sold_lines` from stored :func:`valued_lines`."""
    sold = sold_orders(orders, dim_customer, quarters, days)
    return lines.join(sold, "order_id").select(*SOLD_COLUMNS, "_country", "_signup_date")


def fct_sales(lines: DataFrame) -> DataFrame:
    """Project wide fact lines onto the published fact columns."""
    return lines.select(*FACT_COLUMNS)
