"""Reports over the cleaned feeds, the dimensions and the sales fact.

Each function takes DataFrames and returns a DataFrame; all grouping is
partial-then-final aggregation, and windows are only partitioned by keys
whose groups stay small (one row per product, month or customer-month).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from shopwright.functions.dates import parse_date, utc_date, year_month
from shopwright.functions.money import pct, round_money, rounded_ratio
from shopwright.functions.numbers import parse_decimal
from shopwright.functions.text import lower_clean, null_tokens, title_case
from shopwright.operators.ordered import next_in_key
from shopwright.operators.validation import find_orphans, union_all
from shopwright.plans.cleaning import MONEY, QUANTITY, RATE
from shopwright.plans.fact import returns_per_line
from shopwright.plans.mart import category_lines
from shopwright.session import shared_dir

SUM_MONEY = DecimalType(38, 11)
SUM_QTY = DecimalType(38, 3)


def _money(c: str) -> F.Column:
    return F.sum(c).cast(SUM_MONEY)


# Feed-level views -----------------------------------------------------------

DATE_COLUMNS = (
    ("orders", "order_date", False),
    ("customers", "signup_date", True),
    ("customer_changes", "change_date", False),
    ("returns", "return_date", False),
)


def normalized_dates(feeds: dict[str, DataFrame]) -> DataFrame:
    """Raw and parsed date text of every row of the four dated feeds."""
    return union_all(
        [
            feeds[source].select(
                F.lit(source).alias("source"),
                "line_no",
                F.col(column).alias("raw_text"),
                parse_date(column, day_first=day_first).alias("parsed"),
            )
            for source, column, day_first in DATE_COLUMNS
        ]
    )


def title_case_names(customers_raw: DataFrame) -> DataFrame:
    """Raw and cleaned customer names side by side."""
    return customers_raw.select(
        "line_no", F.col("full_name").alias("full_name_raw"), title_case("full_name").alias("full_name_clean")
    )


def parsed_amounts(items_raw: DataFrame) -> DataFrame:
    """Quantity, price and discount text of order lines read as decimals, without defaults."""
    return items_raw.select(
        "line_no",
        parse_decimal("quantity", *QUANTITY).alias("quantity"),
        parse_decimal("unit_price", *MONEY).alias("unit_price"),
        parse_decimal("discount_pct", *RATE).alias("discount_pct"),
    )


def first_lines(items_raw: DataFrame) -> DataFrame:
    """First line of each order line id in feed order, with the number of copies."""
    firsts = items_raw.groupBy("order_item_id").agg(
        F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies")
    )
    return firsts.join(items_raw.select("line_no", "quantity"), "line_no").select(
        "order_item_id", "line_no", "quantity", "copies"
    )


def reject_summary(rejects: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per source and reason, with the feed's size and the share rejected."""
    sizes = union_all(
        [f.agg(F.count(F.lit(1)).alias("input_rows")).select(F.lit(n).alias("source"), "input_rows")
         for n, f in feeds.items()]
    )
    counts = rejects.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
    return counts.join(F.broadcast(sizes), "source").select(
        "source", "reason", "rejected_rows", "input_rows",
        pct("rejected_rows", "input_rows", 2).cast(DecimalType(7, 2)).alias("reject_pct"),
    )


def orphan_report(items: DataFrame, orders: DataFrame, customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Cleaned rows whose parent key is missing, where no cleaner rejects them.

    Child rows are counted per key before the join, so a key on a large share
    of the rows (a guest account) is one row there.
    """

    def orphans(relation: str, child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
        keys = parent.select(F.col(parent_key).alias("_parent")).distinct().withColumn("_found", F.lit(True))
        per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        joined = per_key.join(keys, F.col(key) == F.col("_parent"), "left")
        return joined.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
        ).select(F.lit(relation).alias("relation"), "child_rows", "orphan_rows")

    return union_all(
        [
            orphans("order_items.order_id", items, "order_id", orders, "order_id"),
            orphans("orders.customer_id", orders, "customer_id", customers, "customer_id"),
            orphans("customer_changes.customer_id", changes, "customer_id", customers, "customer_id"),
        ]
    )


def product_key_collisions(products: DataFrame, items: DataFrame) -> DataFrame:
    """Product ids with several catalogue rows, their price range and their order lines."""
    repeated = (
        products.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("list_price").alias("min_list_price"),
            F.max("list_price").alias("max_list_price"),
        )
        .filter(F.col("copies") >= 2)
    )
    lines = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("order_lines"))
    return repeated.join(lines, "product_id", "left").select(
        "product_id", "copies", "min_list_price", "max_list_price",
        F.coalesce(F.col("order_lines"), F.lit(0)).cast(LongType()).alias("order_lines"),
    )


def returns_summary(returns: DataFrame) -> DataFrame:
    """Per returned order line: count, uncapped total, first and last return day."""
    return returns_per_line(returns)


def has_new_data(dim_date: DataFrame, orders: DataFrame) -> DataFrame:
    """Per calendar day, whether a completed cleaned order exists on it."""
    active = orders.filter(F.col("status") == "completed").select("order_date").distinct()
    return dim_date.select("order_date").join(active.withColumn("_hit", F.lit(True)), "order_date", "left").select(
        "order_date", F.coalesce(F.col("_hit"), F.lit(False)).alias("has_new_data")
    )


def late_arrivals(orders: DataFrame) -> DataFrame:
    """Per order day: completed orders, those landing over a day late, and the worst delay."""
    delay = F.datediff(utc_date("received_at"), F.col("order_date"))
    return (
        orders.filter(F.col("status") == "completed")
        .withColumn("_delay", delay)
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("_delay") > 1).alias("late_orders"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Cleaned orders per day and status."""
    return orders.groupBy("order_date", "status").agg(F.count(F.lit(1)).alias("orders"))


def returns_by_return_month(returns: DataFrame, items: DataFrame) -> DataFrame:
    """Returned units and refunds (undiscounted) by the month of the return."""
    prices = items.select("order_item_id", "unit_price")
    return (
        returns.join(prices, "order_item_id", "left")
        .groupBy(year_month("return_date").alias("return_month"))
        .agg(
            F.count(F.lit(1)).alias("returns"),
            F.sum("qty_returned").cast(SUM_QTY).alias("qty_returned"),
            F.sum(F.col("qty_returned") * F.col("unit_price")).cast(DecimalType(38, 7)).alias("refund_value"),
        )
    )


# Customer dimension views -------------------------------------------------------


def snapshot_as_of(dim: DataFrame, ds: dt.date) -> DataFrame:
    """Versions valid on ``ds``, both bounds included."""
    return dim.filter(F.lit(ds).between(F.col("valid_from"), F.col("valid_to"))).select(
        "customer_sk", "customer_id", "segment", "is_current"
    )


def segment_transitions(versions: DataFrame) -> DataFrame:
    """Consecutive version pairs per month of the newer version, from segment to segment.

    ``versions`` carries the version-order columns ``_kind`` and ``_change_pos``.
    Each version is paired with the next one of its customer.
    """
    pairs = next_in_key(versions, "customer_id", ["_kind", "valid_from", "_change_pos"], ["segment", "valid_from", "_kind"])
    return (
        pairs.filter(F.col("next__kind").isNotNull())
        .groupBy(
            year_month("next_valid_from").alias("month"),
            F.col("segment").alias("from_segment"),
            F.col("next_segment").alias("to_segment"),
        )
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def current_segment_counts(dim: DataFrame) -> DataFrame:
    """Customers per segment among current versions."""
    return dim.filter(F.col("is_current") == 1).groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


# Fact reports ------------------------------------------------------------------


def daily_sales(fct: DataFrame) -> DataFrame:
    return fct.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast(SUM_QTY).alias("qty_sold"),
        _money("net_after_returns").alias("net_revenue"),
        _money("margin").alias("margin"),
    )


def category_monthly_revenue(fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    return (
        category_lines(fct, dim_product)
        .groupBy(year_month("order_date").alias("year_month"), "category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _money("net_after_returns").alias("net_revenue"),
            _money("margin").alias("margin"),
        )
    )


def channel_revenue(fct: DataFrame) -> DataFrame:
    per = fct.groupBy("channel").agg(
        F.count_distinct("order_id").alias("order_count"), _money("net_after_returns").alias("net_revenue")
    )
    return per.withColumn("avg_basket", rounded_ratio("net_revenue", "order_count", 2))


def country_revenue(wide_fact: DataFrame) -> DataFrame:
    """Per customer country at order time; lines without a customer version fall under null."""
    return wide_fact.groupBy(F.col("_country").alias("country")).agg(
        F.count_distinct(F.when(F.col("customer_sk").isNotNull(), F.col("customer_id"))).alias("customers"),
        F.count_distinct("order_id").alias("order_count"),
        _money("net_after_returns").alias("net_revenue"),
    )


def top_products_by_margin(fct: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest total margin (ties by id), ranked 1..n."""
    per = fct.groupBy("product_id").agg(
        _money("margin").alias("margin"), F.sum("quantity").cast(SUM_QTY).alias("qty_sold")
    )
    top = per.orderBy(F.desc("margin"), F.asc("product_id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("margin"), F.asc("product_id"))).cast("int").alias("rank"),
        "product_id", "margin", "qty_sold",
    )


def product_categories(products: DataFrame) -> DataFrame:
    """Category of each product id from its earliest catalogue line."""
    return products.groupBy("product_id").agg(F.min_by("category", "line_no").alias("category"))


def top_products_per_category(fct: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` products with the highest net revenue in each category (ties by id).

    One row per product reaches the window, so a category's group is bounded
    by the catalogue, not by the fact.
    """
    per = fct.groupBy("product_id").agg(_money("net_after_returns").alias("net_revenue"))
    per = per.join(product_categories(products), "product_id", "left")
    ranked = per.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("category").orderBy(F.desc("net_revenue"), F.asc("product_id"))),
    )
    return ranked.filter(F.col("rank") <= n).select("category", F.col("rank").cast("int"), "product_id", "net_revenue")


def return_lag_by_category(fct: DataFrame, returns: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: returns of sold lines and days from order to return.

    Each return of a line in the fact counts once, against the line's earliest
    order day in the fact.
    """
    lines = fct.groupBy("order_item_id").agg(F.min("order_date").alias("order_date"), F.first("product_id").alias("product_id"))
    lagged = returns.select("order_item_id", "return_date").join(lines, "order_item_id", "inner").withColumn(
        "_lag", F.datediff("return_date", "order_date")
    )
    lagged = lagged.join(product_categories(products), "product_id", "left")
    return lagged.groupBy("category").agg(
        F.count(F.lit(1)).alias("returns"),
        rounded_ratio(F.sum("_lag"), F.count("_lag"), 2).cast(DecimalType(10, 2)).alias("avg_lag_days"),
        F.min("_lag").cast("int").alias("min_lag_days"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


def over_returned_lines(fct: DataFrame, returns: DataFrame) -> DataFrame:
    """Sold lines whose recorded returns exceed the ordered quantity."""
    lines = fct.select("order_item_id", "quantity", "qty_returned").dropDuplicates(["order_item_id"])
    totals = returns_per_line(returns).select("order_item_id", "qty_returned_total")
    return lines.join(totals, "order_item_id").filter(F.col("qty_returned_total") > F.col("quantity")).select(
        "order_item_id", "quantity", "qty_returned_total", "qty_returned"
    )


def customer_order_summary(fct: DataFrame) -> DataFrame:
    return fct.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("lines"),
        _money("net_after_returns").alias("net_revenue"),
    )


def monthly_active_customers(fct: DataFrame) -> DataFrame:
    return fct.groupBy(year_month("order_date").alias("year_month")).agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct("order_id").alias("order_count"),
    )


def approx_monthly_active_customers(fct: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (1 % relative standard deviation)."""
    return fct.groupBy(year_month("order_date").alias("year_month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_est")
    )


def order_values(fct: DataFrame) -> DataFrame:
    """Net after returns per distinct order."""
    return fct.groupBy("order_id").agg(_money("net_after_returns").alias("value"))


def approx_order_value_quantiles(fct: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of order value; each is an actual order value within rank error 1/accuracy."""
    vals = order_values(fct).select(F.col("value").cast("double").alias("value"))
    est = vals.agg(F.percentile_approx("value", list(qs), accuracy).alias("_v"))
    return est.select(
        F.posexplode("_v").alias("_i", "value")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "value")


def heavy_hitter_products(fct: DataFrame, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all fact lines, with their line counts.

    Counts are exact per product (partial aggregation absorbs a hot product).
    The total is summed over the per-product counts, whose number is bounded
    by the catalogue since every fact line passed the product check.
    """
    per = fct.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_est"))
    total = F.sum("lines_est").over(Window.partitionBy())
    return (
        per.withColumn("_n", total)
        .filter(F.col("product_id").isNotNull() & (F.col("lines_est") >= F.lit(share) * F.col("_n")))
        .select("product_id", "lines_est")
    )


def basket_size_distribution(fct: DataFrame) -> DataFrame:
    per = fct.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    return per.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))


def discount_band_revenue(fct: DataFrame) -> DataFrame:
    return fct.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("lines"),
        _money("gross_amount").alias("gross_amount"),
        _money("net_amount").alias("net_amount"),
    ).withColumn(
        # One digit less before the point leaves the difference all eleven after it.
        "discount_given", (F.col("gross_amount").cast("decimal(37,11)") - F.col("net_amount").cast("decimal(37,11)")).cast(SUM_MONEY)
    )


def cohort_revenue(wide_fact: DataFrame) -> DataFrame:
    """Net revenue by customer signup month and order month (lines with a customer version)."""
    return (
        wide_fact.filter(F.col("customer_sk").isNotNull())
        .groupBy(year_month("_signup_date").alias("cohort_month"), year_month("order_date").alias("order_month"))
        .agg(F.count_distinct("customer_id").alias("customers"), _money("net_after_returns").alias("net_revenue"))
    )


def segment_revenue_monthly(fct: DataFrame) -> DataFrame:
    return fct.groupBy(year_month("order_date").alias("year_month"), "segment_at_order").agg(
        F.count_distinct("order_id").alias("order_count"), _money("net_after_returns").alias("net_revenue")
    )


def new_vs_returning_customers(fct: DataFrame) -> DataFrame:
    """Active customers per month split into first-time and returning buyers.

    The window runs over distinct (customer, month) pairs, so a customer's
    group holds at most one row per month.
    """
    active = fct.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", year_month("order_date").alias("year_month")
    ).distinct()
    first = F.min("year_month").over(Window.partitionBy("customer_id"))
    return (
        active.withColumn("_new", F.col("year_month") == first)
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("active"), F.count_if("_new").alias("new_customers"))
        .withColumn("returning_customers", F.col("active") - F.col("new_customers"))
    )


def days_to_reload(
    items: DataFrame, orders: DataFrame, returns: DataFrame, cutoff: dt.datetime,
    clean: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Order days before the cutoff's date whose sales changed through rows landed at or after it.

    A line of a completed order is touched when its order, the line itself or
    any of its returns landed at or after ``cutoff`` (an aware UTC datetime).
    The search starts from the late rows and joins them to their orders and
    lines, so its cost follows what arrived late. With ``clean`` the ``items`` are
    the first delivered line of every id, and it finishes cleaning the touched ones.
    """
    late = F.col("received_at") >= F.lit(cutoff).cast("timestamp")
    sold = orders.where((F.col("status") == "completed") & (F.col("order_date") < F.lit(cutoff.date())))
    returned = returns.where(late).select("order_item_id").distinct().withColumn("_returned_late", F.lit(True))
    lines = items.join(returned, "order_item_id", "left")
    lines = lines.withColumn("_late", F.coalesce(late, F.lit(False)) | F.col("_returned_late").isNotNull())
    lines = lines.drop("line_no", "received_at", "_returned_late")
    late_orders = sold.where(late).select("order_id").distinct().withColumn("_ordered_late", F.lit(True))
    touched = lines.join(late_orders, "order_id", "left").where(F.col("_late") | F.col("_ordered_late").isNotNull())
    # An order id may be repeated: of late orders and others only the late ones touch a line that is not late itself.
    touched = touched.join(sold.select("order_id", "order_date", late.alias("_order_late")), "order_id").where("_late or _order_late")
    return (clean(touched) if clean else touched).groupBy("order_date").agg(F.count_distinct("order_item_id").alias("touched_lines"))


def audit_latest_per_day(audit: DataFrame) -> DataFrame:
    """Per logged day and table: how many loads and what the latest one wrote."""
    return audit.groupBy("run_ds", "table_name").agg(
        F.count(F.lit(1)).alias("loads"),
        F.max_by("rows_loaded", "logged_at").alias("last_rows_loaded"),
        F.max_by("status", "logged_at").alias("last_status"),
    )


def unsold_products(products: DataFrame, fct: DataFrame) -> DataFrame:
    """Catalogue lines whose product id has no sales line at all, for assortment review."""
    sold = fct.select("product_id").distinct()
    return find_orphans(products, sold, "product_id").select("product_id", "product_name", "category", "list_price")


def customer_lifetime_value(fct: DataFrame) -> DataFrame:
    """Per customer with sales: orders, net revenue and margin over the whole history, first and latest segment.

    The segments are those at order time of the customer's earliest and latest
    order (by day, then order id); all lines of one order share them.
    """
    when = F.struct("order_date", "order_id")
    return fct.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        _money("net_after_returns").alias("net_revenue"),
        _money("margin").alias("margin"),
        F.min_by("segment_at_order", when).alias("first_segment"),
        F.max_by("segment_at_order", when).alias("latest_segment"),
    )


def category_return_reasons(returns: DataFrame, items: DataFrame, products: DataFrame, reasons: DataFrame) -> DataFrame:
    """Per product category and month of return: returns, units and share of returns for each reason given.

    ``reasons`` is the raw feed of reasons; the first one sent for a return
    counts. Returns without a reason form the group whose ``reason`` is null.
    """
    given = reasons.groupBy("return_id").agg(F.min_by("return_reason", "line_no").alias("reason"))
    lines = items.select("order_item_id", "product_id").join(product_categories(products), "product_id", "left")
    counted = (
        returns.select("return_id", "order_item_id", "qty_returned", year_month("return_date").alias("return_month"))
        .join(lines, "order_item_id", "left")
        .join(given, "return_id", "left")
        .groupBy("category", "return_month", lower_clean(null_tokens("reason")).alias("reason"))
        .agg(F.count(F.lit(1)).alias("returns"), F.sum("qty_returned").cast("decimal(38,3)").alias("qty_returned"))
    )
    # One row per reason: a group holds as many rows as there are reasons.
    month = Window.partitionBy("category", "return_month")
    return counted.withColumn("_all", F.sum("returns").over(month)).select(
        "category", "return_month", "reason", "returns", "qty_returned",
        pct("returns", "_all", 2).cast(DecimalType(7, 2)).alias("share_pct"),
    )


# Products of orders whose pairs one task counts.
BASKET_ROWS_PER_TASK = 200_000


def bought_together(fct: DataFrame, n: int = 5) -> DataFrame:
    """For every product, the ``n`` products found with it in the most orders, and how far that exceeds chance."""
    shared_dir(fct.sparkSession)
    sold = fct.where("order_id is not null").select("order_id", "product_id").distinct().checkpoint(eager=True)
    orders = sold.agg(F.count_distinct("order_id").alias("_all"))
    # A few bytes of a basket give many pairs, so the tasks that count them are sized by rows.
    tasks = sold.count() // BASKET_ROWS_PER_TASK + 1
    baskets = sold.where("product_id is not null").repartition(tasks, "order_id")
    sizes = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    other = baskets.withColumnRenamed("product_id", "companion_id")
    # Pairs are formed within an order only, once each, and counted before they are listed from both sides.
    pairs = baskets.join(other, "order_id").where("product_id < companion_id")
    counted = pairs.groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together"))
    both = counted.unionByName(
        counted.select(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "orders_together")
    )
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    companions = sizes.select(F.col("product_id").alias("companion_id"), F.col("_orders").alias("_companion_orders"))
    lift = F.col("orders_together") * F.col("_all") / (F.col("_orders") * F.col("_companion_orders"))
    return (
        best.join(sizes, "product_id")
        .join(companions, "companion_id")
        .crossJoin(F.broadcast(orders))  # one row
        .select("product_id", F.col("rank").cast("int"), "companion_id", "orders_together", lift.cast("double").alias("lift"))
    )


def order_line_outcomes(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """What became of every delivered order line, and how many sales lines it gives.

    ``items`` and ``orders`` are the feeds tagged with their rejection reasons,
    ``products`` the cleaned catalogue. A line is rejected for its own reason, or
    its order is unknown, invalid or not completed, or it is sold. Orders and
    products are counted per id before the joins; repeats multiply sales lines.
    """
    valid = F.col("reason").isNull()
    per_order = (
        orders.where(valid | (F.col("reason") != "missing_key"))
        .groupBy("order_id")
        .agg(F.count_if(valid).alias("_valid"), F.count_if(valid & (F.col("status") == "completed")).alias("_completed"))
    )
    copies = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("_copies"))
    outcome = F.coalesce(
        "reason",
        F.when(F.col("_valid").isNull(), "unknown_order")
        .when(F.col("_valid") == 0, "invalid_order")
        .when(F.col("_completed") == 0, "not_completed")
        .otherwise("sold"),
    )
    return (
        items.select("line_no", "order_item_id", "order_id", "product_id", "reason")
        .join(per_order, "order_id", "left")
        .join(copies, "product_id", "left")
        .withColumn("outcome", outcome)
        .select(
            "line_no",
            "order_item_id",
            "outcome",
            F.when(F.col("outcome") == "sold", F.col("_completed") * F.col("_copies"))
            .otherwise(0)
            .cast("long")
            .alias("fact_rows"),
        )
    )


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that only one of two states of the fact holds, copies counted: ``change`` is added or removed.

    Both states are compared in one aggregation over whole rows.
    """
    signed = before.withColumn("_copies", F.lit(-1)).unionByName(after.withColumn("_copies", F.lit(1)))
    differing = signed.groupBy(*before.columns).agg(F.sum("_copies").alias("_copies")).where("_copies <> 0")
    return differing.select(
        F.when(F.col("_copies") > 0, "added").otherwise("removed").alias("change"),
        *before.columns,
        F.explode(F.sequence(F.lit(1), F.abs("_copies"))).alias("_copy"),
    ).drop("_copy")
