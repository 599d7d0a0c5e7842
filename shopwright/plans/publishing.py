"""Publishing a new sales fact of which only orders without faults reach the readers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.operators.validation import find_orphans
from shopwright.plans.loading import FACT_TABLE
from shopwright.plans.quality import failed_checks
from shopwright.sources.warehouse import Warehouse

HELD_TABLE = "held_sales"


def publish_checked_orders(wh: Warehouse, fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Replace the stored fact by the orders of ``fct`` whose lines all pass the row checks of the quality gate.

    The new fact is checked where no reader looks. An order with a failing line is
    held back whole, whatever the days of its lines; its lines go to ``held_sales``
    with the checks that each breaks. The others replace the stored fact in one
    step: a run that stops before it leaves the old fact as it was, and one that
    stops right after it only needs to be repeated to bring ``held_sales`` up to date.
    Returns ``order_id, fact_rows, failing_rows, published`` per order.
    """
    root = f"{wh.path('checked_sales')}/{uuid.uuid4().hex}"

    def stored(df: DataFrame, part: str) -> DataFrame:
        df.write.parquet(f"{root}/{part}")
        return wh.spark.read.parquet(f"{root}/{part}")

    # The lines of an order are together once, while the fact is built; its outcome is stored with each of them.
    order = Window.partitionBy("order_id")
    faults = F.max(F.size(failed_checks())).over(order) > 0
    lines = stored(fct.withColumn("_held", faults), "lines")
    # Sold products that the catalogue lacks are few, if any, and so are their orders: stored, they have a known size.
    unknown = stored(find_orphans(lines.select("product_id").distinct(), dim_product, "product_id"), "unknown_products")
    unknown = unknown.select(F.col("product_id").alias("_unknown"), F.lit(True).alias("_lost"))
    lines = lines.join(unknown, F.col("product_id").eqNullSafe(F.col("_unknown")), "left")
    lost = stored(lines.where("_lost").select(F.col("order_id").alias("_order")).distinct(), "orders_of_unknown_products")
    lines = lines.join(lost.withColumn("_lost_order", F.lit(True)), F.col("order_id").eqNullSafe(F.col("_order")), "left")
    held = F.col("_held") | F.col("_lost_order").isNotNull()
    lines = lines.select(*fct.columns, failed_checks(F.col("_lost").isNotNull()).alias("failed_checks"), held.alias("_held"))

    orders = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.size("failed_checks") > 0).alias("failing_rows")
    )
    orders = stored(orders.withColumn("published", F.col("failing_rows") == 0), "orders")

    days = lines.select("order_date")
    if wh.exists(FACT_TABLE):  # days that the new fact no longer has are emptied
        days = days.union(wh.days(FACT_TABLE).where("rows > 0").select("order_date"))
    wh.replace_days(lines.where("not _held").drop("failed_checks", "_held"), FACT_TABLE, "order_date", days.distinct())
    wh.write(lines.where("_held").drop("_held"), HELD_TABLE)
    return orders
