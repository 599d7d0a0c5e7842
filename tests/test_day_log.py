"""What the warehouse keeps for every day of the fact, compared with the fact itself."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from fixtures import ORDERS, golden_feeds
from shopwright.entrypoints import new_warehouse
from shopwright.plans import fact, jobs, loading, mart, quality
from shopwright.plans.model import RetailModel
from shopwright.streaming import arrival

D = dt.date


def rows(df):
    return Counter(map(tuple, df.collect()))


def check_against_fact(wh, model):
    """The mart, the gate and the customers of the day log equal those of the fact."""
    stored = wh.read("fct_sales")
    assert rows(loading.refresh_sales_monthly(wh, model.dim_date)) == rows(mart.sales_monthly(stored, model.dim_date))
    without_p1 = model.dim_product.where("product_id <> 'P1'")
    assert rows(jobs.gate_report(wh, without_p1)) == rows(quality.gate_report(stored, without_p1))
    exact = stored.groupBy(F.date_format("order_date", "yyyy-MM")).agg(F.count_distinct("customer_id").cast("double"))
    assert rows(loading.active_customers_by_month(wh)) == rows(exact)
    assert wh.row_count("fct_sales") == stored.count()


def test_kept_sums_follow_changed_and_emptied_days(spark):
    wh, model = new_warehouse(spark), RetailModel(golden_feeds(spark))
    wh.create_if_missing("fct_sales")
    check_against_fact(wh, model)
    loading.backfill_fact(model, wh, *model.calendar_bounds)
    check_against_fact(wh, model)
    # O3 is cancelled, which empties its day; O4 moves to an unknown customer.
    changed = [(*o[:3], "cancelled", o[4]) if o[0] == "O3" else (o[0], "C7", *o[2:]) if o[0] == "O4" else o for o in ORDERS]
    later = RetailModel(golden_feeds(spark, orders=changed))
    loading.load_days(later, wh, [D(2024, 7, 15), D(2024, 10, 2)])
    check_against_fact(wh, later)
    assert rows(wh.read("fct_sales")) == rows(later.fct_sales)
    assert {r.check for r in jobs.gate_report(wh, later.dim_product).collect() if not r.passed} == {"customer_sk_not_null"}


def test_a_load_is_seen_whole_or_not_at_all(spark):
    wh, model = new_warehouse(spark), RetailModel(golden_feeds(spark))
    days = [D(2024, 7, 31), D(2024, 8, 1)]
    loading.load_days(model, wh, days)
    before = rows(wh.read("fct_sales"))
    reader = wh.read("fct_sales")
    doubled = model.fct_sales.withColumn("margin", (F.col("margin") * 2).cast("decimal(38,11)"))
    asked = spark.createDataFrame([(d,) for d in days], "order_date date")
    load = wh.stage_days(doubled, "fct_sales", asked)
    # Stopped before publishing: nobody sees the staged rows.
    assert rows(wh.read("fct_sales")) == before
    assert rows(wh.publish_days("fct_sales", load, asked)) == Counter({(D(2024, 7, 31), 2): 1, (D(2024, 8, 1), 1): 1})
    assert rows(wh.read("fct_sales")) == rows(doubled.where(F.col("order_date").isin(days)))
    assert rows(reader) == before  # a query begun before goes on with the old rows


def test_far_off_days_are_not_listed_one_by_one(spark):
    odd = [*ORDERS, ("O7", "C1", "9999-12-31", "completed", "web")]
    wh, model = new_warehouse(spark), RetailModel(golden_feeds(spark, orders=odd))
    audit = loading.backfill_fact(model, wh, *model.calendar_bounds)
    assert audit.count() == (D(9999, 12, 31) - D(2024, 7, 15)).days + 1
    assert wh.days("fct_sales").count() == 4
    assert loading.first_unaudited_day(wh, D(2024, 7, 15), D(9999, 12, 31)) is None


def test_only_touched_days_of_the_arrivals_are_read(spark):
    wh = new_warehouse(spark)
    orders = RetailModel(golden_feeds(spark)).rows("orders")
    arrival.store_arrivals(orders.where("order_date < '2024-08-01'"), wh, 0)
    for _ in range(2):  # a repeated batch replaces its own rows
        arrival.store_arrivals(orders.where("order_date >= '2024-08-01'"), wh, 1)
    found = arrival.arrivals_on(wh, [D(2024, 8, 1), D(2024, 7, 15)])
    assert rows(found.select("order_id")) == Counter([("O2",), ("O3",)])
    read = {path.split("order_date=")[1][:10] for (path,) in found.select("_metadata.file_path").distinct().collect()}
    assert read == {"2024-08-01", "2024-07-15"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [order_date" in plan or "PartitionFilters: [isnotnull(order_date" in plan


def test_counts_by_product_are_written_by_several_tasks(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")  # small results are otherwise packed together
    try:
        wh, model = new_warehouse(spark), RetailModel(golden_feeds(spark))
        loading.backfill_fact(model, wh, *model.calendar_bounds)
    finally:
        spark.conf.set(name, before)
    counts = spark.read.parquet(wh.path("fct_sales_by_product_id"))
    assert counts.select("_metadata.file_path").distinct().count() > 1
    assert rows(wh.day_counts("fct_sales").select("order_date", "product_id", "rows")) == rows(
        wh.read("fct_sales").groupBy("order_date", "product_id").count()
    )


def test_lines_are_put_in_order_of_their_day_before_measures_widen_them(spark):
    wh, model, plans = new_warehouse(spark), RetailModel(golden_feeds(spark)), []

    def derive(lines):
        plans.append(lines._jdf.queryExecution().optimizedPlan().toString())
        return fact.sales_measures(lines)

    lines = model.sold_lines().select(*fact.SOLD_COLUMNS)
    wh.replace_days(lines, "fct_sales", "order_date", [r[0] for r in lines.select("order_date").distinct().collect()], derive)
    assert plans[0].startswith("Sort [order_date")
    assert rows(wh.read("fct_sales")) == rows(model.fct_sales)
