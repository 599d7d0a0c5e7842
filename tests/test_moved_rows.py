"""Loads and lookups leave in place the rows that they need not move, with the same results."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from fixtures import ORDER_ITEMS, ORDERS, feed_frame, golden_feeds
from shopwright.entrypoints import new_warehouse
from shopwright.operators import joins
from shopwright.plans import delivery, fact, loading
from shopwright.plans.model import RetailModel
from shopwright.session import scratch_path
from shopwright.streaming import arrival


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def large_tables(spark):
    """Joins planned as if no table were known to be small."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_stay_in_place_to_look_up_products(spark, large_tables, monkeypatch):
    model = RetailModel(golden_feeds(spark))
    found = rows(model.fct_sales)
    monkeypatch.setattr(joins, "LOOKUP_ROWS", 2)  # a catalogue too large to broadcast
    shuffled = RetailModel(golden_feeds(spark))
    assert "BroadcastHashJoin [product_id" in plan(model.fct_sales)
    assert "BroadcastHashJoin [product_id" not in plan(shuffled.fct_sales)
    assert rows(shuffled.fct_sales) == found


def test_one_day_is_built_from_the_first_line_of_every_id(spark):
    # The first line of I3 is of another day, and the lines without an id repeat one another.
    lines = [("I3", "O1", "P1", "1", "10", "0"), *ORDER_ITEMS, (None, "O2", "P1", "6", "10", "0"), (None, "O2", "P1", "7", "10", "0")]
    model = RetailModel(golden_feeds(spark, order_items=lines))
    day = dt.date(2024, 8, 1)
    found = rows(model.fact_for_day(day).select("order_item_id", "quantity"))
    assert [tuple(map(str, r)) for r in found] == [("None", "6.000")]
    assert rows(model.fact_for_day(day)) == rows(model.fct_sales.where("order_date = '2024-08-01'"))
    orders = spark.createDataFrame([("O2",)], "order_id string")
    assert {r.order_id for r in model.first_lines_of(orders).collect()} == {"O1", "O2"}


def test_refreshed_versions_do_not_copy_the_whole_fact_first(spark):
    model, wh = RetailModel(golden_feeds(spark)), new_warehouse(spark)
    loading.backfill_fact(model, wh, *model.calendar_bounds)
    wh.write(model.dim_customer.selectExpr("* except (customer_sk)", "customer_sk + 10 as customer_sk"), "dim_customer_scd")
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")

    def checkpoints():
        return {name for name in os.listdir(folder) if name.startswith("rdd-")}

    before = checkpoints()
    report = loading.refresh_customer_versions(wh, wh.read("dim_customer_scd"))
    assert checkpoints() == before
    assert {(r.fact_rows, r.rekeyed_rows, r.resegmented_rows) for r in report.collect()} == {(2, 2, 0), (1, 1, 0)}
    other = [c for c in fact.FACT_COLUMNS if c != "customer_sk"]
    assert rows(wh.read("fct_sales").select(*other)) == rows(model.fct_sales.select(*other))
    again = loading.refresh_customer_versions(wh, wh.read("dim_customer_scd"))
    assert {(r.rekeyed_rows, r.resegmented_rows) for r in again.collect()} == {(0, 0)}


def test_arriving_orders_meet_lines_whose_returns_and_costs_are_stored(spark):
    wh, landing = new_warehouse(spark), scratch_path(spark, "test-landing")
    feed_frame(spark, "orders", ORDERS).coalesce(1).write.parquet(f"{landing}/arrival-0")
    feeds = {k: v for k, v in golden_feeds(spark).items() if k != "orders"}
    arrival.load_on_arrival(spark, f"{landing}/*", feeds, wh, scratch_path(spark, "test-checkpoint"))
    full = RetailModel(golden_feeds(spark))
    stored = wh.read("valued_lines")
    assert rows(wh.read("fct_sales")) == rows(full.fct_sales)
    assert {r.order_item_id: r.qty_returned for r in stored.collect()} == {"I1": 1, "I2": 0, "I3": 2, "I4": 0, "I5": 0, "I8": 0, "I9": 0}


def test_a_delivery_looks_up_products_in_place(spark, large_tables, monkeypatch):
    asked = []
    monkeypatch.setattr(delivery, "as_lookup", lambda df, n: asked.append(n) or joins.as_lookup(df, n))
    model = RetailModel(golden_feeds(spark))
    changes = delivery.clean_delivery(new_warehouse(spark), golden_feeds(spark), model.rows("products"))
    assert asked == [2]
    kept = changes.where("source = 'order_items' and after = 'kept'").count()
    assert kept == model.rows("order_items").count()


def test_stored_tables_are_compact(spark):
    wh = new_warehouse(spark)
    wh.write(spark.range(3), "numbers")
    assert all(path.endswith(".zstd.parquet") for path in wh.read("numbers").inputFiles())
