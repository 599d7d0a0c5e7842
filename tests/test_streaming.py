"""Streaming jobs resume from their checkpoint without losing or repeating rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fixtures import ORDERS, feed_frame, golden_feeds
from shopwright.plans import jobs
from shopwright.plans.model import RetailModel
from shopwright.session import scratch_path
from shopwright.streaming import arrival


def _land(spark, landing, rows, name, start):
    df = feed_frame(spark, "orders", rows)
    df.withColumn("line_no", F.col("line_no") + start).coalesce(1).write.parquet(f"{landing}/{name}")


def test_stream_cleaning_resumes_without_repeats(spark):
    landing = scratch_path(spark, "test-landing")
    checkpoint = scratch_path(spark, "test-checkpoint")
    wh = jobs.open_warehouse(spark, scratch_path(spark, "test-warehouse"))
    _land(spark, landing, ORDERS[:4], "arrival-0", 0)
    first = {r.received_date: r.arrived for r in arrival.stream_clean_orders(spark, f"{landing}/*", wh, checkpoint).collect()}
    assert sum(first.values()) == 4
    _land(spark, landing, ORDERS[4:], "arrival-1", 4)
    # Restart on the same checkpoint: only the new file is processed.
    rows = arrival.stream_clean_orders(spark, f"{landing}/*", wh, checkpoint).collect()
    assert sum(r.arrived for r in rows) == len(ORDERS)
    assert sum(r.cleaned for r in rows) == 5
    assert sum(r.missing_key for r in rows) == 1 and sum(r.invalid_date for r in rows) == 1
    # A third run finds nothing new and changes nothing.
    again = arrival.stream_clean_orders(spark, f"{landing}/*", wh, checkpoint).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_load_on_arrival_equals_the_full_fact(spark):
    landing = scratch_path(spark, "test-landing")
    wh = jobs.open_warehouse(spark, scratch_path(spark, "test-warehouse"))
    _land(spark, landing, ORDERS[:2], "arrival-0", 0)
    _land(spark, landing, ORDERS[2:], "arrival-1", 2)
    feeds = {k: v for k, v in golden_feeds(spark).items() if k != "orders"}
    arrival.load_on_arrival(spark, f"{landing}/*", feeds, wh, scratch_path(spark, "test-checkpoint"))
    got = {r.order_date: r.fact_rows for r in arrival.fact_by_day(wh).collect()}
    assert got == {dt.date(2024, 7, 31): 2, dt.date(2024, 8, 1): 1, dt.date(2024, 7, 15): 1, dt.date(2024, 10, 2): 1}
    full = RetailModel(golden_feeds(spark)).fct_sales.groupBy("order_date").count().collect()
    assert got == {r.order_date: r["count"] for r in full}
    assert wh.read("audit_runs").count() == 4
