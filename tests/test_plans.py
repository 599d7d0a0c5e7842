"""Physical plans stay in the JVM and never pair all rows."""

from __future__ import annotations

import os
import re

import pytest

from shopwright import entrypoints as e

QUERIES = [
    e.fact_for_day, e.kpi_average_basket, e.kpi_return_rate, e.kpi_monthly_revenue, e.country_revenue,
    e.customer_version_at_order, e.new_vs_returning_customers, e.top_products_per_category, e.quality_gate,
    e.heavy_hitter_products, e.approx_order_value_quantiles, e.orphan_report, e.reject_summary,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_no_python_and_no_pairing(spark, data_dir, fn):
    plan = _plan(fn(spark, os.path.join(data_dir, "sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                      "PythonUDF"):
        assert forbidden not in plan, forbidden


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(e.late_arrivals(spark, os.path.join(data_dir, "sf0.001")))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert [{c.split(":")[0] for c in columns.split(",")} for columns in read] == [{"order_id", "order_date", "status", "received_at"}]
