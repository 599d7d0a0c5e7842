"""Reports whose answer is approximate or stated as a law, checked against brute force."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from shopwright.plans import reports
from shopwright.plans.model import RetailModel


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return RetailModel.from_dir(spark, os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="module")
def fact_rows(model):
    return model.fct_sales.select("order_id", "customer_id", "order_date", "product_id", "net_after_returns").collect()


def test_approximate_active_customers_within_five_percent(model, fact_rows):
    exact = {}
    for r in fact_rows:
        if r.customer_id is not None:
            exact.setdefault(r.order_date.strftime("%Y-%m"), set()).add(r.customer_id)
    est = {r.year_month: r.active_customers_est for r in reports.approx_monthly_active_customers(model.fct_sales).collect()}
    assert set(est) == {r.order_date.strftime("%Y-%m") for r in fact_rows}
    for month, customers in exact.items():
        assert abs(est[month] - len(customers)) <= 0.05 * len(customers), month


def test_order_value_quantiles_have_the_right_rank(model, fact_rows):
    values = {}
    for r in fact_rows:
        values[r.order_id] = values.get(r.order_id, Decimal(0)) + r.net_after_returns
    ordered = sorted(float(v) for v in values.values())
    n = len(ordered)
    got = sorted((r.q, r.value) for r in reports.approx_order_value_quantiles(model.fct_sales).collect())
    assert [q for q, _ in got] == [0.5, 0.9, 0.99]
    assert [v for _, v in got] == sorted(v for _, v in got)
    for q, v in got:
        ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert ranks and any(abs(k - q * n) <= 0.01 * n for k in ranks), (q, v)


def test_heavy_hitters_bounds(model, fact_rows):
    n = len(fact_rows)
    counts = {}
    for r in fact_rows:
        counts[r.product_id] = counts.get(r.product_id, 0) + 1
    got = {r.product_id: r.lines_est for r in reports.heavy_hitter_products(model.fct_sales).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)
    assert "P000007" in got


def test_basket_sizes_add_up_to_the_fact(model, fact_rows):
    dist = reports.basket_size_distribution(model.fct_sales).collect()
    assert sum(r.lines * r.orders for r in dist) == len(fact_rows)


def test_daily_sums_equal_monthly_mart(model):
    from pyspark.sql import functions as F

    from shopwright.plans.mart import sales_monthly

    daily = reports.daily_sales(model.fct_sales).agg(F.sum("net_revenue"), F.sum("margin")).first()
    monthly = sales_monthly(model.fct_sales, model.dim_date).agg(F.sum("net_revenue"), F.sum("margin")).first()
    assert tuple(daily) == tuple(monthly)


def test_gate_violations_match_the_gate(model):
    from shopwright.plans import quality

    gate = {r.check: r.violations for r in quality.gate_report(model.fct_sales, model.dim_product).collect()}
    per = {r.check: r["count"] for r in quality.gate_violations(model.fct_sales, model.dim_product).groupBy("check").count().collect()}
    for check in ("customer_sk_not_null", "product_fk", "net_after_returns_non_negative"):
        assert per.get(check, 0) == gate[check]


def test_current_segments_add_up_to_customers(model):
    counts = reports.current_segment_counts(model.dim_customer).collect()
    assert sum(r.customers for r in counts) == model.rows("customers").count()


def test_snapshot_has_one_version_per_customer(model):
    import datetime as dt

    snap = reports.snapshot_as_of(model.dim_customer, dt.date(2025, 1, 1))
    assert snap.count() == snap.select("customer_id").distinct().count()
