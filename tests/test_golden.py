"""End-to-end rules on the tiny hand-made shop."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fixtures import golden_feeds
from shopwright.plans import mart, quality
from shopwright.plans.model import RetailModel

D = dt.date


def model(spark, **overrides):
    return RetailModel(golden_feeds(spark, **overrides), dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc))


def test_cleaned_customers(spark):
    rows = {r.customer_id: r for r in model(spark).rows("customers").collect()}
    assert set(rows) == {"C1", "C2"}
    assert rows["C1"].full_name == "Jean-Pierre O'Neil"
    assert rows["C1"].country == "France"
    assert rows["C1"].signup_date == D(2023, 4, 3)
    assert rows["C1"].email_missing is False
    assert rows["C2"].full_name == "Élodie Martin"
    assert rows["C2"].country == "Belgique"
    assert rows["C2"].signup_date == D(2023, 12, 25)
    assert rows["C2"].email_missing is True and rows["C2"].email is None


def test_rejects_cover_every_rule(spark):
    got = sorted((r.source, r.business_key or "", r.reason) for r in model(spark).rejects.collect())
    assert got == sorted(
        [
            ("customers", "C1", "duplicate_key"),
            ("customers", "C3", "duplicate_key"),
            ("customers", "C3", "invalid_date"),
            ("customer_changes", "C2", "invalid_date"),
            ("products", "P3", "missing_price"),
            ("orders", "", "missing_key"),
            ("orders", "O6", "invalid_date"),
            ("order_items", "I1", "duplicate_key"),
            ("order_items", "I6", "invalid_quantity"),
            ("order_items", "I7", "orphan_key"),
            ("returns", "R1", "duplicate_key"),
            ("returns", "R4", "invalid_quantity"),
            ("returns", "R5", "orphan_key"),
            ("returns", "R6", "invalid_date"),
        ]
    )


def test_clean_plus_rejected_equals_input(spark):
    m = model(spark)
    rejects = {r.source: r["count"] for r in m.rejects.groupBy("source").count().collect()}
    for name, feed in m.feeds.items():
        assert m.rows(name).count() + rejects.get(name, 0) == feed.count(), name


def test_dimensions(spark):
    m = model(spark)
    assert m.dim_product.count() == 2
    cal = m.dim_date.agg(F.count("*"), F.min("order_date"), F.max("order_date")).first()
    assert tuple(cal) == (83, D(2024, 7, 15), D(2024, 10, 5))
    dim = [
        (r.customer_sk, r.customer_id, r.segment, r.valid_from, r.valid_to, r.is_current)
        for r in m.dim_customer.orderBy("customer_sk").collect()
    ]
    assert dim == [
        (1, "C1", "Particulier", D(1900, 1, 1), D(2024, 7, 31), 0),
        (2, "C1", "Premium", D(2024, 8, 1), D(9999, 12, 31), 1),
        (3, "C2", "Pro", D(1900, 1, 1), D(2024, 7, 14), 0),
        (4, "C2", "Particulier", D(2024, 7, 15), D(2024, 7, 14), 0),
        (5, "C2", "Premium", D(2024, 7, 15), D(9999, 12, 31), 1),
    ]


def test_fact_lines(spark):
    rows = model(spark).fct_sales.orderBy("order_item_id").collect()
    got = [
        (
            r.order_item_id, r.customer_sk, r.segment_at_order, r.quantity, r.qty_returned, r.gross_amount,
            r.net_amount, r.returned_amount, r.net_after_returns, r.total_cost, r.margin,
        )
        for r in rows
    ]
    n = Decimal
    assert got == [
        ("I1", 1, "Particulier", n(4), 1, n(40), n(36), n(10), n(26), n(24), n(2)),
        ("I2", 1, "Particulier", n(1), 0, n(20), n(20), n(0), n(20), n(0), n(20)),
        ("I3", 2, "Premium", n(2), 2, n(24), n(24), n(24), n(0), n(12), n(-12)),
        ("I4", 5, "Premium", n(3), 0, n(60), n(45), n(0), n(45), n(0), n(45)),
        ("I5", 5, "Premium", n(5), 0, n(50), n(50), n(0), n(50), n(30), n(20)),
    ]


def test_mart_and_kpis(spark):
    m = model(spark)
    monthly = mart.sales_monthly(m.fct_sales, m.dim_date)
    kpi = [tuple(r) for r in mart.kpi_monthly_revenue(monthly).collect()]
    n = Decimal
    assert kpi == [
        ("2024-07", n("91.00"), n("67.00"), n("73.6"), None),
        ("2024-08", n("0.00"), n("-12.00"), None, n("-100.0")),
        ("2024-10", n("50.00"), n("20.00"), n("40.0"), None),
    ]
    rates = {tuple(r) for r in mart.kpi_return_rate(m.fct_sales, m.dim_product).collect()}
    assert rates == {("Jardin", n(11), 3, n("27.27")), ("Non categorise", n(4), 0, n("0.00"))}
    basket = {tuple(r) for r in mart.kpi_average_basket(m.fct_sales).collect()}
    assert basket == {("Particulier", 1, n("46.00"), n("46.00")), ("Premium", 3, n("95.00"), n("31.67"))}


def test_gate_passes_then_fails_on_over_return(spark):
    m = model(spark)
    report = quality.enforce(quality.gate_report(m.fct_sales, m.dim_product))
    assert [r[3] for r in report] == [True] * 5
    bad = model(spark, returns=[("R1", "I1", "4", "2024-08-10")])
    report = {r.check: r.violations for r in quality.gate_report(bad.fct_sales, bad.dim_product).collect()}
    assert report["net_after_returns_non_negative"] == 1
