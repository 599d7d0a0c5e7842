"""Results worked out by hand: rounding, dates, title case, and reports over the small shop."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fixtures import ORDERS, feed_frame, golden_feeds
from shopwright.functions.dates import parse_date
from shopwright.functions.money import pct
from shopwright.functions.text import title_case
from shopwright.plans import jobs, mart, reports
from shopwright.plans.model import RetailModel
from shopwright.session import scratch_path
from shopwright.streaming import arrival


def _one(spark, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}")


def test_percentages_are_rounded_once(spark):
    rows = [("0.12345", "1", "12.3"), ("0.1234999996", "1", "12.3"), ("0.1235", "1", "12.4"), ("-0.1235", "1", "-12.4"), ("1", "3", "33.3"), ("5", "0", None)]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b, _ in rows], "a decimal(38,11), b decimal(38,11)")
    got = [r[0] for r in df.select(pct("a", "b", 1)).collect()]
    assert got == [c and Decimal(c) for *_, c in rows]


def test_years_have_four_digits(spark):
    given = {"2024-01-05": dt.date(2024, 1, 5), "+12024-01-05": None, "12024-01-05": None, "-2024-01-05": None, "5/1/2024": dt.date(2024, 5, 1), "9999-12-31": dt.date(9999, 12, 31)}
    df = spark.createDataFrame([(k,) for k in given], "v string")
    assert [r[0] for r in df.select(parse_date("v")).collect()] == list(given.values())


def test_title_case_twice_changes_nothing(spark):
    given = {"aİb": "Aib", "ßeta STRAßE": "ßeta Straße", "ẞeta": "ßeta", "ﬁn": "ﬁn", "jean-pierre o'NEIL ": "Jean-Pierre O'Neil"}
    df = spark.createDataFrame([(k,) for k in given], "v string").select(title_case("v").alias("v"))
    assert [r.v for r in df.collect()] == list(given.values())
    assert [r[0] for r in df.select(title_case("v")).collect()] == list(given.values())


def test_discounts_keep_every_digit_and_lags_round_once(spark):
    fact = spark.createDataFrame(
        [(Decimal("0.1"), Decimal(10), Decimal("1.23456789013"))],
        "discount_pct decimal(7,4), gross_amount decimal(38,11), net_amount decimal(38,11)",
    )
    assert reports.discount_band_revenue(fact).first().discount_given == Decimal("8.76543210987")


def test_orphans_of_a_hot_key_and_of_null_keys(spark):
    orders = spark.createDataFrame([("O1", "guest")] * 500 + [("O2", None), ("O3", "C1"), (None, "C1")], "order_id string, customer_id string")
    items = spark.createDataFrame([("O1",), ("O9",), (None,)], "order_id string")
    customers = spark.createDataFrame([("C1",), ("C1",), (None,)], "customer_id string")
    got = {r.relation: (r.child_rows, r.orphan_rows) for r in reports.orphan_report(items, orders, customers, customers).collect()}
    assert got == {"order_items.order_id": (3, 2), "orders.customer_id": (503, 501), "customer_changes.customer_id": (3, 1)}


def test_reports_over_the_small_shop(spark):
    model = RetailModel(golden_feeds(spark))
    reasons = spark.createDataFrame([("R1", " Trop Petit", 2), ("R1", "cassé", 5), ("R2", "N/A", 1), ("R2", "cassé", 3)], "return_id string, return_reason string, line_no long")
    got = reports.category_return_reasons(model.rows("returns"), model.rows("order_items"), model.rows("products"), reasons).collect()
    rows = {(r.category, r.return_month, r.reason): (r.returns, r.qty_returned, r.share_pct) for r in got}
    assert rows == {
        ("Jardin", "2024-08", "trop petit"): (1, Decimal(1), Decimal("33.33")),
        ("Jardin", "2024-08", None): (2, Decimal(3), Decimal("66.67")),
    }
    lag = reports.return_lag_by_category(model.fct_sales, model.rows("returns"), model.rows("products")).first()
    # Returned 10, 4 and 5 days after the order.
    assert (lag.returns, lag.avg_lag_days, lag.min_lag_days, lag.max_lag_days) == (3, Decimal("6.33"), 4, 10)


def test_products_bought_together(spark):
    lines = [("O1", "A"), ("O1", "B"), ("O1", "B"), ("O2", "A"), ("O2", "B"), ("O2", "C"), ("O3", "A"), ("O4", "D")]
    got = reports.bought_together(spark.createDataFrame(lines, "order_id string, product_id string"), n=1).collect()
    rows = {r.product_id: (r.rank, r.companion_id, r.orders_together, r.lift) for r in got}
    assert rows == {"A": (1, "B", 2, 2 * 4 / 6), "B": (1, "A", 2, 2 * 4 / 6), "C": (1, "A", 1, 1 * 4 / 3)}


def test_pairs_are_counted_by_tasks_of_few_rows(spark, monkeypatch):
    monkeypatch.setattr(reports, "BASKET_ROWS_PER_TASK", 2)
    lines = [(f"O{i}", p) for i in range(6) for p in ("A", "B", None)]
    got = reports.bought_together(spark.createDataFrame(lines, "order_id string, product_id string"))
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().executedPlan().toString()
    assert {(r.product_id, r.companion_id, r.orders_together, r.lift) for r in got.collect()} == {("A", "B", 6, 1.0), ("B", "A", 6, 1.0)}


def test_a_batch_handled_twice_is_audited_once(spark, monkeypatch):
    landing = scratch_path(spark, "test-landing")
    wh = jobs.open_warehouse(spark, scratch_path(spark, "test-warehouse"))
    feed_frame(spark, "orders", ORDERS[4:5]).write.parquet(f"{landing}/arrival-0")  # a cancelled order alone
    feeds = {k: v for k, v in golden_feeds(spark).items() if k != "orders"}
    handlers = []

    def run_twice(stream, handler, checkpoint):
        handlers.append(handler)

    monkeypatch.setattr(arrival, "_run", run_twice)
    arrival.load_on_arrival(spark, f"{landing}/*", feeds, wh, scratch_path(spark, "test-checkpoint"))
    handlers[0](feed_frame(spark, "orders", ORDERS[4:5]), 0)
    assert wh.exists("sales_monthly") and wh.exists("gate_runs") and wh.read_or_empty("audit_runs").count() == 0
    for _ in range(2):
        handlers[0](feed_frame(spark, "orders", ORDERS[:4]), 1)
    # Four orders on four days, one of them with two lines.
    assert wh.read("audit_runs").count() == 4
    assert wh.read("fct_sales").count() == 5


def test_ratios_near_a_tie_are_rounded_once(spark):
    # 3.01499999999 over three orders is below 1.005.
    fact = spark.createDataFrame(
        [("Pro", "web", f"O{i}", Decimal(v)) for i, v in enumerate(["3.01499999999", "0", "0"])],
        "segment_at_order string, channel string, order_id string, net_after_returns decimal(38,11)",
    )
    assert mart.kpi_average_basket(fact).first().avg_basket == Decimal("1.00")
    assert reports.channel_revenue(fact).first().avg_basket == Decimal("1.00")


def test_months_and_days_have_two_digits_at_most(spark):
    df = spark.createDataFrame([(v,) for v in ["2024-001-05", "2024-1-0005", "2024-001-5", "2024-1-5", "2024/01/05 9:00"]], "v string")
    assert [r[0] for r in df.select(parse_date("v")).collect()] == [None, None, None, *[dt.date(2024, 1, 5)] * 2]
