"""Reports and incremental jobs over the small made-up shop, against rows worked out by hand."""

from __future__ import annotations

import csv
import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import CUSTOMER_CHANGES, ORDER_ITEMS, ORDERS, ROWS, golden_feeds
from shopwright.plans import jobs, loading, modelling, reports, restatements
from shopwright.plans.model import RetailModel
from shopwright.session import scratch_path
from shopwright.sources.feeds import FEEDS, scan_csv

D = dt.date


def rows(df):
    """Rows as tuples; whole decimals compare equal to integers."""
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def shop(spark):
    return RetailModel(golden_feeds(spark))


@pytest.fixture(scope="module")
def fact(shop):
    return shop.wide_fact.cache()


def new_warehouse(spark):
    return jobs.open_warehouse(spark, scratch_path(spark, "test-warehouse"))


def test_revenue_by_channel_country_and_cohort(fact):
    assert rows(reports.channel_revenue(fact)) == Counter([("web", 3, 141, 47), ("mobile", 1, 0, 0)])
    assert rows(reports.country_revenue(fact)) == Counter([("France", 1, 2, 46), ("Belgique", 1, 2, 95)])
    assert rows(reports.cohort_revenue(fact)) == Counter(
        [("2023-04", "2024-07", 1, 46), ("2023-04", "2024-08", 1, 0), ("2023-12", "2024-07", 1, 45), ("2023-12", "2024-10", 1, 50)]
    )


def test_segments(shop):
    assert rows(reports.segment_transitions(shop.customer_versions)) == Counter(
        [("2024-08", "Particulier", "Premium", 1), ("2024-07", "Pro", "Particulier", 1), ("2024-07", "Particulier", "Premium", 1)]
    )


def test_products_discounts_and_returns(shop, fact):
    assert rows(reports.top_products_by_margin(fact)) == Counter([(1, "P2", 65, 4), (2, "P1", 10, 11)])
    assert rows(reports.top_products_per_category(fact, shop.rows("products"))) == Counter(
        [("Jardin", 1, "P1", 76), ("Non categorise", 1, "P2", 65)]
    )
    assert rows(reports.discount_band_revenue(fact)) == Counter(
        [(Decimal("0.1"), 1, 40, 36, 4), (0, 3, 94, 94, 0), (Decimal("0.25"), 1, 60, 45, 15)]
    )
    assert rows(reports.over_returned_lines(fact, shop.rows("returns"))) == Counter([("I3", 2, 3, 2)])


def test_outcome_of_every_line(spark):
    lines = [*ORDER_ITEMS, ("I10", "", "P1", "1", "10", "0"), ("I11", "O99", "P1", "1", "10", "0")]
    m = RetailModel(golden_feeds(spark, order_items=lines, orders=[*ORDERS, ORDERS[0]]))
    got = reports.order_line_outcomes(m.order_items.tagged, m.orders.tagged, m.rows("products")).orderBy("line_no").collect()
    sold_twice = [("I1", "sold", 2), ("I2", "sold", 2)]  # their order was sent twice
    assert [(r.order_item_id, r.outcome, r.fact_rows) for r in got] == [
        *sold_twice, ("I3", "sold", 1), ("I4", "sold", 1), ("I5", "sold", 1), ("I1", "duplicate_key", 0),
        ("I6", "invalid_quantity", 0), ("I7", "orphan_key", 0), ("I8", "not_completed", 0), ("I9", "invalid_order", 0),
        ("I10", "unknown_order", 0), ("I11", "unknown_order", 0),
    ]


def landing(df, **late):
    """The feed with other landing times for the given line numbers (``all`` for every line)."""
    for line, when in late.items():
        at = F.lit(when).cast("timestamp")
        df = df.withColumn("received_at", at if line == "all" else F.when(F.col("line_no") == int(line[1:]), at).otherwise(F.col("received_at")))
    return df


def test_late_rows_restate_past_months(spark):
    feeds = golden_feeds(spark)
    feeds["returns"] = landing(feeds["returns"], all="2024-09-10")
    feeds["orders"] = landing(feeds["orders"], _2="2024-09-20")
    feeds["order_items"] = landing(feeds["order_items"], _0="2024-09-15")  # its copy, nine units, arrived before it
    m = RetailModel(feeds)
    got = restatements.revenue_restatements(feeds, m.rows("products"), [D(2024, 8, 1), D(2024, 9, 1), D(2024, 10, 1)])
    assert rows(got) == Counter(
        [
            (D(2024, 9, 1), "2024-07", 110, 91), (D(2024, 9, 1), "2024-08", 24, 0), (D(2024, 9, 1), "2024-10", 50, 50),
            (D(2024, 10, 1), "2024-07", 91, 91), (D(2024, 10, 1), "2024-08", 0, 0), (D(2024, 10, 1), "2024-10", 50, 50),
        ]
    )
    late = reports.days_to_reload(
        m.rows("order_items"), m.rows("orders"), m.returns_of_any_line, dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
    )
    assert rows(late) == Counter([(D(2024, 7, 31), 1), (D(2024, 8, 1), 1), (D(2024, 7, 15), 1)])


def test_changes_between_two_loads_count_copies(spark):
    before = spark.createDataFrame([("a", 1)] * 3 + [("b", None)], "k string, v int")
    after = spark.createDataFrame([("a", 1), ("b", None), ("c", 2)], "k string, v int")
    assert rows(reports.fact_changes(before, after)) == Counter({("removed", "a", 1): 2, ("added", "c", 2): 1})


def test_far_off_dates_add_one_quarter(spark, fact):
    odd = [*ORDERS, ("O7", "C1", "9999-12-31", "cancelled", "web"), ("O8", "C1", "+12024-01-05", "completed", "web")]
    m = RetailModel(golden_feeds(spark, orders=odd))
    assert m.order_quarters.first().quarters == [D(2024, 7, 1), D(2024, 10, 1), D(9999, 10, 1)]
    assert rows(m.fct_sales) == rows(fact.select(*m.fct_sales.columns))


def test_no_orders_give_no_sales(spark):
    m = RetailModel(golden_feeds(spark, orders=[ORDERS[-1]]))
    assert m.order_quarters.first().quarters == [] and m.fct_sales.isEmpty() and m.dim_date.isEmpty()


def test_merging_a_batch_equals_a_rebuild(spark):
    later = [*CUSTOMER_CHANGES, ("C2", "1850-01-01", "pro")]  # dated before the base version starts
    full = RetailModel(golden_feeds(spark, customer_changes=later))
    customers, changes = full.rows("customers"), full.rows("customer_changes")
    batch = F.col("customer_id") == "C2"
    dim = modelling.dim_customer_scd2(customers, changes.where(~batch))
    merged = modelling.merge_customer_changes(dim, customers, changes.where(batch))
    assert rows(merged.drop("customer_sk")) == rows(full.dim_customer.drop("customer_sk"))
    assert rows(merged.where("customer_id = 'C1'")) == rows(dim.where("customer_id = 'C1'"))


def test_sales_follow_a_rebuilt_dimension(spark, shop, fact):
    wh = new_warehouse(spark)
    early = modelling.dim_customer_scd2(shop.rows("customers"), shop.rows("customer_changes").limit(0))
    loading.backfill_fact(RetailModel(shop.feeds, dim_customer=early), wh, D(2024, 7, 1), D(2024, 10, 31))
    got = loading.refresh_customer_versions(wh, shop.dim_customer)
    assert rows(got) == Counter(
        [(D(2024, 7, 15), 1, 1, 1), (D(2024, 7, 31), 2, 0, 0), (D(2024, 8, 1), 1, 1, 1), (D(2024, 10, 2), 1, 1, 1)]
    )
    assert rows(wh.read("fct_sales")) == rows(fact.select(*shop.fct_sales.columns))


def test_csv_text_comes_back_as_typed(spark, tmp_path):
    # Made-up fields with every kind of text that needs quoting.
    given = [('a,"b"', " edge ", "line\nbreak"), ("", "back\\slash", 'quote"'), ("\r\n", "é", "NA")]
    with open(tmp_path / "changes.csv", "w", newline="") as out:
        writer = csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n")
        writer.writerows([FEEDS["customer_changes"].columns, *given])
    got = scan_csv(spark, str(tmp_path / "changes.csv"), FEEDS["customer_changes"], multi_line=True).orderBy("line_no").collect()
    assert [tuple(r)[:3] for r in got] == [tuple(v or None for v in g) for g in given]


def test_warehouse_from_csv_files(spark, tmp_path, fact):
    wh = new_warehouse(spark)
    for name, given in ROWS.items():
        with pytest.raises(FileNotFoundError, match=f"{name}.csv"):
            jobs.build_warehouse(spark, str(tmp_path), wh, "csv")
        with open(tmp_path / f"{name}.csv", "w", newline="") as out:
            csv.writer(out).writerows([FEEDS[name].columns, *given])
    assert not wh.exists("staging/customers")
    built = jobs.build_warehouse(spark, str(tmp_path), wh, "csv")
    assert rows(built) == rows(fact.select(*built.columns))
