"""Orders with a faulty line stay out of the published fact."""

from __future__ import annotations

from collections import Counter

import pytest

from fixtures import ORDER_ITEMS, ORDERS, golden_feeds
from shopwright.entrypoints import new_warehouse
from shopwright.plans import quality
from shopwright.plans.model import RetailModel
from shopwright.plans.publishing import publish_checked_orders


def rows(df):
    return Counter(map(tuple, df.collect()))


def faulty_model(spark):
    """O1 has an unknown customer; of the two lines of O2, one was refunded for more than was paid."""
    orders = [("O1", "C8", *ORDERS[0][2:]), *ORDERS[1:]]
    items = [(*i[:5], "0.1") if i[0] == "I3" else i for i in ORDER_ITEMS]
    return RetailModel(golden_feeds(spark, orders=orders, order_items=[*items, ("I10", "O2", "P1", "1", "10", "0")]))


def test_faulty_orders_are_held_back_whole(spark):
    wh, sound, faulty = new_warehouse(spark), RetailModel(golden_feeds(spark)), faulty_model(spark)
    first = publish_checked_orders(wh, sound.fct_sales, sound.dim_product)
    assert first.where("not published").count() == 0
    assert rows(wh.read("fct_sales")) == rows(sound.fct_sales)

    orders = publish_checked_orders(wh, faulty.fct_sales, faulty.dim_product)
    assert rows(orders) == Counter([("O1", 2, 2, False), ("O2", 2, 1, False), ("O3", 1, 0, True), ("O4", 1, 0, True)])
    fact, held = wh.read("fct_sales"), wh.read("held_sales")
    assert quality.gate_violations(fact, faulty.dim_product).count() == 0
    assert {r.order_item_id: r.failed_checks for r in held.collect()} == {
        "I1": ["customer_sk_not_null"],
        "I2": ["customer_sk_not_null"],
        "I3": ["net_after_returns_non_negative"],
        "I10": [],
    }
    assert rows(fact.union(held.drop("failed_checks"))) == rows(faulty.fct_sales)


def test_a_run_that_stops_before_publishing_leaves_the_old_fact(spark, monkeypatch):
    wh, sound, faulty = new_warehouse(spark), RetailModel(golden_feeds(spark)), faulty_model(spark)
    publish_checked_orders(wh, sound.fct_sales, sound.dim_product)
    old = rows(wh.read("fct_sales"))

    def stop(*args):
        raise OSError("stopped")

    monkeypatch.setattr(type(wh), "_publish", stop)
    with pytest.raises(OSError):
        publish_checked_orders(wh, faulty.fct_sales, faulty.dim_product)
    assert rows(wh.read("fct_sales")) == old


def test_orders_with_a_product_missing_from_the_catalogue_are_held_back(spark):
    wh, sound = new_warehouse(spark), RetailModel(golden_feeds(spark))
    lost = sound.fct_sales.select("product_id").orderBy("product_id").first()[0]
    orders = publish_checked_orders(wh, sound.fct_sales, sound.dim_product.where(f"product_id <> '{lost}'"))
    expected = sound.fct_sales.where(f"product_id = '{lost}'").select("order_id").distinct()
    assert rows(orders.where("not published").select("order_id")) == rows(expected)
    held = wh.read("held_sales")
    assert {r.product_id for r in held.where("array_contains(failed_checks, 'product_fk')").collect()} == {lost}
    assert rows(wh.read("fct_sales").union(held.drop("failed_checks"))) == rows(sound.fct_sales)
