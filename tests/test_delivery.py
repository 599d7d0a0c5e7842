"""Cleaned tables updated by deliveries, compared with cleaning everything that has landed."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from fixtures import golden_feeds
from shopwright.entrypoints import new_warehouse
from shopwright.plans import delivery
from shopwright.plans.model import RetailModel
from shopwright.sources.feeds import FEEDS

START = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)


def landing(day: int) -> dt.datetime:
    return START + dt.timedelta(days=day)


def made_up_feeds(spark, seed: int):
    """Made-up orders, lines and returns with few ids, so keys repeat and parents come late, landing on days 0 to 2."""
    rng = random.Random(seed)
    pick = rng.choice
    ids = [None, "", "1", "2", "3", "4", "5", "6", "7", "8"]
    rows = {
        "orders": [(pick(ids), "C1", pick(["2024-07-01", "never"]), "completed", "web") for _ in range(12)],
        "order_items": [(pick(ids), "O1", pick(["P1", "P2", "P3"]), pick(["1", "2", "x"]), "", "") for _ in range(30)],
        "returns": [(pick([*ids, *"abcdefghijklmnop"]), pick(ids), pick(["1", "1", "x"]), pick(["2024-07-09", "2024-07-09", "never"])) for _ in range(60)],
    }
    # Line 9 is good until an earlier row with its id, which is refused, lands on day 2; its return goes with it.
    # Line 10 lands after its return.
    fixed = {
        "orders": [],
        "order_items": [(("9", "O1", "P1", "x", "", ""), 2), (("9", "O1", "P1", "1", "", ""), 0), (("10", "O1", "P1", "1", "", ""), 1)],
        "returns": [(("nine", "9", "1", "2024-07-09"), 0), (("ten", "10", "1", "2024-07-09"), 0)],
    }
    feeds = golden_feeds(spark)
    for name, made in rows.items():
        dated = [*fixed[name], *[(r, rng.randrange(3)) for r in made]]
        timed = [(*r, i, landing(day)) for i, (r, day) in enumerate(dated)]
        feeds[name] = spark.createDataFrame(timed, FEEDS[name].schema)
    return feeds


def outcomes(model):
    """Outcome of every row of the three feeds."""
    return {
        (name, r.line_no): r.reason or "kept"
        for name in delivery.KEYS
        for r in getattr(model, name).tagged.select("line_no", "reason").collect()
    }


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_deliveries_equal_cleaning_everything(spark):
    seen = Counter()
    feeds, wh = made_up_feeds(spark, 1), new_warehouse(spark)
    products = RetailModel(feeds).rows("products")
    before = {}
    for end in (landing(1), landing(2), None):
        changed = delivery.clean_delivery(wh, feeds, products, until=end).collect()
        landed = {n: f.where(F.col("received_at") < F.lit(end or landing(9))) if n in delivery.KEYS else f for n, f in feeds.items()}
        model = RetailModel(landed)
        after = outcomes(model)
        want = {(*k, before.get(k), v) for k, v in after.items() if before.get(k) != v}
        assert Counter(map(tuple, changed)) == Counter(want)
        seen.update((r.before, r.after) for r in changed if r.before)
        before = after
    for name in delivery.KEYS:
        table = delivery.delivered_rows(wh, name)
        assert rows(table) == rows(model.rows(name).select(*table.columns))
    refused = model.orders.rejects.union(model.order_items.rejects).union(model.returns.rejects).drop("rejected_at")
    assert rows(delivery.delivered_rejects(wh).drop("rejected_at")) == rows(refused)
    assert delivery.clean_delivery(wh, feeds, products).collect() == []
    # The made-up rows lead to releases, new refusals and displaced first rows.
    assert {("orphan_key", "kept"), ("kept", "orphan_key"), ("kept", "duplicate_key")} <= set(seen)


def test_delivery_that_stops_half_way_is_done_again(spark, monkeypatch):
    feeds, wh = made_up_feeds(spark, 3), new_warehouse(spark)
    products = RetailModel(feeds).rows("products")
    delivery.clean_delivery(wh, feeds, products, until=landing(1))
    old = rows(delivery.delivered_rows(wh, "order_items"))

    def fail(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(type(wh), "append", fail)
        try:
            delivery.clean_delivery(wh, feeds, products)
        except OSError:
            pass
    assert rows(delivery.delivered_rows(wh, "order_items")) == old
    delivery.clean_delivery(wh, feeds, products)
    full = RetailModel(feeds)
    for name in delivery.KEYS:
        table = delivery.delivered_rows(wh, name)
        assert rows(table) == rows(full.rows(name).select(*table.columns))


def test_empty_feeds_make_an_empty_delivery(spark):
    feeds, wh = golden_feeds(spark, orders=[], order_items=[], returns=[]), new_warehouse(spark)
    assert delivery.clean_delivery(wh, feeds, RetailModel(feeds).rows("products")).collect() == []
    assert delivery.delivered_rows(wh, "returns").collect() == []
