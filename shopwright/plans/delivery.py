"""Cleaned orders, order lines and returns kept up to date delivery by delivery.

A delivery is what landed since the one before. Only its rows are cleaned;
stored rows are looked up by key and judged again only where the delivery can
change their outcome:

* a row stops being the first of its key when one with a smaller feed position
  lands, and becomes a ``duplicate_key``;
* a return refused as ``orphan_key`` is released when its order line lands, and
  a kept one is refused when its line is replaced by one that is itself refused.

Each feed has a log, ``delivered_<feed>``, with one folder per delivery. It holds
the rows judged in that delivery, kept or refused, and names for each row judged
again the delivery whose entry it replaces. Stored files are never rewritten. A
delivery counts once its entry in ``deliveries`` is written, which is the last
step, so readers see all of its changes or none, and one that stopped half way
is simply done again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopwright.operators.joins import as_lookup
from shopwright.operators.validation import FIRST, REASON, Cleaned, quarantine, union_all
from shopwright.plans import cleaning
from shopwright.sources.warehouse import Warehouse, utc_now

KEYS = {"orders": "order_id", "order_items": "order_item_id", "returns": "return_id"}
COLUMNS = {
    "orders": "order_id string, customer_id string, order_date date, status string, channel string",
    "order_items": "order_item_id string, order_id string, product_id string, quantity decimal(12,3), "
    "unit_price decimal(14,4), discount_pct decimal(7,4)",
    "returns": "return_id string, order_item_id string, qty_returned decimal(12,3), return_date date",
}
POSITION = "line_no bigint, received_at timestamp"
# ``before`` and ``replaces`` are null for rows judged for the first time.
VERDICT = "reason string, before string, replaces string, judged_at timestamp"
DELIVERIES = "deliveries"
# ``until`` is the end of the delivery in microseconds since 1970.
DELIVERIES_SCHEMA = "load string, until bigint, published_at timestamp"
KEPT = "kept"


def _log_schema(feed: str) -> StructType:
    return StructType.fromDDL(f"{COLUMNS[feed]}, {POSITION}, {VERDICT}")


def _deliveries(wh: Warehouse) -> list:
    """Published deliveries, one small row each, oldest first."""
    if not wh.exists(DELIVERIES):
        return []
    return wh.spark.read.schema(DELIVERIES_SCHEMA).parquet(wh.path(DELIVERIES)).orderBy("until", "published_at").collect()


def _log(wh: Warehouse, feed: str, loads: list[str]) -> DataFrame:
    """All entries of the given deliveries with their ``load``."""
    schema = _log_schema(feed).add("load", "string")
    if not loads:
        return wh.spark.createDataFrame([], schema)
    root = wh.path(f"delivered_{feed}")
    return wh.spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/load={load}" for load in loads])


def _standing(wh: Warehouse, feed: str, loads: list[str]) -> DataFrame:
    """The entries that no later delivery replaced: one per landed row."""
    log = _log(wh, feed, loads)
    replaced = log.where(F.col("replaces").isNotNull()).select("line_no", F.col("replaces").alias("load"))
    return log.join(replaced, ["line_no", "load"], "left_anti")


def delivered_rows(wh: Warehouse, feed: str) -> DataFrame:
    """The cleaned table of ``feed`` (``orders``, ``order_items`` or ``returns``) after the latest delivery."""
    columns = StructType.fromDDL(f"{COLUMNS[feed]}, {POSITION}").fieldNames()
    return _standing(wh, feed, [d.load for d in _deliveries(wh)]).where(F.col(REASON).isNull()).select(*columns)


def delivered_rejects(wh: Warehouse) -> DataFrame:
    """The quarantine of the three feeds after the latest delivery."""
    loads = [d.load for d in _deliveries(wh)]
    return union_all([quarantine(_standing(wh, f, loads), f, key, F.col("judged_at")) for f, key in KEYS.items()])


class _Firsts:
    """First positions per key of newly landed rows, compared with the stored ones.

    ``stored`` holds at most one row per key, and so do the positions of the new
    rows: however often a key is repeated, it meets only one stored row.
    """

    def __init__(self, landed: DataFrame, stored: DataFrame, key: str):
        new = landed.groupBy(F.col(key).alias("_key")).agg(F.min("line_no").alias("_new_line"))
        met = stored.join(new, F.col(key).eqNullSafe(F.col("_key")))
        beaten = met.where(F.col("line_no") < F.col("_new_line")).select("_new_line")
        self._lines = new.join(beaten, "_new_line", "left_anti").select(F.col("_new_line").alias("line_no"), F.lit(True).alias(FIRST))
        self.displaced = met.where(F.col("_new_line") < F.col("line_no")).select(*stored.columns)

    def mark(self, raw: DataFrame, key: str) -> DataFrame:
        """Mark the new rows that are the first of their key among all rows."""
        return raw.join(self._lines, "line_no", "left").withColumn(FIRST, F.coalesce(F.col(FIRST), F.lit(False)))


def _first_verdicts(cleaned: Cleaned) -> DataFrame:
    return cleaned.tagged.select(*cleaned.columns, REASON, *[F.lit(None).cast("string").alias(c) for c in ("before", "replaces")])


def _new_verdicts(stored: DataFrame, reason: Column) -> DataFrame:
    """Stored rows with a new ``reason``, for those whose outcome it changes."""
    judged = stored.withColumns({"_reason": reason, "before": F.coalesce(F.col(REASON), F.lit(KEPT)), "replaces": F.col("load")})
    changed = judged.where(~F.col("_reason").eqNullSafe(F.col(REASON)))
    return changed.withColumn(REASON, F.col("_reason")).drop("_reason", "load", "judged_at")


def _known_lines(items: DataFrame) -> DataFrame:
    """Which order lines this delivery's entries add to, or take from, the cleaned lines: ``order_item_id, _known``."""
    added = F.col(REASON).isNull()
    touched = items.where(added | (F.col("before") == KEPT))
    return touched.groupBy(F.col("order_item_id").alias("_line")).agg(F.max(added).alias("_known"))


def clean_delivery(
    wh: Warehouse, feeds: dict[str, DataFrame], products: DataFrame, until: dt.datetime | None = None
) -> DataFrame:
    """Clean what landed since the last delivery and update the three cleaned tables and their quarantine.

    ``feeds`` are the raw ``orders``, ``order_items`` and ``returns``; rows with
    ``received_at`` from the end of the last delivery up to, not including,
    ``until`` (default: all that has landed) are taken. Rows without a landing
    time belong to the first delivery. ``products`` is the cleaned catalogue; if it
    changes, start anew in an empty warehouse. Returns ``source, line_no, before,
    after`` for every row whose outcome changed: ``kept`` or the reason of its
    refusal, ``before`` being null for new rows. Without new rows nothing changes.
    """
    products = as_lookup(products, products.count())
    past = _deliveries(wh)
    loads, load = [d.load for d in past], f"l{uuid.uuid4().hex}"
    landed_at = F.col("received_at")
    if until is None:
        latest = union_all([feeds[f].select("received_at") for f in KEYS]).agg(F.max(F.unix_micros("received_at")))
        end = (latest.first()[0] or 0) + 1
    else:
        end = int(until.timestamp()) * 1_000_000 + until.microsecond
    inside = landed_at < F.timestamp_micros(F.lit(end))
    if past:
        inside &= landed_at >= F.timestamp_micros(F.lit(past[-1].until))
    else:
        inside |= landed_at.isNull()
    new = {f: feeds[f].where(inside) for f in KEYS}
    now = F.lit(utc_now()).cast("timestamp")

    def keep(feed: str, verdicts: list[DataFrame]) -> None:
        names = _log_schema(feed).fieldNames()
        rows = union_all([v.withColumn("judged_at", now).select(*names) for v in verdicts])
        rows.write.parquet(f"{wh.path(f'delivered_{feed}')}/load={load}")

    def stored_firsts(feed: str) -> DataFrame:
        return _standing(wh, feed, loads).where(~F.col(REASON).eqNullSafe(F.lit("duplicate_key")))

    keep("orders", [_first_verdicts(cleaning.clean_orders(new["orders"], now))])

    firsts = _Firsts(new["order_items"], stored_firsts("order_items"), "order_item_id")
    items = cleaning.clean_order_items(new["order_items"], products, now, firsts.mark)
    duplicate = F.lit("duplicate_key")
    keep("order_items", [_first_verdicts(items), _new_verdicts(firsts.displaced, duplicate)])

    stored = stored_firsts("returns")
    firsts = _Firsts(new["returns"], stored, "return_id")
    # Of all stored lines only those that the new returns name are joined to them.
    named = new["returns"].select("order_item_id").distinct()
    lines = _standing(wh, "order_items", [*loads, load]).where(F.col(REASON).isNull()).join(named, "order_item_id", "left_semi")
    returns = cleaning.clean_returns(new["returns"], lines, now, firsts.mark)
    touched = stored.join(_known_lines(_log(wh, "order_items", [load])), F.col("order_item_id") == F.col("_line"))
    touched = touched.join(firsts.displaced.select("line_no"), "line_no", "left_anti")
    reason = (
        F.when(F.col("qty_returned").isNull(), F.lit("invalid_quantity"))
        .when(~F.col("_known"), F.lit("orphan_key"))
        .when(F.col("return_date").isNull(), F.lit("invalid_date"))
    )
    keep("returns", [_first_verdicts(returns), _new_verdicts(firsts.displaced, duplicate), _new_verdicts(touched, reason)])

    entry = wh.spark.range(1).select(
        F.lit(load).alias("load"), F.lit(end).cast("long").alias("until"), now.alias("published_at")
    )
    wh.append(entry, DELIVERIES)
    outcome = F.coalesce(F.col(REASON), F.lit(KEPT)).alias("after")
    return reduce(
        DataFrame.unionByName,
        [_log(wh, f, [load]).select(F.lit(f).alias("source"), "line_no", "before", outcome) for f in KEYS],
    )
