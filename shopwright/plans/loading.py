"""Loading the sales fact: one day, a range of days, a resumed range, touched days.

Every load replaces whole order days of the ``fct_sales`` table and appends one
``audit_runs`` row per day, including days that end up empty, so loading twice
equals loading once. A range is built as one set-based plan, in batches of
``days_per_batch`` days (one batch by default); each batch is audited as soon as
it is published, which is what a resumed backfill relies on. With every day the
warehouse keeps the sums, violations and customer sketches that the monthly mart,
the quality gate and the count of active customers are made of.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.functions.dates import year_month
from shopwright.operators.joins import join_point_in_time, quarters_of
from shopwright.operators.validation import union_all
from shopwright.plans import quality, reports
from shopwright.plans.fact import FACT_COLUMNS, FACT_SCHEMA, SOLD_COLUMNS, sales_measures
from shopwright.plans.mart import SALES_MONTHLY_SCHEMA, sales_monthly
from shopwright.plans.model import RetailModel
from shopwright.plans.modelling import calendar
from shopwright.session import stored_aside
from shopwright.sources.warehouse import AUDIT_SCHEMA, DatedTable, Warehouse, utc_now

FACT_TABLE = "fct_sales"


def day_span(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every day from ``start`` to ``end`` included."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def load_days(model: RetailModel, wh: Warehouse, days: list[dt.date], load: str | None = None) -> DataFrame:
    """Replace the given days of the fact with fresh lines and audit each day; returns the audit rows.

    Repeating a load under the same ``load`` name leaves one audit row per day.
    """
    days = sorted(set(days))
    if not days:
        return wh.spark.createDataFrame([], AUDIT_SCHEMA)
    lines = model.sold_lines((days[0], days[-1]), few=len(days) == 1, some=True).select(*SOLD_COLUMNS)
    lines = lines.where(F.col("order_date").isin(days))
    counts = wh.replace_days(lines, FACT_TABLE, "order_date", days, sales_measures)
    return wh.append_audit(FACT_TABLE, counts, load=load)


def load_span(model: RetailModel, wh: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    """Replace every day from ``start`` to ``end`` as :func:`load_days` does, however many there are."""
    lines = model.sold_lines((start, end), few=start == end).select(*SOLD_COLUMNS)
    days = calendar(start, end, wh.spark).select("order_date")
    return wh.append_audit(FACT_TABLE, wh.replace_days(lines, FACT_TABLE, "order_date", days, sales_measures))


def load_fact_day(model: RetailModel, wh: Warehouse, ds: dt.date) -> DataFrame:
    """Idempotently replace day ``ds`` of the fact and log it; returns the day's rows after the load."""
    load_days(model, wh, [ds])
    return wh.read(FACT_TABLE).where(F.col("order_date") == F.lit(ds))


def backfill_fact(
    model: RetailModel, wh: Warehouse, start: dt.date, end: dt.date, days_per_batch: int | None = None
) -> DataFrame:
    """Load every day of ``[start, end]``, empty days included; returns the appended audit rows."""
    audits = []
    while start <= end:
        last = end if days_per_batch is None else min(end, start + dt.timedelta(days=days_per_batch - 1))
        audits.append(load_span(model, wh, start, last))
        if last == end:
            break
        start = last + dt.timedelta(days=1)
    return union_all(audits) if audits else wh.spark.createDataFrame([], AUDIT_SCHEMA)


def first_unaudited_day(wh: Warehouse, start: dt.date, end: dt.date) -> dt.date | None:
    """The first day of the range without a successful fact load in the audit log."""
    audit = wh.read_or_empty("audit_runs").where((F.col("table_name") == FACT_TABLE) & (F.col("status") == "success"))
    days = calendar(start, end, wh.spark)
    return days.join(audit, F.col("order_date") == F.col("run_ds"), "left_anti").agg(F.min("order_date")).first()[0]


def resume_backfill(
    model: RetailModel, wh: Warehouse, start: dt.date, end: dt.date, days_per_batch: int | None = None
) -> DataFrame:
    """Finish a stopped backfill: reload from the first day without a success audit row to ``end``.

    A day cut off before its audit row is loaded again whole; days audited
    before the first gap are not touched.
    """
    first = first_unaudited_day(wh, start, end)
    if first is None:
        return wh.spark.createDataFrame([], AUDIT_SCHEMA)
    return backfill_fact(model, wh, first, end, days_per_batch)


def days_to_reload(model: RetailModel, cutoff: dt.datetime) -> DataFrame:
    """The days of :func:`reports.days_to_reload` over the tables of ``model``."""
    return reports.days_to_reload(
        model.first_lines, model.rows("orders"), model.returns_of_any_line, cutoff, model.clean_lines
    )


def reload_touched_days(model: RetailModel, wh: Warehouse, cutoff: dt.datetime) -> DataFrame:
    """Reload only the order days whose lines changed through rows landed at or after ``cutoff``."""
    touched = days_to_reload(model, cutoff).select("order_date").collect()
    return load_days(model, wh, [r[0] for r in touched])


def log_changes(
    wh: Warehouse, before: DataFrame, after: DataFrame, derive: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Store the rows a reload added to or removed from the fact, log their number per day, and return them.

    ``derive`` adds columns worked out from those compared, to the changed rows only.
    """
    changed = reports.fact_changes(before, after)
    wh.write(derive(changed) if derive else changed, "fact_changes")
    changes = wh.read("fact_changes")
    counts = changes.groupBy("order_date").agg(
        *[F.count_if(F.col("change") == c).alias(f"rows_{c}") for c in ("added", "removed")]
    )
    wh.append(counts.withColumn("logged_at", F.lit(utc_now())), "fact_change_log")
    return changes


def refresh_customer_versions(wh: Warehouse, dim_customer: DataFrame) -> DataFrame:
    """Give every stored sales line the key and segment of its customer's version in a rebuilt dimension.

    Only days with a changed line are written again. Returns per order day the
    number of lines and how many got another key or another segment. A run that
    was cut off can be repeated. Changes are counted per customer and day first; whole
    lines are read only for the days that change.
    """
    stored = wh.read(FACT_TABLE)
    versions = dim_customer.select(
        "customer_id", "valid_from", "valid_to", "customer_sk", F.col("segment").alias("segment_at_order")
    )
    quarters = quarters_of(wh.days(FACT_TABLE).where("rows > 0"), "order_date")

    def renewed(lines: DataFrame) -> DataFrame:
        return join_point_in_time(lines, versions, "customer_id", "order_date", quarters, take=["customer_sk", "segment_at_order"])

    old = {"customer_sk": "_old_sk", "segment_at_order": "_old_segment"}
    lines = F.col("_lines")
    alike = stored.groupBy("customer_id", "order_date", *old).agg(F.count(F.lit(1)).alias("_lines")).withColumnsRenamed(old)

    def other(new: str) -> Column:
        return F.sum(F.when(F.col(new).eqNullSafe(F.col(old[new])), 0).otherwise(lines))

    counts = renewed(alike).groupBy("order_date").agg(
        F.sum(lines).alias("fact_rows"),
        other("customer_sk").alias("rekeyed_rows"),
        other("segment_at_order").alias("resegmented_rows"),
    )
    counts = stored_aside(counts, "version-changes")  # the fact is about to change
    days = [r[0] for r in counts.where("rekeyed_rows > 0 or resegmented_rows > 0").select("order_date").collect()]
    changed = stored.where(F.col("order_date").isin(days)).drop(*old)
    wh.replace_days(renewed(changed).select(*FACT_COLUMNS), FACT_TABLE, "order_date", days)
    return counts


def refresh_sales_monthly(wh: Warehouse, dim_date: DataFrame) -> DataFrame:
    """Rebuild the monthly mart from the sums kept for every day; an absent fact gives an empty mart."""
    if wh.exists(FACT_TABLE):
        mart = sales_monthly(wh.days(FACT_TABLE).where("rows > 0"), dim_date)
    else:
        mart = wh.spark.createDataFrame([], SALES_MONTHLY_SCHEMA)
    wh.write(mart, "sales_monthly")
    return wh.read("sales_monthly")


def loaded_calendar(wh: Warehouse) -> DataFrame:
    """Calendar from the first to the last day that the fact holds."""
    lo, hi = wh.days(FACT_TABLE).where("rows > 0").agg(F.min("order_date"), F.max("order_date")).first()
    return calendar(lo, hi, wh.spark)


def active_customers_by_month(wh: Warehouse) -> DataFrame:
    """Estimated distinct customers of every month with sales, from the sketches kept for every day.

    The relative standard deviation is below 1 %; a customer active on many days counts once a month.
    """
    sketch = F.hll_union_agg("customers")
    return (
        wh.days(FACT_TABLE)
        .where("rows > 0")
        .groupBy(year_month("order_date").alias("year_month"))
        .agg(F.hll_sketch_estimate(sketch).cast("double").alias("active_customers_est"))
    )


def day_measures() -> dict[str, Column]:
    """What the warehouse keeps about every day of the fact: sums for the mart, violations for the gate, its customers."""
    return {
        **{m: F.sum(m).alias(m) for m in ("net_after_returns", "margin", "quantity", "qty_returned")},
        **quality.row_violations(),
        "customers": F.hll_sketch_agg("customer_id", F.lit(14)),
    }


WAREHOUSE_SCHEMAS = {FACT_TABLE: FACT_SCHEMA, "sales_monthly": SALES_MONTHLY_SCHEMA}
DATED_TABLES = {FACT_TABLE: DatedTable("order_date", day_measures, counted="product_id")}
