"""Runnable jobs and reports, each a function of ``(spark, raw_dir)``.

``raw_dir`` holds the six landed feeds (``<feed>_raw.parquet``). Jobs that
write tables use a fresh warehouse folder under the cluster's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back. Dates and
the cutoff below are the default parameters of the reports that need one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.operators.joins import join_point_in_time
from shopwright.plans import jobs, loading, mart, publishing, quality, reports, restatements
from shopwright.plans.model import RetailModel
from shopwright.session import scratch_path
from shopwright.sources.feeds import feed_path, read_feeds
from shopwright.sources.warehouse import Warehouse

LOAD_DAY = dt.date(2024, 12, 2)
SNAPSHOT_DAY = dt.date(2025, 1, 1)
BACKFILL_START = dt.date(2024, 7, 1)
BACKFILL_END = dt.date(2025, 6, 30)
RELOAD_CUTOFF = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
# First days of the months from August 2024 to October 2025.
CLOSINGS = [dt.date(2024 + m // 12, m % 12 + 1, 1) for m in range(7, 22)]


def _model(spark: SparkSession, raw_dir: str) -> RetailModel:
    return RetailModel.from_dir(spark, raw_dir)


def new_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse in a new folder under the shared folder."""
    return jobs.open_warehouse(spark, scratch_path(spark, "warehouse"))


# Cleaning -------------------------------------------------------------------


def _clean(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return jobs.clean_feed(_model(spark, raw_dir), new_warehouse(spark), name)


def clean_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _clean(spark, raw_dir, "customers")


def clean_customer_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _clean(spark, raw_dir, "customer_changes")


def clean_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _clean(spark, raw_dir, "products")


def clean_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _clean(spark, raw_dir, "orders")


def clean_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _clean(spark, raw_dir, "order_items")


def clean_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _clean(spark, raw_dir, "returns")


def quarantine_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The rejects table of one full cleaning run."""
    wh = new_warehouse(spark)
    jobs.clean_and_store(read_feeds(spark, raw_dir), wh, _model(spark, raw_dir).run_ts)
    return wh.read("rejects")


def reject_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return reports.reject_summary(m.rejects, m.feeds)


def normalize_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.normalized_dates(read_feeds(spark, raw_dir))


def dedup_keep_first(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.first_lines(read_feeds(spark, raw_dir)["order_items"])


def title_case_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.title_case_names(read_feeds(spark, raw_dir)["customers"])


def parse_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.parsed_amounts(read_feeds(spark, raw_dir)["order_items"])


def returns_per_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.returns_summary(_model(spark, raw_dir).rows("returns"))


def orphan_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return reports.orphan_report(m.rows("order_items"), m.rows("orders"), m.rows("customers"),
                                 m.rows("customer_changes"))


def product_key_collisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return reports.product_key_collisions(m.rows("products"), m.rows("order_items"))


# Dimensions -------------------------------------------------------------------


def dim_customer_scd2(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = new_warehouse(spark)
    wh.write(_model(spark, raw_dir).dim_customer, "dim_customer_scd")
    return wh.read("dim_customer_scd")


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = new_warehouse(spark)
    wh.write(_model(spark, raw_dir).dim_product, "dim_product")
    return wh.read("dim_product")


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = new_warehouse(spark)
    wh.write(_model(spark, raw_dir).dim_date, "dim_date")
    return wh.read("dim_date")


def customer_snapshot_as_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.snapshot_as_of(_model(spark, raw_dir).dim_customer, SNAPSHOT_DAY)


def customer_version_at_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    orders = m.rows("orders").select("line_no", "order_id", "customer_id", "order_date")
    versions = m.dim_customer.select(
        "customer_id", "valid_from", "valid_to", "customer_sk", F.col("segment").alias("segment_at_order")
    )
    return join_point_in_time(
        orders, versions, "customer_id", "order_date", m.order_quarters, take=["customer_sk", "segment_at_order"]
    ).select("line_no", "order_id", "customer_id", "order_date", "customer_sk", "segment_at_order")


def segment_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.segment_transitions(_model(spark, raw_dir).customer_versions)


def current_segment_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.current_segment_counts(_model(spark, raw_dir).dim_customer)


# Fact and loads -------------------------------------------------------------------


def fact_for_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir).fact_for_day(LOAD_DAY)


def fct_sales_full(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole fact, written partitioned by order day as a full backfill leaves it."""
    m = _model(spark, raw_dir)
    wh = new_warehouse(spark)
    if m.calendar_bounds:
        loading.load_span(m, wh, *m.calendar_bounds)
    return wh.read_or_empty("fct_sales")


def has_new_data(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return reports.has_new_data(m.dim_date, m.rows("orders"))


def load_fact_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the day twice into a fresh warehouse: the second load must leave the same rows."""
    m = _model(spark, raw_dir)
    wh = new_warehouse(spark)
    loading.load_fact_day(m, wh, LOAD_DAY)
    return loading.load_fact_day(m, wh, LOAD_DAY)


def backfill_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    return loading.backfill_fact(_model(spark, raw_dir), new_warehouse(spark), BACKFILL_START, BACKFILL_END)


def audit_latest_per_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Backfill the year, load one day again, then summarise the audit log."""
    m = _model(spark, raw_dir)
    wh = new_warehouse(spark)
    loading.backfill_fact(m, wh, BACKFILL_START, BACKFILL_END)
    loading.load_fact_day(m, wh, LOAD_DAY)
    return reports.audit_latest_per_day(wh.read("audit_runs"))


def days_to_reload(spark: SparkSession, raw_dir: str) -> DataFrame:
    return loading.days_to_reload(_model(spark, raw_dir), RELOAD_CUTOFF)


def sales_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    wh = new_warehouse(spark)
    wh.write(mart.sales_monthly(m.fct_sales, m.dim_date), "sales_monthly")
    return wh.read("sales_monthly")


# Warehouse jobs -------------------------------------------------------------------


def extract_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    return jobs.extract_sources(spark, raw_dir, new_warehouse(spark))


def publish_reference_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return jobs.publish_reference_tables(new_warehouse(spark), m, m.rejects)


def run_transform(spark: SparkSession, raw_dir: str) -> DataFrame:
    return jobs.run_transform(spark, raw_dir, new_warehouse(spark))


def run_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish a warehouse, then run the daily job for the load day; a failed gate still reports sizes."""
    wh = new_warehouse(spark)
    jobs.run_transform(spark, raw_dir, wh)
    try:
        return jobs.run_warehouse(wh, LOAD_DAY)
    except quality.QualityGateError:
        return jobs.table_row_counts(wh)


def table_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sizes after a published transform, a load of every calendar day and the mart."""
    wh = new_warehouse(spark)
    jobs.build_warehouse(spark, raw_dir, wh)
    return jobs.table_row_counts(wh)


def quality_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return quality.gate_report(m.fct_sales, m.dim_product)


def gate_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return quality.gate_violations(m.fct_sales, m.dim_product)


def publish_checked_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return publishing.publish_checked_orders(new_warehouse(spark), m.fct_sales, m.dim_product)


# KPIs and reports -------------------------------------------------------------------


def kpi_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return mart.kpi_monthly_revenue(mart.sales_monthly(m.fct_sales, m.dim_date))


def kpi_return_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return mart.kpi_return_rate(m.fct_sales, m.dim_product)


def most_returned_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return mart.most_returned_category(m.fct_sales, m.dim_product)


def kpi_average_basket(spark: SparkSession, raw_dir: str) -> DataFrame:
    return mart.kpi_average_basket(_model(spark, raw_dir).fct_sales)


def daily_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_sales(_model(spark, raw_dir).fct_sales)


def category_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return reports.category_monthly_revenue(m.fct_sales, m.dim_product)


def channel_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.channel_revenue(_model(spark, raw_dir).fct_sales)


def country_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.country_revenue(_model(spark, raw_dir).wide_fact)


def top_products_by_margin(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_products_by_margin(_model(spark, raw_dir).fct_sales)


def top_products_per_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return reports.top_products_per_category(m.fct_sales, m.rows("products"))


def return_lag_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return reports.return_lag_by_category(m.fct_sales, m.rows("returns"), m.rows("products"))


def over_returned_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return reports.over_returned_lines(m.fct_sales, m.rows("returns"))


def customer_order_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.customer_order_summary(_model(spark, raw_dir).fct_sales)


def monthly_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_active_customers(_model(spark, raw_dir).fct_sales)


def approx_monthly_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_monthly_active_customers(_model(spark, raw_dir).fct_sales)


def approx_order_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_order_value_quantiles(_model(spark, raw_dir).fct_sales)


def heavy_hitter_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.heavy_hitter_products(_model(spark, raw_dir).fct_sales)


def basket_size_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.basket_size_distribution(_model(spark, raw_dir).fct_sales)


def discount_band_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.discount_band_revenue(_model(spark, raw_dir).fct_sales)


def cohort_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.cohort_revenue(_model(spark, raw_dir).wide_fact)


def segment_revenue_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.segment_revenue_monthly(_model(spark, raw_dir).fct_sales)


def new_vs_returning_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.new_vs_returning_customers(_model(spark, raw_dir).fct_sales)


def late_arrivals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.late_arrivals(_model(spark, raw_dir).rows("orders"))


def order_status_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.order_status_mix(_model(spark, raw_dir).rows("orders"))


def returns_by_return_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return reports.returns_by_return_month(m.rows("returns"), m.rows("order_items"))


def unsold_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return reports.unsold_products(m.rows("products"), m.fct_sales)


def customer_lifetime_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.customer_lifetime_value(_model(spark, raw_dir).fct_sales)


def category_return_reasons(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    reasons = spark.read.parquet(feed_path(raw_dir, "return_reasons"))
    return reports.category_return_reasons(m.rows("returns"), m.rows("order_items"), m.rows("products"), reasons)


def bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.bought_together(_model(spark, raw_dir).fct_sales)


def order_line_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return reports.order_line_outcomes(m.order_items.tagged, m.orders.tagged, m.rows("products"))


def revenue_restatements(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return restatements.revenue_restatements(m.feeds, m.rows("products"), CLOSINGS)
