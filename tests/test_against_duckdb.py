"""Spark jobs against their DuckDB restatement, on the smallest tables and on the odd ones."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from oracle import assert_same_rows, duckdb_rows
from shopwright import entrypoints as e
from shopwright.plans import duckdb_sql as q

CASES = [
    ("clean_customers", e.clean_customers, q.CLEAN_CUSTOMERS_SQL, 0),
    ("clean_customer_changes", e.clean_customer_changes, q.CLEAN_CUSTOMER_CHANGES_SQL, 0),
    ("clean_products", e.clean_products, q.CLEAN_PRODUCTS_SQL, 0),
    ("clean_orders", e.clean_orders, q.CLEAN_ORDERS_SQL, 0),
    ("clean_order_items", e.clean_order_items, q.CLEAN_ORDER_ITEMS_SQL, 0),
    ("clean_returns", e.clean_returns, q.CLEAN_RETURNS_SQL, 0),
    ("reject_summary", e.reject_summary, q.REJECT_SUMMARY_SQL, 0),
    ("normalize_dates", e.normalize_dates, q.NORMALIZED_DATES_SQL, 0),
    ("title_case_text", e.title_case_text, q.TITLE_CASE_SQL, 0),
    ("parse_amounts", e.parse_amounts, q.PARSED_AMOUNTS_SQL, 0),
    ("dedup_keep_first", e.dedup_keep_first, q.FIRST_LINES_SQL, 0),
    ("returns_per_item", e.returns_per_item, q.RETURNS_PER_ITEM_SQL, 0),
    ("orphan_report", e.orphan_report, q.ORPHAN_REPORT_SQL, 0),
    ("product_key_collisions", e.product_key_collisions, q.PRODUCT_KEY_COLLISIONS_SQL, 0),
    ("dim_customer_scd2", e.dim_customer_scd2, q.DIM_CUSTOMER_SCD2_SQL, 0),
    ("dim_product", e.dim_product, q.DIM_PRODUCT_SQL, 0),
    ("dim_date", e.dim_date, q.DIM_DATE_SQL, 0),
    ("customer_snapshot_as_of", e.customer_snapshot_as_of, q.CUSTOMER_SNAPSHOT_SQL, 0),
    ("fact_for_day", e.fact_for_day, q.FACT_FOR_DAY_SQL, 0),
    ("fct_sales_full", e.fct_sales_full, q.FCT_SALES_SQL, 0),
    ("has_new_data", e.has_new_data, q.HAS_NEW_DATA_SQL, 0),
    ("sales_monthly", e.sales_monthly, q.SALES_MONTHLY_SQL, 0),
    ("quality_gate", e.quality_gate, q.QUALITY_GATE_SQL, 0),
    ("kpi_monthly_revenue", e.kpi_monthly_revenue, q.MONTHLY_REVENUE_KPI_SQL, 0),
    ("kpi_return_rate", e.kpi_return_rate, q.RETURN_RATE_KPI_SQL, 0),
    ("kpi_average_basket", e.kpi_average_basket, q.AVERAGE_BASKET_KPI_SQL, 0),
    ("daily_sales", e.daily_sales, q.DAILY_SALES_SQL, 0),
    ("customer_order_summary", e.customer_order_summary, q.CUSTOMER_ORDER_SUMMARY_SQL, 0),
    ("country_revenue", e.country_revenue, q.COUNTRY_REVENUE_SQL, 0),
    ("late_arrivals", e.late_arrivals, q.LATE_ARRIVALS_SQL, 0),
    ("order_status_mix", e.order_status_mix, q.ORDER_STATUS_MIX_SQL, 0),
    ("returns_by_return_month", e.returns_by_return_month, q.RETURNS_BY_RETURN_MONTH_SQL, 0),
    ("discount_band_revenue", e.discount_band_revenue, q.DISCOUNT_BAND_REVENUE_SQL, 0),
    ("monthly_active_customers", e.monthly_active_customers, q.MONTHLY_ACTIVE_CUSTOMERS_SQL, 0),
    ("basket_size_distribution", e.basket_size_distribution, q.BASKET_SIZE_DISTRIBUTION_SQL, 0),
    ("current_segment_counts", e.current_segment_counts, q.CURRENT_SEGMENT_COUNTS_SQL, 0),
    ("segment_transitions", e.segment_transitions, q.SEGMENT_TRANSITIONS_SQL, 0),
    ("channel_revenue", e.channel_revenue, q.CHANNEL_REVENUE_SQL, 0),
    ("category_monthly_revenue", e.category_monthly_revenue, q.CATEGORY_MONTHLY_REVENUE_SQL, 0),
    ("segment_revenue_monthly", e.segment_revenue_monthly, q.SEGMENT_REVENUE_MONTHLY_SQL, 0),
    ("cohort_revenue", e.cohort_revenue, q.COHORT_REVENUE_SQL, 0),
    ("new_vs_returning_customers", e.new_vs_returning_customers, q.NEW_VS_RETURNING_SQL, 0),
    ("top_products_by_margin", e.top_products_by_margin, q.TOP_PRODUCTS_BY_MARGIN_SQL, 0),
    ("top_products_per_category", e.top_products_per_category, q.TOP_PRODUCTS_PER_CATEGORY_SQL, 0),
    ("return_lag_by_category", e.return_lag_by_category, q.RETURN_LAG_BY_CATEGORY_SQL, 0),
    ("over_returned_lines", e.over_returned_lines, q.OVER_RETURNED_LINES_SQL, 0),
    ("most_returned_category", e.most_returned_category, q.MOST_RETURNED_CATEGORY_SQL, 0),
    ("gate_violations", e.gate_violations, q.GATE_VIOLATIONS_SQL, 0),
    ("publish_checked_orders", e.publish_checked_orders, q.CHECKED_ORDERS_SQL, 0),
    ("customer_version_at_order", e.customer_version_at_order, q.CUSTOMER_VERSION_AT_ORDER_SQL, 0),
    ("heavy_hitter_products", e.heavy_hitter_products, q.HEAVY_HITTER_PRODUCTS_SQL, 0),
    ("days_to_reload", e.days_to_reload, q.DAYS_TO_RELOAD_SQL, 0),
    ("unsold_products", e.unsold_products, q.UNSOLD_PRODUCTS_SQL, 0),
    ("customer_lifetime_value", e.customer_lifetime_value, q.CUSTOMER_LIFETIME_VALUE_SQL, 0),
]

# Folders: the smallest scale for every case, the odd tables for the core chain.
ODD_CASES = {"clean_customers", "clean_orders", "clean_order_items", "clean_returns", "dim_customer_scd2",
             "fct_sales_full", "kpi_return_rate", "kpi_average_basket"}


def _params():
    for name, fn, sql, tol in CASES:
        yield pytest.param("sf0.001", fn, sql, tol, id=f"{name}-sf0.001")
        if name in ODD_CASES:
            yield pytest.param("odd", fn, sql, tol, id=f"{name}-odd")


@pytest.mark.parametrize("folder,fn,sql,tolerance", list(_params()))
def test_matches_duckdb(spark, data_dir, folder, fn, sql, tolerance):
    path = os.path.join(data_dir, folder)
    df = fn(spark, path)
    cols, want = duckdb_rows(path, sql)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], want, Decimal(tolerance))
