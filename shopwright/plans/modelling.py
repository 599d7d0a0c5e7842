"""Dimensions of the star schema: customers (type 2), products and calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.dates import year_month
from shopwright.operators.joins import quarters_of
from shopwright.operators.scd2 import build_versions, close_and_number, merge_changes

CUSTOMER_CARRIED = ("full_name", "email", "country", "signup_date")
DIM_CUSTOMER_COLUMNS = (
    "customer_sk", "customer_id", "full_name", "email", "country", "signup_date", "segment",
    "valid_from", "valid_to", "is_current",
)
DIM_PRODUCT_COLUMNS = ("product_id", "product_name", "category", "unit_cost", "list_price")
DIM_DATE_COLUMNS = ("order_date", "year", "month", "year_month", "quarter")


def customer_versions(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions of every cleaned customer with their ordering columns.

    A base version holds the register's segment from 1900-01-01; each cleaned
    change of a known customer opens a version with its new segment, even when
    the segment does not change.
    """
    return build_versions(
        customers, changes, "customer_id", "segment", "new_segment", "change_date", CUSTOMER_CARRIED
    )


def dim_customer_scd2(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """The type-2 customer dimension with dense surrogate keys.

    ``customer_sk`` numbers all versions 1..N by the customer's feed position,
    then version order; it is renumbered on every build.
    """
    keyed = close_and_number(customer_versions(customers, changes), "customer_sk")
    return keyed.select(*DIM_CUSTOMER_COLUMNS)


def merge_customer_changes(dim: DataFrame, customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert a batch of cleaned segment changes into an existing customer dimension."""
    merged = merge_changes(
        dim, customers, changes, "customer_id", "customer_sk", "segment", "new_segment", "change_date",
        CUSTOMER_CARRIED,
    )
    return merged.select(*DIM_CUSTOMER_COLUMNS)


def dim_product(products: DataFrame) -> DataFrame:
    """The cleaned catalogue as the product dimension; repeated ids stay repeated."""
    return products.select(*DIM_PRODUCT_COLUMNS)


def order_days(orders: DataFrame) -> DataFrame:
    """One row: first and last cleaned order date of any status (null without orders) and the ``quarters`` with orders."""
    return quarters_of(orders, "order_date", F.min("order_date").alias("first"), F.max("order_date").alias("last"))


def calendar(lo: dt.date | None, hi: dt.date | None, spark) -> DataFrame:
    """One row per day from ``lo`` to ``hi`` included, with calendar parts."""
    if lo is None:
        days = spark.createDataFrame([], "order_date date")
    else:
        days = spark.range(1).select(
            F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 day"))).alias("order_date")
        )
    return days.select(
        "order_date",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        year_month("order_date").alias("year_month"),
        F.quarter("order_date").alias("quarter"),
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Calendar from the first to the last cleaned order date, whatever the status."""
    lo, hi, _ = order_days(orders).first()
    return calendar(lo, hi, orders.sparkSession)
