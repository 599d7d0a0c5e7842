"""The monthly sales mart and the three KPI reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from shopwright.functions.money import pct, round_money, rounded_ratio

SALES_MONTHLY_SCHEMA = StructType(
    [
        StructField("year_month", StringType()),
        StructField("net_revenue", DecimalType(38, 11)),
        StructField("margin", DecimalType(38, 11)),
        StructField("qty_sold", DecimalType(38, 3)),
        StructField("qty_returned", LongType()),
    ]
)


def sales_monthly(fct: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Net revenue, margin, units sold and returned per calendar month with sales.

    ``fct`` holds fact rows, or their sums per day. They are matched to the
    calendar on their day; rows of days outside it are left out. Months without
    fact rows have no row.
    """
    # One row per calendar day: bounded by the span of order dates, so it is broadcast.
    days = F.broadcast(dim_date.select("order_date", "year_month"))
    return (
        fct.join(days, "order_date", "inner")
        .groupBy("year_month")
        .agg(
            F.sum("net_after_returns").cast(DecimalType(38, 11)).alias("net_revenue"),
            F.sum("margin").cast(DecimalType(38, 11)).alias("margin"),
            F.sum("quantity").cast(DecimalType(38, 3)).alias("qty_sold"),
            F.sum("qty_returned").cast(LongType()).alias("qty_returned"),
        )
    )


def period_over_period(period: str, value: str, places: int) -> Column:
    """Percent change of ``value`` from the previous row in ``period`` order; null first or on a zero base.

    Meant for a frame with one row per period (such as the mart): the window
    has no partition, so it must not run over row-level data.
    """
    prev = F.lag(value).over(Window.orderBy(period))
    return pct(F.col(value) - prev, prev, places)


def kpi_monthly_revenue(mart: DataFrame) -> DataFrame:
    """Per mart month: revenue and margin (2 dp), margin rate and change from the previous mart row (1 dp)."""
    return mart.select(
        "year_month",
        round_money("net_revenue", 2).alias("net_revenue"),
        round_money("margin", 2).alias("margin"),
        pct("margin", "net_revenue", 1).alias("margin_pct"),
        period_over_period("year_month", "net_revenue", 1).alias("variation_pct"),
    ).orderBy("year_month")


def category_lines(fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows paired with every catalogue row of their product, with its category."""
    cats = dim_product.select("product_id", "category")
    return fct.join(cats, "product_id", "inner")


def return_rate_by_category(fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units sold and returned per category, with the unrounded rate as ``_rate``."""
    return (
        category_lines(fct, dim_product)
        .groupBy("category")
        .agg(
            F.sum("quantity").cast(DecimalType(38, 3)).alias("qty_sold"),
            F.sum("qty_returned").cast(LongType()).alias("qty_returned"),
        )
        .withColumn("_rate", F.try_divide(F.col("qty_returned") * F.lit(100), F.col("qty_sold")))
    )


def kpi_return_rate(fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per category: units sold, returned and return rate in percent (2 dp), highest first."""
    rates = return_rate_by_category(fct, dim_product)
    return rates.select(
        "category",
        "qty_sold",
        "qty_returned",
        pct("qty_returned", "qty_sold", 2).alias("return_rate_pct"),
    ).orderBy(F.desc_nulls_last("return_rate_pct"), "category")


def most_returned_category(fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The category with the highest unrounded return rate; ties go to the first name."""
    rates = return_rate_by_category(fct, dim_product).filter(F.col("_rate").isNotNull())
    return (
        rates.orderBy(F.desc("_rate"), F.asc("category"))
        .limit(1)
        .select(
            "category",
            pct("qty_returned", "qty_sold", 2).alias("return_rate_pct"),
            "qty_sold",
            "qty_returned",
        )
    )


def kpi_average_basket(fct: DataFrame) -> DataFrame:
    """Per segment at order time: distinct orders, revenue and revenue per order (2 dp), highest first."""
    per_segment = fct.groupBy("segment_at_order").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("net_after_returns").alias("_revenue"),
    )
    return per_segment.select(
        "segment_at_order",
        "order_count",
        round_money("_revenue", 2).alias("net_revenue"),
        rounded_ratio("_revenue", "order_count", 2).alias("avg_basket"),
    ).orderBy(F.desc_nulls_last("avg_basket"), "segment_at_order")
