"""End-to-end jobs: from raw feeds to published dimensions, and the daily warehouse run.

``run_transform`` stages the feeds, runs the six cleaners (products before
order lines before returns), builds the dimensions and publishes them with the
rejects. ``run_warehouse`` loads one day when it has completed orders, then
refreshes the mart and enforces the quality gate, and reports table sizes.
Each step reads what the previous one wrote, so lineage stays short.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from shopwright.operators.validation import union_all
from shopwright.plans import loading, modelling, quality
from shopwright.plans.model import CLEANED, RetailModel
from shopwright.sources.feeds import FEED_NAMES, FEEDS, missing_feeds, read_feed
from shopwright.sources.warehouse import Warehouse, utc_now

REJECTS_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("business_key", StringType()),
        StructField("reason", StringType()),
        StructField("rejected_at", TimestampType()),
    ]
)
EVENTS_SCHEMA = StructType([StructField("event", StringType()), StructField("at", TimestampType())])

PUBLISHED = ("dim_customer_scd", "dim_product", "dim_date", "rejects", "audit_runs")
REPORTED = ("dim_customer_scd", "dim_product", "dim_date", "fct_sales", "sales_monthly", "rejects")

COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The retail warehouse under ``root`` with the schemas of its fixed-layout tables."""
    return Warehouse(
        spark,
        root,
        {**loading.WAREHOUSE_SCHEMAS, "rejects": REJECTS_SCHEMA, "curated_events": EVENTS_SCHEMA},
        loading.DATED_TABLES,
    )


def _counts(wh: Warehouse, names) -> DataFrame:
    return wh.spark.createDataFrame([(n, wh.row_count(n)) for n in names], COUNT_SCHEMA)


def extract_sources(spark: SparkSession, raw_dir: str, wh: Warehouse, file_format: str = "parquet") -> DataFrame:
    """Stage the six feeds as text, after checking that all exist; clears the previous rejects.

    The feeds are landed Parquet tables or, with ``file_format`` ``csv`` or
    ``large_csv``, headed CSV files. Returns one row per feed with the number of rows staged.
    """
    if missing := missing_feeds(spark, raw_dir, file_format):
        raise FileNotFoundError(f"missing feed(s): {', '.join(missing)}")
    for name in FEED_NAMES:
        wh.write(read_feed(spark, raw_dir, name, file_format), f"staging/{name}")
    wh.write(spark.createDataFrame([], REJECTS_SCHEMA), "rejects")
    return _counts(wh, [f"staging/{n}" for n in FEED_NAMES]).select(
        F.regexp_replace("table_name", "^staging/", "").alias("feed"), F.col("row_count").alias("rows_staged")
    )


def staged_feeds(wh: Warehouse) -> dict[str, DataFrame]:
    return {n: wh.spark.read.schema(FEEDS[n].schema).parquet(wh.path(f"staging/{n}")) for n in FEED_NAMES}


def clean_feed(model: RetailModel, wh: Warehouse, name: str) -> DataFrame:
    """Run one cleaner, writing its kept rows to ``clean/<feed>`` and its rejects to ``quarantine/<feed>``.

    The tagged rows are persisted while both outputs are written. Returns the
    stored cleaned table.
    """
    result = getattr(model, name).persist()
    try:
        wh.write(result.rows, f"clean/{name}")
        wh.write(result.rejects, f"quarantine/{name}")
    finally:
        result.unpersist()
    return wh.read(f"clean/{name}")


def clean_and_store(feeds: dict[str, DataFrame], wh: Warehouse, run_ts: dt.datetime) -> RetailModel:
    """Run the six cleaners and write one ``rejects`` table with all their rejects.

    Products are cleaned before order lines and order lines before returns;
    each later cleaner reads the stored output of the earlier one. Returns a
    model over the stored cleaned tables.
    """
    stored: dict[str, DataFrame] = {}
    for name in ("products", "order_items", "returns", "customers", "customer_changes", "orders"):
        model = RetailModel(feeds, run_ts, cleaned_rows=dict(stored))
        stored[name] = clean_feed(model, wh, name)
    wh.write(union_all([wh.read(f"quarantine/{n}") for n in CLEANED]), "rejects")
    return RetailModel.from_cleaned(stored)


def stored_cleaned(wh: Warehouse) -> dict[str, DataFrame]:
    return {n: wh.read(f"clean/{n}") for n in CLEANED}


def publish_reference_tables(wh: Warehouse, model: RetailModel, rejects: DataFrame | None = None) -> DataFrame:
    """Replace the three dimensions and (when given) the rejects; create ``audit_runs`` if missing.

    Returns the row count of each published table.
    """
    wh.write(model.dim_customer, "dim_customer_scd")
    wh.write(model.dim_product, "dim_product")
    wh.write(model.dim_date, "dim_date")
    if rejects is not None:
        wh.write(rejects, "rejects")
    wh.create_if_missing("audit_runs")
    return _counts(wh, PUBLISHED)


def run_transform(
    spark: SparkSession, raw_dir: str, wh: Warehouse, run_ts: dt.datetime | None = None, file_format: str = "parquet"
) -> DataFrame:
    """Extract, clean, model and publish in one run; signals downstream loads at the end."""
    extract_sources(spark, raw_dir, wh, file_format)
    cleaned = clean_and_store(staged_feeds(wh), wh, run_ts or utc_now())
    counts = publish_reference_tables(wh, cleaned)
    wh.append(spark.createDataFrame([("curated_published", utc_now())], EVENTS_SCHEMA), "curated_events")
    return counts


def warehouse_model(wh: Warehouse) -> RetailModel:
    """Model over the stored cleaned tables and the published customer dimension and calendar."""
    return RetailModel.from_cleaned(stored_cleaned(wh), wh.read("dim_customer_scd"), wh.read("dim_date"))


def build_warehouse(spark: SparkSession, raw_dir: str, wh: Warehouse, file_format: str = "parquet") -> DataFrame:
    """Transform the feeds, load every calendar day and refresh the mart; returns the stored fact."""
    run_transform(spark, raw_dir, wh, file_format=file_format)
    model = warehouse_model(wh)
    if model.calendar_bounds:
        loading.backfill_fact(model, wh, *model.calendar_bounds)
    loading.refresh_sales_monthly(wh, wh.read("dim_date"))
    return wh.read_or_empty("fct_sales")


def has_new_data(wh: Warehouse, ds: dt.date) -> bool:
    """Whether a completed cleaned order exists on ``ds`` (what is loaded is not looked at)."""
    orders = wh.read("clean/orders")
    return not orders.where((F.col("order_date") == F.lit(ds)) & (F.col("status") == "completed")).isEmpty()


def table_row_counts(wh: Warehouse) -> DataFrame:
    """Row counts of the six reported tables; null for a missing one."""
    return _counts(wh, REPORTED)


def gate_report(wh: Warehouse, dim_product: DataFrame) -> DataFrame:
    """The gate over the stored fact, from the violations and products kept for every day."""
    loaded = wh.exists("fct_sales")
    days, sold = (wh.days("fct_sales"), wh.day_counts("fct_sales")) if loaded else (None, None)
    return quality.gate_report_by_day(days, sold, dim_product)


def run_warehouse(wh: Warehouse, ds: dt.date) -> DataFrame:
    """Daily run: when ``ds`` has completed orders, load it, refresh the mart and enforce the gate.

    Raises :class:`QualityGateError` after the writes when the gate fails;
    otherwise prints and returns the table row counts.
    """
    if has_new_data(wh, ds):
        model = warehouse_model(wh)
        loading.load_fact_day(model, wh, ds)
        loading.refresh_sales_monthly(wh, wh.read("dim_date"))
        quality.enforce(gate_report(wh, wh.read("dim_product")))
    counts = table_row_counts(wh)
    for name, n in counts.collect():
        print(f"{name}: {n}")
    return counts


def merge_customer_changes(wh: Warehouse, customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert a batch of cleaned changes into the stored customer dimension, in place.

    The merged dimension is checkpointed to the shared folder before it
    replaces the table it was read from.
    """
    merged = modelling.merge_customer_changes(wh.read("dim_customer_scd"), customers, changes)
    wh.write(merged.checkpoint(eager=True), "dim_customer_scd")
    return wh.read("dim_customer_scd")
