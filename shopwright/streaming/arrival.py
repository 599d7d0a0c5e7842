"""Streaming jobs over order files as they land.

Order files land in a folder (each file under a new name). A file stream reads
them oldest first; each micro-batch is handled in ``foreachBatch`` and writes
its outputs under ``batch_id=<n>`` with an overwrite, so replaying a batch
after a restart rewrites the same rows instead of adding them again. Progress
lives in the checkpoint folder, so a stopped job resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopwright.functions.dates import utc_date
from shopwright.plans import fact, loading
from shopwright.plans.cleaning import clean_orders
from shopwright.plans.jobs import clean_feed, gate_report
from shopwright.plans.model import RetailModel
from shopwright.sources.feeds import FEEDS
from shopwright.sources.warehouse import Warehouse, utc_now


def order_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed order files as a stream of text rows, oldest file first."""
    return (
        spark.readStream.schema(FEEDS["orders"].schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _batch_path(wh: Warehouse, table: str, batch_id: int) -> str:
    return f"{wh.path(table)}/batch_id={batch_id}"


def stream_clean_orders(spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Clean orders as they land: kept rows to ``stream_orders``, rejects to ``stream_rejects``.

    Also records per batch and UTC landing day how many rows arrived, were
    kept and were rejected for each reason (``stream_order_counts``). Returns
    those counts summed per landing day.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_orders(batch, F.lit(utc_now()).cast("timestamp")).persist()
        try:
            cleaned.rows.write.mode("overwrite").parquet(_batch_path(wh, "stream_orders", batch_id))
            cleaned.rejects.write.mode("overwrite").parquet(_batch_path(wh, "stream_rejects", batch_id))
            counts = cleaned.tagged.groupBy(utc_date("received_at").alias("received_date")).agg(
                F.count(F.lit(1)).alias("arrived"),
                F.count_if(F.col("reason").isNull()).alias("cleaned"),
                F.count_if(F.col("reason") == "missing_key").alias("missing_key"),
                F.count_if(F.col("reason") == "invalid_date").alias("invalid_date"),
            )
            counts.write.mode("overwrite").parquet(_batch_path(wh, "stream_order_counts", batch_id))
        finally:
            cleaned.unpersist()

    _run(order_stream(spark, landing_dir), handle, checkpoint)
    return (
        wh.read("stream_order_counts")
        .groupBy("received_date")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("arrived", "cleaned", "missing_key", "invalid_date")])
    )


def load_on_arrival(
    spark: SparkSession,
    landing_dir: str,
    feeds: dict[str, DataFrame],
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Reload the order days each batch of landed orders touches, then refresh the mart and run the gate.

    ``feeds`` are the complete raw feeds other than orders; they are cleaned
    and stored, and the customer dimension built, once before the stream starts. So are the
    returned units and the cost of every line, which a batch only joins to its orders.
    Each batch's cleaned orders are stored under ``arrived_orders`` by order day.
    Every day with a completed order in the batch is rebuilt whole from the orders
    received for it so far (late orders thus update their old day), with one audit
    row per day, also if the batch is handled again after a failure. The mart and
    the gate follow every batch, even one without completed orders, from what is
    kept for every day. The gate report of each batch goes to ``gate_runs``; a
    failed gate does not stop later batches.
    """
    run_ts = utc_now()
    base = RetailModel(feeds, run_ts)
    stored = {name: clean_feed(base, wh, name) for name in ("products", "customers", "customer_changes")}
    stored["order_items"] = clean_feed(RetailModel(feeds, run_ts, cleaned_rows=dict(stored)), wh, "order_items")
    stored["returns"] = clean_feed(RetailModel(feeds, run_ts, cleaned_rows=dict(stored)), wh, "returns")
    cleaned = RetailModel(feeds, run_ts, cleaned_rows=dict(stored))
    wh.write(fact.valued_lines(stored["order_items"], cleaned.catalogue, stored["returns"]), "valued_lines")
    stored["valued_lines"] = wh.read("valued_lines")
    wh.write(cleaned.dim_customer, "dim_customer_scd")
    dim_customer = wh.read("dim_customer_scd")
    wh.create_if_missing(loading.FACT_TABLE)
    stream = f"{zlib.crc32(checkpoint.encode()):08x}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_orders(batch, F.lit(run_ts).cast("timestamp"))
        store_arrivals(cleaned.rows, wh, batch_id)
        completed = wh.spark.read.parquet(_batch_path(wh, "arrived_orders", batch_id)).where("status = 'completed'")
        days = [r[0] for r in completed.select("order_date").distinct().collect()]
        orders = arrivals_on(wh, days)
        model = RetailModel(feeds, run_ts, cleaned_rows={**stored, "orders": orders}, dim_customer=dim_customer)
        loading.load_days(model, wh, days, load=f"stream-{stream}-batch-{batch_id}")
        loading.refresh_sales_monthly(wh, loading.loaded_calendar(wh))
        report = gate_report(wh, model.dim_product)
        report.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            _batch_path(wh, "gate_runs", batch_id)
        )

    return _run(order_stream(spark, landing_dir, files_per_batch), handle, checkpoint)


def store_arrivals(orders: DataFrame, wh: Warehouse, batch_id: int) -> None:
    """Store the cleaned orders of a batch by order day, in place of any that the batch stored before."""
    orders.hint("rebalance", "order_date").write.mode("overwrite").partitionBy("order_date").parquet(
        _batch_path(wh, "arrived_orders", batch_id)
    )


def arrivals_on(wh: Warehouse, days: list[dt.date]) -> DataFrame:
    """All orders received so far that are dated on one of ``days``; folders of other days are not read."""
    orders = wh.spark.read.parquet(wh.path("arrived_orders"))
    return orders.where(F.col("order_date").isin(days)).drop("batch_id")


def fact_by_day(wh: Warehouse) -> DataFrame:
    """Rows and exact net after returns per order day of the stored fact."""
    return wh.read("fct_sales").groupBy("order_date").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("net_after_returns").cast("decimal(38,11)").alias("net_after_returns"),
    )


def arrival_audit_log(wh: Warehouse) -> DataFrame:
    """The audit rows the streaming load appended."""
    return wh.read("audit_runs")


