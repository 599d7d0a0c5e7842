"""The six raw shop feeds: their declared columns and readers.

Every feed column is text exactly as delivered. ``line_no`` is the row's
position in its feed (smaller is earlier) and ``received_at`` the UTC time the
row landed, for the feeds that have it. No type is ever inferred; columns the
feed carries beyond the declared ones are kept as text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType


@dataclass(frozen=True)
class Feed:
    name: str
    key: str
    columns: tuple[str, ...]
    timed: bool

    @property
    def schema(self) -> StructType:
        fields = [StructField(c, StringType()) for c in self.columns]
        fields.append(StructField("line_no", LongType()))
        if self.timed:
            fields.append(StructField("received_at", TimestampType()))
        return StructType(fields)


FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        Feed("customers", "customer_id", ("customer_id", "full_name", "email", "country", "segment", "signup_date"), False),
        Feed("customer_changes", "customer_id", ("customer_id", "change_date", "new_segment"), False),
        Feed("products", "product_id", ("product_id", "product_name", "category", "unit_cost", "list_price"), False),
        Feed("orders", "order_id", ("order_id", "customer_id", "order_date", "status", "channel"), True),
        Feed(
            "order_items",
            "order_item_id",
            ("order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct"),
            True,
        ),
        Feed("returns", "return_id", ("return_id", "order_item_id", "qty_returned", "return_date"), True),
    )
}

FEED_NAMES = tuple(FEEDS)


def feed_path(raw_dir: str, name: str, file_format: str = "parquet") -> str:
    """Location of a feed: the landed table ``<name>_raw.parquet``, or ``<name>.csv`` (a file or a folder of files)."""
    return f"{raw_dir.rstrip('/')}/{name}" + {"parquet": "_raw.parquet", "csv": ".csv", "large_csv": ".csv"}[file_format]


def missing_feeds(spark: SparkSession, raw_dir: str, file_format: str = "parquet") -> list[str]:
    """Paths of the feeds that ``raw_dir`` lacks."""
    missing = []
    for name in FEED_NAMES:
        path = feed_path(raw_dir, name, file_format)
        try:
            spark.read.format("binaryFile").load(path)  # looks the path up without reading it
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing.append(path)
    return missing


def as_text_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Declared columns as text (missing ones null), ``line_no``, ``received_at``, then extra columns as text."""
    declared = set(feed.columns) | {"line_no", "received_at"}
    cols = [
        (F.col(c) if c in df.columns else F.lit(None)).cast("string").alias(c) for c in feed.columns
    ]
    cols.append(F.col("line_no").cast("long").alias("line_no"))
    if feed.timed:
        cols.append(F.col("received_at").cast("timestamp").alias("received_at"))
    extras = [F.col(c).cast("string").alias(c) for c in df.columns if c not in declared]
    return df.select(*cols, *extras)


def read_feed(spark: SparkSession, raw_dir: str, name: str, file_format: str = "parquet") -> DataFrame:
    """Read one feed as text columns plus ``line_no`` and ``received_at``.

    ``csv`` files are read by one task each, ``large_csv`` files by several (:func:`scan_large_csv`).
    """
    if file_format == "csv":
        return scan_csv(spark, feed_path(raw_dir, name, file_format), FEEDS[name], multi_line=True)
    if file_format == "large_csv":
        return scan_large_csv(spark, feed_path(raw_dir, name, file_format), FEEDS[name])
    return as_text_feed(spark.read.parquet(feed_path(raw_dir, name)), FEEDS[name])


def read_feeds(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """All six landed feeds, keyed by feed name."""
    return {name: read_feed(spark, raw_dir, name) for name in FEED_NAMES}


def _csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    options = {"header": True, "escape": '"', "inferSchema": False, "multiLine": multi_line}
    return spark.read.options(**options)


def _positions() -> list[Column]:
    """Where a row of a text or CSV file stands: file, start of the piece read by one task, order within the piece."""
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.monotonically_increasing_id().alias("_pos"),
    ]


def scan_csv(spark: SparkSession, path: str, feed: Feed, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV feed as text and number its rows in file order.

    Quotes are doubled inside quoted fields; an empty field, quoted or not, is
    null, and all other text is kept as it stands. ``multi_line`` allows quoted line
    breaks but stops Spark from splitting a file. ``line_no`` follows file
    path, then split offset, then position inside the split, and is dense
    from 0; ``received_at`` (when the feed has one) is the file's modification
    time.
    """
    return _numbered(_csv_reader(spark, multi_line).csv(path).select("*", *_positions()), feed)


def scan_large_csv(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """As :func:`scan_csv` with quoted line breaks, but several tasks share each file.

    Files must quote every field that holds a quote, as Spark and other CSV writers
    do, and have their header on one line; read others with :func:`scan_csv`. A quote
    that never closes makes the rest of its file one row, there as here (where the
    file's last line break is then left out).
    """
    reader = _csv_reader(spark, multi_line=True)
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in reader.csv(path).columns)
    row = F.from_csv(F.regexp_replace("_record", r"\r\z", ""), schema, {"escape": '"', "multiLine": "true"})
    place = ["line_no", "_mtime"]
    return _landed(_csv_records(spark, path).select(row.alias("_fields"), *place).select("_fields.*", *place), feed)


def _csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of headed CSV files as text, without headers and blank lines, numbered from 0 in file order.

    A line with an odd number of quotes opens or closes a quoted line break. So a
    line starts a record if the number of odd lines before it in the file is even:
    those of earlier pieces, summed over one row per piece, and those above it in
    its own. Records are counted the same way: a piece counts those that start in it
    for either case, as it does not know the earlier pieces. Only lines of records
    with line breaks are then brought together.
    """
    piece = ["_file", "_block"]
    odd = (F.regexp_count("value", F.lit('"')) % 2).alias("_odd")
    filled = (~F.col("value").isin("", "\r")).cast("int").alias("_filled")
    lines = spark.read.text(path, lineSep="\n").select("value", odd, filled, *_positions())

    def before(column: str | Column, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    above = Window.partitionBy(*piece).orderBy("_pos")
    lines = lines.withColumns({"_above": before("_odd", above), "_line": F.row_number().over(above)}).where("_block > 0 or _line > 1")
    # Records that start in the piece if an even (0) or odd (1) number of odd lines precedes it.
    starts = {f"_starts{i}": F.when(F.col("_above") % 2 == i, F.col("_filled")).otherwise(0) for i in (0, 1)}
    lines = lines.withColumns(starts)
    sums = lines.groupBy(*piece).agg(*[F.sum(c).alias(c) for c in ("_odd", *starts)])
    carried = sums.withColumn("_carried", before("_odd", Window.partitionBy("_file").orderBy("_block")) % 2)
    started = F.when(F.col("_carried") == 0, F.col("_starts0")).otherwise(F.col("_starts1"))
    pieces = carried.select(*piece, "_carried", before(started, Window.orderBy(*piece)).alias("_earlier"))

    numbered = lines.withColumns({f"_records{i}": before(f"_starts{i}", above) for i in (0, 1)}).join(F.broadcast(pieces), piece)
    placed = numbered.select(
        "value", "_odd", "_filled", "_file", "_block", "_pos", "_mtime", (F.col("_carried") + F.col("_above")).alias("_before"),
        (F.col("_earlier") + F.when(F.col("_carried") == 0, F.col("_records0")).otherwise(F.col("_records1"))).alias("line_no"),
    )
    whole = (F.col("_before") % 2 == 0) & (F.col("_odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("_block", "_pos", "value")))
    # The record of a line that does not start one is the last that was started above it.
    opened = placed.where(~whole).withColumn("_first", F.when(F.col("_before") % 2 == 0, F.col("line_no")).otherwise(F.col("line_no") - 1))
    broken = opened.groupBy("_mtime", "_first").agg(parts.alias("_parts")).select(
        F.array_join("_parts.value", "\n").alias("_record"), "_mtime", F.col("_first").alias("line_no")
    )
    return placed.where(whole & (F.col("_filled") == 1)).select(F.col("value").alias("_record"), "_mtime", "line_no").unionByName(broken)


def _numbered(raw: DataFrame, feed: Feed) -> DataFrame:
    """The feed's columns of rows with :func:`_positions`, numbered in file order."""
    from shopwright.operators.ordered import dense_key

    numbered = dense_key(raw, "_row", ["_file", "_block", "_pos"])
    return _landed(numbered.withColumn("line_no", F.col("_row") - 1).drop("_file", "_block", "_pos", "_row"), feed)


def _landed(numbered: DataFrame, feed: Feed) -> DataFrame:
    """The feed's columns of numbered rows, landed when their file was written; empty text becomes null."""
    out = numbered.withColumn("received_at", F.col("_mtime")) if feed.timed else numbered
    out = as_text_feed(out.drop("_mtime"), feed)
    return out.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in feed.columns})
