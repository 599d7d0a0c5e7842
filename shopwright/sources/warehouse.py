"""The warehouse: named Parquet tables under one root folder.

Tables are replaced whole, except dated tables, such as the sales fact, and the
append-only audit log. The root is a shared folder (any Hadoop file system URI);
nothing here deletes a path.

Whole days of a dated table are replaced. A load writes its days to a folder of
its own, which nobody reads yet, and then publishes all of them at once by adding
one small file to the table's day log. The log says which load holds each day,
and keeps sums, counts and sketches of the day, so that reports by day or month
and checks need not read the rows again. A load that stops before it publishes
leaves every day as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

AUDIT_SCHEMA = StructType(
    [
        StructField("run_ds", DateType()),
        StructField("table_name", StringType()),
        StructField("rows_loaded", LongType()),
        StructField("status", StringType()),
        StructField("logged_at", TimestampType()),
    ]
)

# Takes less room than Spark's default, for tables that are written once and read often.
COMPRESSION = "zstd"


def utc_now() -> dt.datetime:
    """Current UTC time, as an aware datetime."""
    return dt.datetime.now(dt.timezone.utc)


@dataclass(frozen=True)
class DatedTable:
    """A table whose days are replaced whole.

    ``measures`` gives the aggregates kept for every day beside its number of ``rows``.
    ``counted`` is a column whose values are counted per day, in a table of its own.
    """

    date: str
    measures: Callable[[], Mapping[str, Column]] = dict
    counted: str | None = None


class Warehouse:
    """Parquet tables under ``root``.

    ``schemas`` pins the schema of tables read back; dated tables (``dated``) need one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: dict[str, StructType] | None = None,
        dated: dict[str, DatedTable] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = {"audit_runs": AUDIT_SCHEMA, **(schemas or {})}
        self.dated = dated or {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _reader(self, name: str):
        reader = self.spark.read
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        return reader

    def exists(self, name: str) -> bool:
        """Whether the table's folder exists (listing it, not reading rows)."""
        name = f"{name}_days" if name in self.dated else name
        try:
            self._reader(name).parquet(self.path(name))
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        """The table, with its declared column order when its schema is pinned; of a dated one, the published days."""
        if name in self.dated:
            return self._read_days(name)
        df = self._reader(name).parquet(self.path(name))
        if name in self.schemas:
            df = df.select(*self.schemas[name].fieldNames())
        return df

    def read_or_empty(self, name: str) -> DataFrame:
        """The table, or a typed empty frame when it does not exist."""
        if self.exists(name):
            return self.read(name)
        return self.spark.createDataFrame([], self.schemas[name])

    def write(self, df: DataFrame, name: str) -> None:
        """Replace a whole table."""
        df.write.mode("overwrite").parquet(self.path(name), compression=COMPRESSION)

    def create_if_missing(self, name: str, schema: StructType | None = None) -> None:
        """Create an empty table unless one exists; existing rows are kept."""
        schema = schema or self.schemas[name]
        if name in self.dated:
            if not self.exists(name):
                self.replace_days(self.spark.createDataFrame([], schema), name, self.dated[name].date, [])
            return
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def row_count(self, name: str) -> int | None:
        """Row count, or None when the table does not exist."""
        if name in self.dated and self.exists(name):
            return self.days(name).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        return self.read(name).count() if self.exists(name) else None

    def days(self, name: str) -> DataFrame:
        """The day log of a dated table: per day its ``load``, number of ``rows`` and measures, as last published."""
        date = self.dated[name].date
        log = self.spark.read.parquet(self.path(f"{name}_days")).drop("published_in")
        latest = F.max_by(F.struct(*log.columns), F.struct("published_at", "load")).alias("day")
        return log.groupBy(date).agg(latest).select("day.*")

    def day_counts(self, name: str) -> DataFrame:
        """How many rows every value of the counted column has on each published day of a dated table."""
        table = self.dated[name]
        counts = self.spark.read.parquet(self.path(f"{name}_by_{table.counted}"))
        # One row per day.
        return counts.join(F.broadcast(self.days(name).select(table.date, "load")), [table.date, "load"], "left_semi").drop("load")

    def _read_days(self, name: str) -> DataFrame:
        """The rows of the published days, read from the folders that hold them."""
        date, schema, root = self.dated[name].date, self.schemas[name], self.path(name)
        held = self.days(name).where("rows > 0").select("load", F.col(date).cast("string")).collect()
        if not held:
            return self.spark.createDataFrame([], schema)
        paths = [f"{root}/load={load}/{date}={day}" for load, day in sorted(map(tuple, held))]
        return self._reader(name).option("basePath", root).parquet(*paths).select(*schema.fieldNames())

    def _day_entries(self, name: str, rows: DataFrame) -> DataFrame:
        table = self.dated[name]
        measures = [column.alias(m) for m, column in table.measures().items()]
        return rows.groupBy(table.date).agg(F.count(F.lit(1)).alias("rows"), *measures)

    def _publish(self, entries: DataFrame, name: str, load: str) -> None:
        """Add the days of a load to the day log, in one file: readers see all of them or none."""
        entries = entries.withColumns({"load": F.lit(load), "published_at": F.lit(utc_now())})
        entries.coalesce(1).write.parquet(f"{self.path(f'{name}_days')}/published_in={load}")

    def stage_days(self, df: DataFrame, name: str, days: DataFrame, derive: Callable[[DataFrame], DataFrame] | None = None) -> str:
        """Write the rows of ``df`` on ``days`` (one column) where no reader looks yet; returns the name of the load.

        The rows are rebalanced on the day before writing: adaptive execution
        splits a very large day over several tasks and packs small days
        together, so each day gets few, reasonably sized files. ``derive`` adds
        columns worked out from others only then, so that they are neither moved
        nor sorted: writing by day needs the rows in order of their day.
        """
        date, load = self.dated[name].date, f"l{uuid.uuid4().hex}"
        # As many rows as days of the calendar at most.
        staged = df.join(F.broadcast(days.toDF(date)), date, "left_semi")
        staged = staged.hint("rebalance", date).sortWithinPartitions(date)
        staged = derive(staged) if derive else staged
        staged = staged.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schemas[name]])
        staged.write.partitionBy(date).parquet(f"{self.path(name)}/load={load}", compression=COMPRESSION)
        return load

    def publish_days(self, name: str, load: str, days: DataFrame) -> DataFrame:
        """Make the table hold exactly the rows of ``load`` on ``days``; returns those days with their number of ``rows``."""
        table, schema = self.dated[name], self.schemas[name]
        path = f"{self.path(name)}/load={load}"
        written = self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
        if table.counted:
            counts = written.groupBy(table.date, table.counted).agg(F.count(F.lit(1)).alias("rows"))
            counts.write.parquet(f"{self.path(f'{name}_by_{table.counted}')}/load={load}")
        asked = days.toDF(table.date)
        entries = asked.join(self._day_entries(name, written), table.date, "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
        if self.exists(name):  # days without rows are listed only if they had some
            filled = self.days(name).where("rows > 0").select(table.date)
            emptied = entries.where("rows = 0").join(filled, table.date, "left_semi")
            entries = entries.where("rows > 0").unionByName(emptied)
        else:
            entries = entries.where("rows > 0")
        self._publish(entries, name, load)
        published = self.spark.read.parquet(f"{self.path(f'{name}_days')}/published_in={load}").select(table.date, "rows")
        return asked.join(published, table.date, "left").select(table.date, F.coalesce("rows", F.lit(0)).alias("rows"))

    def replace_days(
        self, df: DataFrame, name: str, date_col: str, days: Iterable[dt.date] | DataFrame,
        derive: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Make the dated table hold exactly ``df``'s rows for every day in ``days``, all at once.

        ``derive`` may add the columns that ``df`` lacks (:meth:`stage_days`).

        Returns each of the days with its number of ``rows``, zero for emptied or empty ones.
        """
        if not isinstance(days, DataFrame):
            days = self.spark.createDataFrame([(d,) for d in sorted(set(days))], f"{date_col} date")
        return self.publish_days(name, self.stage_days(df, name, days, derive), days)

    def append_audit(self, table_name: str, rows_per_day: DataFrame, status: str = "success", load: str | None = None) -> DataFrame:
        """Log one audit row per day (``rows_per_day``: day and number of rows) and return the logged rows.

        Each load has a folder of its own, so a load repeated under the same
        ``load`` name replaces its rows instead of adding them again.
        """
        path = f"{self.path('audit_runs')}/load={load or uuid.uuid4().hex}"
        rows_per_day.toDF("run_ds", "rows_loaded").select(
            "run_ds",
            F.lit(table_name).alias("table_name"),
            "rows_loaded",
            F.lit(status).alias("status"),
            F.lit(utc_now()).alias("logged_at"),
        ).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(path)
