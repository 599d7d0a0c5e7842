"""The retail model: cleaned feeds, dimensions and fact derived lazily from raw feeds.

:class:`RetailModel` wires the cleaners, dimension builders and fact builder
together. Every property is a lazy DataFrame built once per model; actions
happen only where a job needs a scalar (the calendar bounds) or writes.
A model can also start from cleaned tables stored earlier
(:meth:`RetailModel.from_cleaned`), as the daily load does.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.operators.joins import as_lookup, quarters_of
from shopwright.operators.validation import FIRST, REASON, Cleaned, keep_first_of_key, union_all
from shopwright.plans import cleaning, fact, modelling
from shopwright.session import stored_aside
from shopwright.sources.feeds import read_feeds
from shopwright.sources.warehouse import utc_now

CLEANED = ("customers", "customer_changes", "products", "orders", "order_items", "returns")


class RetailModel:
    """Lazy cleaned tables, dimensions and fact over six raw text feeds."""

    def __init__(
        self,
        feeds: dict[str, DataFrame] | None = None,
        run_ts: dt.datetime | None = None,
        cleaned_rows: dict[str, DataFrame] | None = None,
        dim_customer: DataFrame | None = None,
        dim_date: DataFrame | None = None,
    ):
        self.feeds = feeds or {}
        self._cleaned_rows = cleaned_rows or {}
        some = next(iter({**self.feeds, **self._cleaned_rows}.values()))
        self.spark: SparkSession = some.sparkSession
        self.run_ts = run_ts or utc_now()
        if dim_customer is not None:
            self.__dict__["dim_customer"] = dim_customer
        if dim_date is not None:
            self.__dict__["dim_date"] = dim_date
            self.__dict__["calendar_bounds"] = _bounds_of(dim_date)

    @classmethod
    def from_dir(cls, spark: SparkSession, raw_dir: str, run_ts: dt.datetime | None = None) -> RetailModel:
        """Model over the six landed feeds of ``raw_dir``."""
        return cls(read_feeds(spark, raw_dir), run_ts)

    @classmethod
    def from_cleaned(
        cls, cleaned_rows: dict[str, DataFrame], dim_customer: DataFrame | None = None,
        dim_date: DataFrame | None = None,
    ) -> RetailModel:
        """Model over cleaned tables stored earlier (and optionally published dimensions)."""
        return cls(cleaned_rows=cleaned_rows, dim_customer=dim_customer, dim_date=dim_date)

    @property
    def rejected_at(self) -> Column:
        """One timestamp stamps every reject of a run."""
        return F.lit(self.run_ts).cast("timestamp")

    def rows(self, name: str) -> DataFrame:
        """Kept rows of one cleaned feed."""
        if name in self._cleaned_rows:
            return self._cleaned_rows[name]
        return getattr(self, name).rows

    # Cleaners -------------------------------------------------------------
    @cached_property
    def customers(self) -> Cleaned:
        return cleaning.clean_customers(self.feeds["customers"], self.rejected_at)

    @cached_property
    def customer_changes(self) -> Cleaned:
        return cleaning.clean_customer_changes(self.feeds["customer_changes"], self.rejected_at)

    @cached_property
    def products(self) -> Cleaned:
        return cleaning.clean_products(self.feeds["products"], self.rejected_at)

    @cached_property
    def orders(self) -> Cleaned:
        return cleaning.clean_orders(self.feeds["orders"], self.rejected_at)

    @cached_property
    def order_items(self) -> Cleaned:
        return cleaning.clean_order_items(self.feeds["order_items"], self.catalogue, self.rejected_at)

    @cached_property
    def catalogue(self) -> DataFrame:
        """The cleaned products for lines to look up, broadcast unless there are very many."""
        delivered = self._cleaned_rows.get("products", self.feeds.get("products"))
        return as_lookup(self.rows("products"), delivered.count())

    @cached_property
    def returns(self) -> Cleaned:
        return cleaning.clean_returns(self.feeds["returns"], self.rows("order_items"), self.rejected_at)

    @cached_property
    def returns_of_any_line(self) -> DataFrame:
        """Returns passing every rule but the parent-line check.

        Joined to cleaned order lines this gives exactly the cleaned returns of
        those lines, without deriving the cleaned lines a second time.
        """
        if "returns" in self._cleaned_rows:
            return self._cleaned_rows["returns"]
        first = keep_first_of_key(self.feeds["returns"], "return_id")
        return cleaning.clean_returns(first, None, self.rejected_at, lambda marked, key: marked).rows

    @cached_property
    def first_lines(self) -> DataFrame:
        """The first delivered line of every id, for :meth:`clean_lines`; the cleaned lines if they are stored."""
        if "order_items" in self._cleaned_rows:
            return self._cleaned_rows["order_items"]
        return self._first_of(self.feeds["order_items"])

    @staticmethod
    def _first_of(raw: DataFrame) -> DataFrame:
        return keep_first_of_key(cleaning.typed_lines(raw).select(*cleaning.LINE_COLUMNS), "order_item_id")

    def first_lines_of(self, orders: DataFrame) -> DataFrame:
        """Those of :attr:`first_lines` that may belong to ``orders``, which are few.

        Only lines that share their id with a line of these orders are compared, so the others are read
        but not moved.
        """
        if "order_items" in self._cleaned_rows:
            return self._cleaned_rows["order_items"]
        raw = self.feeds["order_items"]
        named = raw.join(orders.select("order_id"), "order_id", "left_semi").select(F.col("order_item_id").alias("_line")).distinct()
        # Lines without an id count as repeats of one another.
        return self._first_of(raw.join(stored_aside(named, "line-ids"), F.col("order_item_id").eqNullSafe(F.col("_line")), "left_semi"))

    def clean_lines(self, lines: DataFrame) -> DataFrame:
        """Clean :attr:`first_lines`, or those left of them, keeping columns joined to them.

        Whoever needs only some lines joins and filters first and cleans the rest.
        """
        if "order_items" in self._cleaned_rows:
            return lines
        tagged = cleaning.judge_lines(lines, self.catalogue, self.rejected_at).tagged
        return tagged.where(F.col(REASON).isNull()).select(*[c for c in lines.columns if c != FIRST])

    @cached_property
    def rejects(self) -> DataFrame:
        """Rejects of all six cleaners, in one table."""
        return union_all([getattr(self, name).rejects for name in CLEANED])

    # Dimensions ----------------------------------------------------------
    @cached_property
    def customer_versions(self) -> DataFrame:
        return modelling.customer_versions(self.rows("customers"), self.rows("customer_changes"))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return modelling.dim_customer_scd2(self.rows("customers"), self.rows("customer_changes"))

    @cached_property
    def dim_product(self) -> DataFrame:
        return modelling.dim_product(self.rows("products"))

    @cached_property
    def calendar_bounds(self) -> tuple[dt.date, dt.date] | None:
        lo, hi, _ = self._order_days
        return None if lo is None else (lo, hi)

    @cached_property
    def _order_days(self) -> tuple[dt.date | None, dt.date | None, list[dt.date]]:
        """First and last order day, and the quarters with orders, from one pass over the orders."""
        return tuple(modelling.order_days(self.rows("orders")).first())

    @cached_property
    def order_quarters(self) -> DataFrame:
        """Calendar quarters with cleaned orders, as a list in one row."""
        if "_order_days" in self.__dict__:
            return self.spark.createDataFrame([(self._order_days[2],)], "quarters array<date>")
        return quarters_of(self.rows("orders"), "order_date")

    @cached_property
    def dim_date(self) -> DataFrame:
        lo, hi = self.calendar_bounds or (None, None)
        return modelling.calendar(lo, hi, self.spark)

    # Fact ----------------------------------------------------------------
    def sold_lines(
        self, days: tuple[dt.date, dt.date] | None = None, few: bool = False, some: bool = False
    ) -> DataFrame:
        """Wide lines of completed orders without measures, optionally for an inclusive day range.

        ``few`` suits one day or little more, ``some`` a range of which only some days are wanted.
        """
        if "valued_lines" in self._cleaned_rows:
            lines, orders = self._cleaned_rows["valued_lines"], self.rows("orders")
            return fact.sold_valued_lines(lines, orders, self.dim_customer, self.order_quarters, days)
        return fact.sold_lines(
            None if few else self.first_lines,
            self.rows("orders"),
            self.catalogue,
            self.returns_of_any_line,
            self.dim_customer,
            self.order_quarters,
            days,
            self.first_lines_of if few else None,
            some,
            None if "order_items" in self._cleaned_rows else self.clean_lines,
        )

    def fact_lines(self, days: tuple[dt.date, dt.date] | None = None, few: bool = False) -> DataFrame:
        """Wide fact lines: :meth:`sold_lines` with the measures."""
        return fact.sales_measures(self.sold_lines(days, few)).select(*fact.FACT_COLUMNS, "_country", "_signup_date")

    @cached_property
    def wide_fact(self) -> DataFrame:
        return self.fact_lines()

    @cached_property
    def fct_sales(self) -> DataFrame:
        return fact.fct_sales(self.wide_fact)

    def fact_for_day(self, ds: dt.date) -> DataFrame:
        return fact.fct_sales(self.fact_lines((ds, ds), few=True))


def _bounds_of(dim_date: DataFrame) -> tuple[dt.date, dt.date] | None:
    lo, hi = dim_date.agg(F.min("order_date"), F.max("order_date")).first()
    return None if lo is None else (lo, hi)
