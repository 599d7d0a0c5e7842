"""The quality gate over the loaded sales fact.

Five checks, in this order: the fact table exists, it is not empty, no line
lacks a customer key, every product id is in the product dimension (a null
id counts as missing), and no line has a negative net after returns (zero
passes). The report counts violations of every check in one pass over the
fact; :func:`enforce` raises at the first failed check. Nothing is rolled back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.operators.validation import find_orphans

CHECKS = (
    "fact_exists",
    "fact_not_empty",
    "customer_sk_not_null",
    "product_fk",
    "net_after_returns_non_negative",
)


class QualityGateError(ValueError):
    """Raised when a gate check fails; names the first failed check."""


def _with_product_flag(fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    known = dim_product.select("product_id").distinct().withColumn("_known_product", F.lit(True))
    return fct.join(known, "product_id", "left")


def check_not_empty() -> Column:
    """Aggregate: 1 when the table has no row."""
    return F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("long")


def check_not_null(column: str) -> Column:
    """Aggregate: rows where ``column`` is null."""
    return F.count_if(F.col(column).isNull())


def check_foreign_key(flag: str) -> Column:
    """Aggregate: rows whose key found no parent (``flag`` is the joined parent marker)."""
    return F.count_if(F.col(flag).isNull())


def check_non_negative(column: str) -> Column:
    """Aggregate: rows where ``column`` is below zero (zero passes)."""
    return F.count_if(F.col(column) < 0)


def row_violations() -> dict[str, Column]:
    """Aggregates: violations of the checks that need only the fact row itself."""
    return {
        "customer_sk_not_null": check_not_null("customer_sk"),
        "net_after_returns_non_negative": check_non_negative("net_after_returns"),
    }


def gate_report(fct: DataFrame | None, dim_product: DataFrame) -> DataFrame:
    """``(position, check, violations, passed)`` for the five checks; ``fct`` None means absent.

    All row checks are counted in one aggregation over the fact.
    """
    if fct is None:
        counts = _absent(dim_product)
    else:
        counts = _with_product_flag(fct, dim_product).agg(
            F.lit(0).cast("long").alias("fact_exists"),
            check_not_empty().alias("fact_not_empty"),
            check_foreign_key("_known_product").alias("product_fk"),
            *[violations.alias(check) for check, violations in row_violations().items()],
        )
    return _report(counts)


def gate_report_by_day(days: DataFrame | None, sold: DataFrame | None, dim_product: DataFrame) -> DataFrame:
    """The report of :func:`gate_report` from what is kept for every day, without reading the fact.

    ``days`` has the number of ``rows`` and of violations per day, ``sold`` the
    number of ``rows`` per day and ``product_id``; None means that the fact is
    absent. A changed catalogue is checked against the products sold.
    """
    if days is None or sold is None:
        return _report(_absent(dim_product))
    counts = days.agg(
        F.lit(0).cast("long").alias("fact_exists"),
        F.when(F.coalesce(F.sum("rows"), F.lit(0)) == 0, 1).otherwise(0).alias("fact_not_empty"),
        *[F.coalesce(F.sum(check), F.lit(0)).alias(check) for check in row_violations()],
    )
    lost = find_orphans(sold.groupBy("product_id").agg(F.sum("rows").alias("rows")), dim_product, "product_id")
    # Both sides have one row.
    return _report(counts.crossJoin(lost.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("product_fk"))))


def _absent(dim_product: DataFrame) -> DataFrame:
    return dim_product.sparkSession.range(1).select(*[F.lit(int(c in CHECKS[:2])).cast("long").alias(c) for c in CHECKS])


def _report(counts: DataFrame) -> DataFrame:
    """One row per check from one row of counts."""
    counts = counts.select(*[F.col(c).cast("long").alias(c) for c in CHECKS])
    stacked = ", ".join(f"{i + 1}, '{c}', {c}" for i, c in enumerate(CHECKS))
    return counts.selectExpr(f"stack({len(CHECKS)}, {stacked}) as (position, `check`, violations)").select(
        F.col("position").cast("int"),
        "check",
        F.col("violations").cast("long"),
        (F.col("violations") == 0).alias("passed"),
    )


def enforce(report: DataFrame) -> list[tuple[int, str, int, bool]]:
    """Collect the five-row report and raise :class:`QualityGateError` at the first failure."""
    rows = sorted(tuple(r) for r in report.collect())
    for position, check, violations, passed in rows:
        if not passed:
            raise QualityGateError(f"quality gate failed at check {position} {check}: {violations} violation(s)")
    return rows


def failed_checks(unknown_product: Column | None = None) -> Column:
    """The names of the row checks that a fact line breaks; that of its product only if ``unknown_product`` is given."""
    product = [] if unknown_product is None else [F.when(unknown_product, F.lit("product_fk"))]
    return F.array_compact(
        F.array(
            F.when(F.col("customer_sk").isNull(), F.lit("customer_sk_not_null")),
            *product,
            F.when(F.col("net_after_returns") < 0, F.lit("net_after_returns_non_negative")),
        )
    )


def with_failed_checks(fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add ``failed_checks``: the names of the row checks that each fact line breaks."""
    flagged = _with_product_flag(fct, dim_product)
    return flagged.select(*fct.columns, failed_checks(F.col("_known_product").isNull()).alias("failed_checks"))


def gate_violations(fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One row per fact line and row check it fails, with the line's identifying columns."""
    return with_failed_checks(fct, dim_product).select(
        F.explode("failed_checks").alias("check"),
        "order_item_id", "order_id", "customer_id", "product_id", "order_date", "net_after_returns",
    )
