"""Join helpers.

Join strategies are left to the planner: a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, and adaptive execution
re-plans with measured sizes (turning a sort-merge join into a broadcast one,
or splitting skewed partitions). Code hints a broadcast only for frames whose
size is bounded by construction, such as a calendar or one row per bucket, or
by a count (:func:`as_lookup`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a lookup table that every executor can hold: a few hundred MB with a handful of short columns.
LOOKUP_ROWS = 2_000_000


def as_lookup(df: DataFrame, rows: int) -> DataFrame:
    """``df``, hinted for broadcast if its number of ``rows`` (or a bound of it) is at most ``LOOKUP_ROWS``.

    Rows that look something up in it then stay where they are; with a larger table both sides are shuffled.
    """
    return F.broadcast(df) if rows <= LOOKUP_ROWS else df


def quarters_of(df: DataFrame, date_col: str, *before: Column) -> DataFrame:
    """One row with the list ``quarters``: first days of the calendar quarters in which ``df`` has rows.

    Other aggregates may stand ``before`` it.
    """
    return df.agg(*before, F.sort_array(F.collect_set(F.trunc(date_col, "QUARTER"))).alias("quarters"))


def join_point_in_time(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    quarters: DataFrame,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    take: Sequence[str | Column] = (),
) -> DataFrame:
    """Left-join each fact to the version of its ``key`` valid on date ``at``.

    A version matches when ``valid_from <= at <= valid_to`` (both included);
    facts without one keep nulls in ``take``. Versions whose interval is empty
    never match.

    The range condition is turned into an equi-join on ``(key, quarter)``: each
    version is listed under those of ``quarters`` that its interval overlaps, and
    each fact under the quarter of its date. A key with many versions therefore
    pairs each fact only with the versions of the same quarter. ``quarters`` are
    those that hold facts (:func:`quarters_of`), so a single far-off date adds one
    quarter and not all those before it; facts of other quarters find no version.
    They are listed while the query runs, beside its other stages.
    """
    take_cols = [F.col(c) if isinstance(c, str) else c for c in take]
    first, last = F.trunc(valid_from, "QUARTER"), F.col(valid_to)
    listed = versions.where(F.col(valid_from) <= last).withColumn("_pit_quarters", quarters.scalar())
    right = listed.select(
        F.col(key).alias("_pit_key"),
        F.col(valid_from).alias("_pit_from"),
        last.alias("_pit_to"),
        F.explode(F.filter("_pit_quarters", lambda q: (q >= first) & (q <= last))).alias("_pit_quarter"),
        *take_cols,
    )
    left = facts.withColumn("_pit_at", F.trunc(at, "QUARTER"))
    cond = (
        (F.col(key) == F.col("_pit_key"))
        & (F.col("_pit_at") == F.col("_pit_quarter"))
        & (F.col(at) >= F.col("_pit_from"))
        & (F.col(at) <= F.col("_pit_to"))
    )
    return left.join(right, cond, "left").drop("_pit_key", "_pit_from", "_pit_to", "_pit_quarter", "_pit_at")
