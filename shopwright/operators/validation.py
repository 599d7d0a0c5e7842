"""Ordered row validation with a quarantine.

A cleaner is a list of ``(reason, predicate)`` rules. They are compiled into a
single ``CASE WHEN`` column so that each row is rejected once, by the first
rule it fails; clean rows and rejects are two filters over that tagged frame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.text import _col as _c
from shopwright.functions.text import null_tokens, strip_ws

REASON = "reason"
FIRST = "_first_of_key"

REJECT_COLUMNS = ("source", "business_key", "reason", "rejected_at")


@dataclass(frozen=True)
class Cleaned:
    """Result of a cleaner: kept rows and quarantined rows, both filters of one tagged frame."""

    tagged: DataFrame
    columns: tuple[str, ...]
    source: str
    key: str
    rejected_at: Column

    @property
    def rows(self) -> DataFrame:
        return self.tagged.filter(F.col(REASON).isNull()).select(*self.columns)

    @property
    def rejects(self) -> DataFrame:
        return quarantine(self.tagged, self.source, self.key, self.rejected_at)

    def persist(self) -> Cleaned:
        """The same result over a persisted tagged frame, for writing both outputs from one computation."""
        needed = self.tagged.select(*self.columns, REASON)
        return Cleaned(needed.persist(StorageLevel.MEMORY_AND_DISK), self.columns, self.source, self.key, self.rejected_at)

    def unpersist(self) -> None:
        self.tagged.unpersist()


def is_missing(c: Column | str) -> Column:
    """Rule: the (parsed) value is null."""
    return _c(c).isNull()


def is_blank(c: Column | str) -> Column:
    """Rule: the value is null or only white space."""
    return _c(c).isNull() | (strip_ws(c) == "")


def is_not_positive(c: Column | str) -> Column:
    """Rule: the value is null, zero or negative."""
    return _c(c).isNull() | (_c(c) <= 0)


def flag_missing(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Add boolean ``flag`` for a null or blank value and null that value; the row is kept."""
    missing = is_blank(column)
    return df.withColumns({flag: missing, column: F.when(~missing, F.col(column))})


def find_orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose ``key`` is absent from ``parent`` (an anti-join; null keys are orphans)."""
    pk = parent_key or key
    return child.join(parent.select(F.col(pk).alias("_parent_key")), F.col(key) == F.col("_parent_key"), "left_anti")


def mark_first_of_key(df: DataFrame, key: str, order: str = "line_no") -> DataFrame:
    """Add boolean ``_first_of_key``: true on the row with the smallest ``order`` per ``key``.

    Null keys form one group, as repeated unknown keys do. The first position per
    key is found with an aggregation, which combines rows map-side, so a key held
    by a large share of the rows never lands whole in one task; it is joined back
    on the position column, which is unique and evenly spread.
    """
    firsts = (
        df.groupBy(key)
        .agg(F.min(order).alias(order))
        .select(order, F.lit(True).alias(FIRST))
    )
    return df.join(firsts, on=order, how="left").withColumn(FIRST, F.coalesce(F.col(FIRST), F.lit(False)))


def keep_first_of_key(df: DataFrame, key: str, order: str = "line_no") -> DataFrame:
    """Only the rows that :func:`mark_first_of_key` marks, for uses that need no rejects.

    Rows are moved once and then lie together by ``key``, so a join on it moves them no
    further. Each task first drops what it can see is not the first of its key; of a key held by a large
    share of the rows one row per task is left to compare.
    """
    position = F.rank().over(Window.partitionBy(key).orderBy(order))
    return df.withColumn("_position", position).where("_position = 1").drop("_position").withColumn(FIRST, F.lit(True))


def tag_rejects(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reason``: the reason of the first rule whose predicate is true, else null."""
    tag = None
    for reason, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        tag = F.when(cond, F.lit(reason)) if tag is None else tag.when(cond, F.lit(reason))
    return df.withColumn(REASON, tag if tag is not None else F.lit(None).cast("string"))


def quarantine(tagged: DataFrame, source: str, key: str, rejected_at: Column) -> DataFrame:
    """Rejected rows as ``(source, business_key, reason, rejected_at)``.

    The key is kept as text, null if it is empty or a missing-value token; ``?``
    stands for a feed without that column.
    """
    business_key = null_tokens(F.col(key).cast("string")) if key in tagged.columns else F.lit("?")
    return tagged.filter(F.col(REASON).isNotNull()).select(
        F.lit(source).alias("source"),
        business_key.alias("business_key"),
        F.col(REASON),
        rejected_at.cast("timestamp").alias("rejected_at"),
    )


def split_tagged(tagged: DataFrame, columns: Sequence[str], source: str, key: str, rejected_at: Column) -> Cleaned:
    """Kept rows (projected on ``columns``) and rejects of a tagged frame."""
    return Cleaned(tagged, tuple(columns), source, key, rejected_at)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
