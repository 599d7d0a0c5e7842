"""Type-2 slowly changing dimension operators.

A dimension row is a *version* of an entity, valid from ``valid_from`` to
``valid_to`` (both included). Each entity has a base version from a sentinel
start date, then one version per change. A version ends the day before the
next one starts; the last one ends on a sentinel end date and is current.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.operators.ordered import dense_key, next_in_key, range_parts

# Sentinel bounds of validity intervals.
START_OF_TIME = dt.date(1900, 1, 1)
END_OF_TIME = dt.date(9999, 12, 31)


def close_intervals(versions: DataFrame, key: str, order: Sequence[str], parted: bool = False) -> DataFrame:
    """Add ``valid_to`` and ``is_current`` from the next version's ``valid_from``.

    Two versions starting on one day leave the earlier with ``valid_to`` before
    ``valid_from``; such a version is kept and never matches a date. The next
    version is found without grouping an entity's versions in one task, so an
    entity with a very long history does not stall the build.
    """
    nxt = next_in_key(versions, key, order, ["valid_from"], prefix="_next_", parted=parted)
    following = F.col("_next_valid_from")
    return (
        nxt.withColumn("valid_to", F.coalesce(F.date_sub(following, 1), F.lit(END_OF_TIME)))
        .withColumn("is_current", F.when(following.isNull(), F.lit(1)).otherwise(F.lit(0)))
        .drop("_next_valid_from")
    )


def build_versions(
    entities: DataFrame,
    changes: DataFrame,
    key: str,
    attribute: str,
    new_value: str,
    change_date: str,
    carried: Sequence[str],
    position: str = "line_no",
) -> DataFrame:
    """Base and changed versions of each entity, with intervals and version order.

    ``entities`` has one row per ``key`` with its ``position`` (feed order),
    the versioned ``attribute`` and the ``carried`` columns. ``changes`` carry
    ``key``, ``new_value``, ``change_date`` and their own ``position``; changes
    of unknown entities are dropped. Versions are ordered base first, then by
    change date, then by change position. The result has
    ``key, carried..., attribute, valid_from`` plus the ordering columns
    ``_entity_pos, _kind, _change_pos``; :func:`close_and_number` adds the
    intervals and keys.
    """
    base = entities.select(
        key,
        *carried,
        F.col(attribute).alias(attribute),
        F.lit(START_OF_TIME).alias("valid_from"),
        F.col(position).alias("_entity_pos"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("long").alias("_change_pos"),
    )
    entity_cols = entities.select(key, *carried, F.col(position).alias("_entity_pos"))
    changed = changes.select(
        key,
        F.col(new_value).alias(attribute),
        F.col(change_date).alias("valid_from"),
        F.col(position).cast("long").alias("_change_pos"),
    ).join(entity_cols, key, "inner").select(
        key,
        *carried,
        attribute,
        "valid_from",
        "_entity_pos",
        F.lit(1).alias("_kind"),
        "_change_pos",
    )
    return base.unionByName(changed)


VERSION_ORDER = ("_entity_pos", "_kind", "valid_from", "_change_pos")


def close_and_number(versions: DataFrame, name: str) -> DataFrame:
    """Intervals, current flags and dense keys 1..N (entity position, then version order).

    The entity position identifies the entity, so one range partitioning on
    the version order serves both the next-version lookup and the numbering.
    """
    parted = range_parts(versions, list(VERSION_ORDER))
    closed = close_intervals(parted, "_entity_pos", list(VERSION_ORDER[1:]), parted=True)
    return dense_key(closed, name, list(VERSION_ORDER), parted=True)


def merge_changes(
    dim: DataFrame,
    entities: DataFrame,
    changes: DataFrame,
    key: str,
    sk: str,
    attribute: str,
    new_value: str,
    change_date: str,
    carried: Sequence[str],
    position: str = "line_no",
) -> DataFrame:
    """Upsert a batch of changes into an existing dimension instead of rebuilding it.

    Existing versions keep their surrogate keys; new versions get keys above
    the current maximum, in entity position then version order. Only entities
    in the batch get new intervals and current flags; the others pass through.
    Within an entity the base version (the one with its smallest key) stays
    first; the others follow by start date, an existing version before a new one
    of the same day.
    """
    columns = [sk, key, *carried, attribute, "valid_from"]
    entity_cols = entities.select(key, *carried, F.col(position).alias("_entity_pos"))
    fresh = changes.select(
        key,
        F.col(new_value).alias(attribute),
        F.col(change_date).alias("valid_from"),
        F.col(position).cast("long").alias("_change_pos"),
    ).join(entity_cols, key, "inner")
    top = dim.agg(F.max(sk)).first()[0] or 0
    fresh = dense_key(fresh, "_new_rank", ["_entity_pos", "valid_from", "_change_pos"])
    fresh = fresh.withColumn(sk, (F.col("_new_rank") + F.lit(top)).cast("long")).select(*columns)
    touched = fresh.select(key).distinct()
    old = dim.join(touched, key, "left_semi").select(*columns)
    base = old.groupBy(key).agg(F.min(sk).alias(sk)).select(sk, F.lit(0).alias("_kind"))
    merged = old.unionByName(fresh).join(base, sk, "left").withColumn("_kind", F.coalesce("_kind", F.lit(1)))
    # Keys grow with every batch and follow the order of changes inside it.
    closed = close_intervals(merged, key, ["_kind", "valid_from", sk]).drop("_kind")
    untouched = dim.join(touched, key, "left_anti").select(*closed.columns)
    return untouched.unionByName(closed)
