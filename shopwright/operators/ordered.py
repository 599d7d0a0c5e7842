"""Order-dependent operators that never put one key's rows in one task.

A window partitioned by a key sends all rows of that key to one task, which
stalls when one key (a guest account, a best seller) holds a large share of
the rows. These operators range-partition the rows on the full sort order
instead, so a hot key is cut across several balanced partitions, and stitch
the partition boundaries back together with one small row per partition.

The range-partitioned frame is checkpointed to the shared folder: its two
uses (the rows and the per-partition summary) must see the same partition
boundaries, and the checkpoint also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "_range_part"


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def range_parts(df: DataFrame, order: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``order``, with the partition index in ``_range_part``, checkpointed."""
    spark = df.sparkSession
    from shopwright.session import shared_dir

    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = df.repartitionByRange(n, *_cols(order)).withColumn(PART, F.spark_partition_id())
    return parted.checkpoint(eager=True)


def dense_key(
    df: DataFrame, name: str, order: Sequence[str | Column], partitions: int | None = None, parted: bool = False
) -> DataFrame:
    """Add ``name``: 1..N without gaps in the total order ``order``.

    Rows are numbered inside each range partition; a running total of
    partition sizes (one row per partition, broadcast) shifts the numbers.
    With ``parted`` the frame already carries ``_range_part`` from
    :func:`range_parts` over the same order.
    """
    parted = df if parted else range_parts(df, order, partitions)
    ranked = parted.withColumn("_rank_in_part", F.row_number().over(Window.partitionBy(PART).orderBy(*_cols(order))))
    sizes = parted.groupBy(PART).agg(F.count(F.lit(1)).alias("_part_rows"))
    offsets = sizes.select(
        PART,
        F.coalesce(
            F.sum("_part_rows").over(Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_part_offset"),
    )
    return (
        ranked.join(F.broadcast(offsets), PART)
        .withColumn(name, (F.col("_part_offset") + F.col("_rank_in_part")).cast("long"))
        .drop(PART, "_rank_in_part", "_part_offset")
    )


def next_in_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "next_",
    parted: bool = False,
) -> DataFrame:
    """Add ``<prefix><v>`` for each of ``values``: its value on the next row of the same ``key``.

    "Next" follows ``order`` within the key; the key's last row gets nulls.
    Null keys form one group. Within a range partition this is a ``lead``;
    for a partition's last row the next row is the first row of the
    following non-empty partition, looked up in a table with one row per
    partition. With ``parted`` the frame already carries ``_range_part`` from
    :func:`range_parts` over ``[key, *order]`` and keeps it.
    """
    full_order = [key, *order]
    keep_part = parted
    parted = df if parted else range_parts(df, full_order)
    w = Window.partitionBy(PART).orderBy(*full_order)
    out = parted.withColumns(
        {
            "_has_next_row": F.lead(F.lit(True)).over(w).isNotNull(),
            "_next_key": F.lead(key).over(w),
            **{f"_lead_{v}": F.lead(v).over(w) for v in values},
        }
    )
    firsts = parted.groupBy(PART).agg(
        F.min_by(F.struct(key, *values), F.struct(*full_order)).alias("_first")
    )
    successor = firsts.select(
        PART, F.lead("_first").over(Window.orderBy(PART)).alias("_succ")
    )
    out = out.join(F.broadcast(successor), PART, "left")
    same_in_part = F.col("_has_next_row") & F.col("_next_key").eqNullSafe(F.col(key))
    same_across = ~F.col("_has_next_row") & F.col("_succ").isNotNull() & F.col(f"_succ.{key}").eqNullSafe(F.col(key))
    out = out.withColumns(
        {
            f"{prefix}{v}": F.when(same_in_part, F.col(f"_lead_{v}")).when(same_across, F.col(f"_succ.{v}"))
            for v in values
        }
    )
    out = out.drop("_has_next_row", "_next_key", "_succ", *[f"_lead_{v}" for v in values])
    return out if keep_part else out.drop(PART)
