"""Hard negatives: rows of another label that score nearly as high for an anchor as its positives.

Vectors are laid along a Hilbert curve within their label and written as Parquet
blocks of neighbours. The zone map of a block holds the least and greatest value
of every dimension and of the label. Interval arithmetic over a zone map bounds
the scores that any row of the block can have with an anchor, so an anchor reads
only blocks that may reach one of its windows of scores. Anchors look for
positives first, then for negatives in the windows that the positives set.

A score is the inner product of the components as whole numbers, so results are
exact. Anchors and blocks meet in portions of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.llm.tables import store
from shopwright.operators.ordered import dense_key
from shopwright.session import scratch_path

SCALE = 256
# Greater components are left out: their scores could not be held exactly.
GREATEST = 1 << 16
BLOCK = 4_096  # rows of a block, and anchors that read it together
AXES, BITS = 8, 7
# Vectors on which the axes of the curve are fitted: those with the smallest hashes.
SAMPLE = 4_096
SLICE = 256


@dataclass(frozen=True)
class Curve:
    """The dimensions that the curve runs through, and their ranges."""

    axes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def rank(self, x: np.ndarray) -> np.ndarray:
        """Place of each vector on the curve."""
        cells = (x[:, self.axes] - self.low) / np.maximum(self.high - self.low, 1) * (1 << BITS)
        return hilbert_rank(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS)


def hilbert_rank(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of cells given by whole coordinates below ``2**bits``."""
    x = [column.copy() for column in cells.T]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            # Reflect or swap the lower bits, depending on the half that the cell lies in.
            far = (axis >> level & 1).astype(bool)
            swap = np.where(far, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(far, below, swap)
            axis ^= swap
    for previous, axis in zip(x, x[1:], strict=False):
        axis ^= previous
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    rank = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            rank = rank << 1 | (axis ^ turn) >> level & 1
    return rank


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of length ``width``; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _fit(rows: DataFrame, width: int) -> Curve:
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("v").limit(SAMPLE).toArrow()
    x = matrix(sample.column(0), width)
    if not len(x):
        return Curve(np.zeros(1, int), np.zeros(1), np.ones(1))
    axes = np.argsort(-x.std(0), kind="stable")[:AXES]
    return Curve(axes, *np.quantile(x[:, axes], [0.01, 0.99], axis=0))


def write_blocks(rows: DataFrame, width: int, path: str) -> None:
    """Write ``rows`` (``vec_id, label, v``) under ``path`` in blocks along the curve; adds ``place`` and ``block``."""
    curve = _fit(rows, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = curve.rank(matrix(batch.column(2), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rank, pa.int64())], names=[*batch.schema.names, "curve"])

    ranked = rows.mapInArrow(run, "vec_id long, label long, v array<int>, curve long")
    placed = dense_key(ranked, "place", ["label", "curve", "vec_id"]).withColumn("block", F.expr(f"(place - 1) div {BLOCK}"))
    placed.drop("curve").write.parquet(path)


def zone_maps(blocks: DataFrame, width: int) -> DataFrame:
    """Bounds of every block: ``block, first, last`` (labels), ``low, high`` (per dimension).

    A block read in several parts has a line for each part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            block, label = (batch.column(i).to_numpy() for i in (0, 1))
            begins = np.flatnonzero(np.r_[True, np.diff(block) != 0])
            x = matrix(batch.column(2), width).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(block[begins]),
                    pa.array(np.minimum.reduceat(label, begins)),
                    pa.array(np.maximum.reduceat(label, begins)),
                    pa.array(list(np.minimum.reduceat(x, begins)), pa.list_(pa.int32())),
                    pa.array(list(np.maximum.reduceat(x, begins)), pa.list_(pa.int32())),
                ],
                names=["block", "first", "last", "low", "high"],
            )

    return blocks.select("block", "label", "v").mapInArrow(run, "block long, first long, last long, low array<int>, high array<int>")


def score_bounds(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each row of ``x`` with any vector between ``low`` and ``high``."""
    up, down = np.maximum(x, 0), np.minimum(x, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def choose_blocks(anchors: DataFrame, zones: DataFrame, width: int, same: bool) -> DataFrame:
    """``party, block``: the blocks that may hold a row for any window of a party of anchors."""
    zones = zones.withColumn("chunk", F.pmod("block", F.lit(zones.count() // BLOCK + 1)).cast("int"))
    chunks = F.lit(zones.agg(F.max("chunk")).first()[0] or 0)
    parties = F.lit(anchors.agg(F.max("party")).first()[0] or 0)

    def run(asking: pa.Table, maps: pa.Table) -> pa.Table:
        block = maps["block"].to_numpy()
        low, high = (matrix(maps[c], width) for c in ("low", "high"))
        first, last = maps["first"].to_numpy(), maps["last"].to_numpy()
        needed = np.zeros(len(block), bool)
        x, label = matrix(asking["v"], width), asking["label"].to_numpy()[:, None]
        windows = max(map(len, asking["lows"].to_pylist()), default=0)
        lows, highs = _limits(asking, windows)
        for at in range(0, len(x), SLICE):
            part = slice(at, at + SLICE)
            least, most = score_bounds(x[part], low, high)
            fits = (first <= label[part]) & (label[part] <= last) if same else (first != label[part]) | (last != label[part])
            for w in range(windows):
                needed |= (fits & (most >= lows[part, w, None]) & (least <= highs[part, w, None])).any(0)
        party = pa.array(np.full(needed.sum(), asking["party"][0].as_py() if len(x) else 0), pa.int64())
        return pa.table({"party": party, "block": block[needed]})

    asked = anchors.withColumn("chunk", F.explode(F.sequence(F.lit(0), chunks)))
    offered = zones.withColumn("party", F.explode(F.sequence(F.lit(0).cast("long"), parties)))
    keys = ["party", "chunk"]
    return asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(run, "party long, block long").distinct()


def _limits(asking: pa.Table, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Limits of each anchor's windows; missing windows are empty."""
    lows, highs = (matrix(asking[c], windows) for c in ("lows", "highs"))
    sizes = np.array([len(w) for w in asking["lows"].to_pylist()], int)
    lows[np.arange(windows) >= sizes[:, None]] = np.inf
    return lows, highs


def best_in_windows(anchors: DataFrame, blocks: DataFrame, pairs: DataFrame, width: int, count: int, same: bool) -> DataFrame:
    """``anchor, low, vec_id, score, rank``: the ``count`` highest rows of equal (``same``) or other label per window.

    ``anchors`` have ``anchor`` (their place), ``party, label, v`` and the window limits ``lows`` and ``highs``;
    ``pairs`` lists the blocks that each party reads. Ties go to the smaller ``vec_id``.
    """

    def run(asking: pa.Table, held: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64)]
        held = held.sort_by([("vec_id", "ascending"), ("place", "ascending")])
        y, label = matrix(held["v"], width), held["label"].to_numpy()
        ids, places = held["vec_id"].to_numpy(), held["place"].to_numpy()
        x, own, names = matrix(asking["v"], width), asking["label"].to_numpy(), asking["anchor"].to_numpy()
        windows = max(map(len, asking["lows"].to_pylist()), default=0)
        lows, highs = _limits(asking, windows)
        for at in range(0, len(x) if len(y) else 0, SLICE):
            part = slice(at, at + SLICE)
            scores = x[part] @ y.T
            fits = (own[part, None] == label) == same
            fits &= names[part, None] != places
            for w in range(windows):
                low = lows[part, w]
                open_to = np.where(fits & (scores >= low[:, None]) & (scores <= highs[part, w, None]), scores, -np.inf)
                for _ in range(min(count, len(y))):
                    best = open_to.argmax(1)  # the first of equals
                    rows = np.flatnonzero(open_to[np.arange(len(best)), best] > -np.inf)
                    if not len(rows):
                        break
                    chosen = best[rows]
                    new = [names[part][rows], low[rows], ids[chosen], scores[rows, chosen].astype(np.int64)]
                    found = [np.append(f, n) for f, n in zip(found, new, strict=True)]
                    open_to[rows, chosen] = -np.inf
        return pa.table(dict(zip(["anchor", "low", "vec_id", "score"], found, strict=True)))

    keys = ["party", "block"]
    asked = anchors.join(pairs, "party").groupBy(*keys)
    offered = blocks.join(pairs.select(*[F.col(k).alias(k) for k in keys]), "block").groupBy(*keys)
    found = asked.cogroup(offered).applyInArrow(run, "anchor long, low double, vec_id long, score long")
    order = Window.partitionBy("anchor", "low").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(
    vectors: DataFrame,
    every: int = 50,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows of ``vectors`` whose ``vec_id`` is divisible by
    ``every``. Each takes as positives the ``positives`` highest-scoring other
    rows of its ``label``, and for each positive the ``negatives`` highest rows
    of other labels that score between ``least`` and ``most`` percent of it.
    Equal scores are ordered by ``vec_id``. A score is the inner product of the
    components times 256, rounded down.

    Rows with a null ``vec_id``, ``label`` or vector, with a null or non-finite
    component, or with one of 256 or more in size, take no part. Shorter vectors
    count as if they ended in zeros. Repeated rows count as different ones.
    """
    sound = F.forall("embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < GREATEST / SCALE), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE).cast("int")).alias("v"),
    )
    width = max(1, rows.agg(F.max(F.size("v"))).first()[0] or 0)
    spark = vectors.sparkSession
    path = scratch_path(spark, "vector-blocks")
    write_blocks(rows, width, path)
    blocks = spark.read.parquet(path)
    zones = store(zone_maps(blocks, width))

    anchors = spark.read.parquet(path).where(F.col("vec_id") % every == 0).withColumnsRenamed({"place": "anchor", "block": "party"})
    # Neighbours in an anchor's own block show how high its positives score at least.
    anywhere = anchors.withColumns({"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))})
    home = anchors.select("party", F.col("party").alias("block")).distinct()
    near = best_in_windows(anywhere, blocks, home, width, positives, same=True)
    floors = near.where(F.col("rank") == positives).select("anchor", F.array(F.col("score").cast("double")).alias("floor"))
    parties = dense_key(anywhere.drop("party"), "party", ["anchor"]).withColumn("party", F.expr(f"(party - 1) div {BLOCK}"))
    parties = store(parties.join(floors, "anchor", "left").withColumn("lows", F.coalesce("floor", "lows")).drop("floor"))
    pairs = store(choose_blocks(parties, zones, width, same=True))
    best = store(best_in_windows(parties, blocks, pairs, width, positives, same=True).drop("low", "rank"))

    # ``95 * score div 100`` rounds down; positives with negative scores have empty windows.
    limits = best.where("score >= 0").select(
        "anchor",
        F.col("score").alias("positive_score"),
        (F.col("score") * least / 100).alias("low"),
        F.expr(f"cast({most} * score div 100 as double)").alias("high"),
    )
    windows = limits.distinct().groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("w"))
    windows = windows.select("anchor", F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
    asking = store(parties.drop("lows", "highs").join(windows, "anchor"))
    pairs = store(choose_blocks(asking, zones, width, same=False))
    hard = best_in_windows(asking, blocks, pairs, width, negatives, same=False)
    return (
        best.select("anchor", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        .withColumn("low", F.col("positive_score") * least / 100)
        .join(hard.select("anchor", "low", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")), ["anchor", "low"])
        .join(parties.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
