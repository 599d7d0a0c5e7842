"""Connected components of a graph given by its edges, by alternating star contractions.

Every round hangs each node's larger neighbours on the smallest node around it
(large star), then each node and its smaller neighbours on their smallest one
(small star), until every edge joins a node to the smallest of its component.
Smallest neighbours are found by aggregation and joined back, so a node with
many edges is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.tables import store


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    hung = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.where("a <> b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours (``b < a``) on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
    hung = edges.join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.union(least.select(F.col("n").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``, of one ordered type).

    ``component`` is the smallest node reachable. Edges with a null end and
    loops are ignored; repeated edges count once. Each round is written to the
    shared checkpoint folder.
    """
    state = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        state = store(_small_star(_large_star(state)))
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                state.select("b", "b").distinct()
            )
        seen = now
