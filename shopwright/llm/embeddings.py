"""Near-duplicate embeddings found with an inverted file and product quantisation.

Coarse centroids split the vectors into lists. Every vector is at home in its
nearest list and visits every list whose border is near enough for a close
vector to lie behind it, so two close vectors always meet. Within a list, members
are held as short codes of their residuals, one code per subspace. Distances
of a query to all members are sums of table look-ups; since the error of each
code is known, the look-up drops only members that cannot be close enough.
The exact cosine decides about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.components import connected_components
from shopwright.llm.simhash import merge_labels
from shopwright.llm.tables import store

SUBSPACES = 8
CODES = 64
# The centroids are fitted on this many vectors at most, those with the smallest hashes.
SAMPLE = 20_000
LIST_SIZE = 2_000
MAX_LISTS = 1_024
# Members, and queries, of a list compared in one task.
BLOCK = 4_096
ROUNDS = 8


@dataclass(frozen=True)
class Quantiser:
    """Centroids of the lists, and of the residuals in each subspace."""

    centroids: np.ndarray
    codebooks: np.ndarray  # subspace, code, dimension

    @property
    def width(self) -> int:
        return self.centroids.shape[1]


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres."""
    return np.maximum((x**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * x @ centres.T, 0)


def _cluster(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` centres of ``x`` by Lloyd's rounds; centres without members stay."""
    centres = x[rng.choice(len(x), k, replace=len(x) < k)].copy()
    for _ in range(ROUNDS):
        nearest = _distances(x, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def unit_rows(vectors: list, width: int) -> np.ndarray:
    """Vectors of length one in double precision, padded with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    out /= np.abs(out).max(1, keepdims=True)  # keeps very large and very small numbers in range
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def fit(distinct: DataFrame) -> Quantiser:
    """Fit the centroids on a bounded sample of ``distinct`` (``node``, ``embedding``)."""
    # Only vectors of one label are compared, so the lists suit the largest label.
    labels = distinct.groupBy("label").agg(F.count(F.lit(1)).alias("count"), F.max(F.size("embedding")).alias("longest"))
    count, longest = labels.agg(F.coalesce(F.max("count"), F.lit(0)), F.max("longest")).first()
    width = -(-(longest or 1) // SUBSPACES) * SUBSPACES
    rows = distinct.orderBy(F.xxhash64("node"), "node").select("embedding").limit(SAMPLE).collect()
    x = unit_rows([r.embedding for r in rows], width) if rows else np.eye(1, width)
    rng = np.random.default_rng(0)
    lists = int(np.clip(count // LIST_SIZE, 1, MAX_LISTS))
    centroids = _cluster(x, lists, rng)
    residuals = x - centroids[_distances(x, centroids).argmin(1)]
    parts = np.split(residuals, SUBSPACES, axis=1)
    return Quantiser(centroids, np.stack([_cluster(np.ascontiguousarray(p), CODES, rng) for p in parts]))


def encode(x: np.ndarray, centroid: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the residuals of ``x``, and how far each vector is from what its codes stand for."""
    parts = np.split(x - centroid, SUBSPACES, axis=1)
    distances = [_distances(p, book) for p, book in zip(parts, codebooks, strict=True)]
    codes = np.stack([d.argmin(1) for d in distances], 1)
    return codes, np.sqrt(sum(d.min(1) for d in distances))


def close_pairs(
    queries: np.ndarray, members: np.ndarray, centroid: np.ndarray, codebooks: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the queries and members whose cosine is at least ``cosine``."""
    codes, error = encode(members, centroid, codebooks)
    reach = np.sqrt(2 - 2 * cosine) + error + 1e-6
    found = []
    for start in range(0, len(queries), 256):
        block = queries[start : start + 256]
        parts = np.split(block - centroid, SUBSPACES, axis=1)
        total = np.zeros((len(block), len(members)))
        for p, book, code in zip(parts, codebooks, codes.T, strict=True):
            total += _distances(p, book)[:, code]
        q, m = np.nonzero(total <= reach**2)
        exact = np.einsum("ij,ij->i", block[q], members[m]) >= cosine
        found.append((q[exact] + start, m[exact]))
    return tuple(np.concatenate(f) for f in zip(*found, strict=True)) if found else (np.empty(0, int),) * 2


def _visits(x: np.ndarray, centroids: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Home list of each vector, and which lists it is sent to (its own included).

    The border of two lists is the plane midway between their centroids. Two
    vectors on either side of it whose cosine is at least ``cosine`` cannot both
    be farther from it than half their distance, so at least one visits the other.
    """
    distances = _distances(x, centroids)
    home = distances.argmin(1)
    apart = np.sqrt(_distances(centroids, centroids))[home]
    # The distance to the border is the difference of the squared distances over twice the centroids' distance.
    reach = np.sqrt(2 - 2 * cosine) + 1e-6
    return home, distances - distances.min(1, keepdims=True) <= reach * apart + 1e-12


def _send(distinct: DataFrame, model: Quantiser, cosine: float) -> DataFrame:
    """Add each vector's ``home`` list and the lists it is sent to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = unit_rows(batch.column(batch.schema.get_field_index("embedding")).to_pylist(), model.width)
                home, sent = _visits(x, model.centroids, cosine)
                lists = [np.flatnonzero(s).tolist() for s in sent]
                columns = [*batch.columns, pa.array(home, pa.int32()), pa.array(lists, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "home", "lists"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in distinct.schema)
    return distinct.mapInArrow(run, f"{fields}, home int, lists array<int>")


def _links(sent: DataFrame, model: Quantiser, cosine: float) -> DataFrame:
    """``node, links, root``: links found for a vector in one block of a list, and the least vector it hangs on there."""
    keys = ["label", "size", "list"]
    visits = sent.withColumn("list", F.explode("lists")).drop("lists")
    blocks = visits.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    visits = visits.join(blocks, keys)
    # A long list is cut into blocks; every block of queries meets every block of members.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    queries = visits.withColumns({"query": F.lit(True), "q": own}).withColumn("m", F.explode(every))
    members = visits.where("home = list").withColumns({"query": F.lit(False), "m": own}).withColumn("q", F.explode(every))
    grid = queries.unionByName(members)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        here = int(key[2])
        asking, held = rows[rows["query"]], rows[~rows["query"]]
        nodes = np.concatenate([asking["node"], held["node"]]).astype(np.int64)
        if not len(held) or not len(asking):
            return pd.DataFrame({"node": nodes[:0], "links": nodes[:0], "root": nodes[:0]})
        x, y = (unit_rows(r["embedding"].tolist(), model.width) for r in (asking, held))
        q, m = close_pairs(x, y, model.centroids[here], model.codebooks, cosine)
        home = asking["home"].to_numpy()[q]
        guest = home != here
        # Two vectors that visit each other's list are counted in the one with the smaller number.
        again = guest & (home < here) & _visits(y, model.centroids, cosine)[1][m, home]
        same = asking["node"].to_numpy()[q] == held["node"].to_numpy()[m]
        q, m, guest = (v[~again & ~same] for v in (q, m, guest))
        links = np.zeros(len(nodes), np.int64)
        np.add.at(links, q, held["copies"].to_numpy()[m])
        np.add.at(links, m[guest] + len(asking), asking["copies"].to_numpy()[q[guest]])
        names, place = np.unique(nodes, return_inverse=True)
        labels = np.arange(len(names))
        merge_labels(labels, place[q], place[m + len(asking)])
        total = np.bincount(place, weights=links, minlength=len(names)).astype(np.int64)
        found = total > 0
        found |= labels != np.arange(len(names))
        return pd.DataFrame({"node": names[found], "links": total[found], "root": names[labels[found]]})

    return grid.groupBy(*keys, "q", "m").applyInPandas(run, "node long, links long, root long")


def near_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors with equal, non-null ``label`` and equal length are linked if
    their cosine is at least ``cosine``. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest ``vec_id`` reachable, and
    ``kept`` says whether that is the row itself. Rows with a null ``vec_id``,
    ``label`` or vector, and vectors that are empty, zero or hold null or
    non-finite numbers link with nothing. Repeated rows link with each other.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda v: v != 0), F.lit(False))
    usable &= F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    rows = vectors.select("vec_id", "embedding", "label").withColumn("usable", usable)
    distinct = store(
        rows.where("usable")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").cast("long").alias("node"), F.count(F.lit(1)).alias("copies"))
        .withColumn("size", F.size("embedding"))
    )
    model = fit(distinct)
    found = store(_links(_send(distinct, model, cosine), model, cosine))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = distinct.join(links, "node", "left").join(components, "node", "left")
    named = named.select(
        "label",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    keyed = rows.select("vec_id", "embedding", F.when(F.col("usable"), F.col("label")).alias("label"))
    return (
        keyed.join(named, ["label", "embedding"], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
