"""Language identification by the nearest centroid of letter n-grams.

A text becomes a vector of hashed n-gram counts, weighted by how rare each
n-gram is across texts and scaled to length one. Every language has several
centroids, found by clustering its vectors, so dialects and styles do not blur
into one. The language of the centroid with the highest cosine is predicted; a
text farther from all centroids than texts of that language are is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.llm.tables import add_columns, keep_rows

UNKNOWN = "und"
FOLDS, HELD_OUT = 4, 2
SIZES = (2, 3, 4)  # bytes per n-gram
BUCKETS = 4_096
CENTROIDS = 3
# Texts learned from per language at most: those whose ids have the smallest hashes.
SAMPLE = 500
# Texts learned from in all languages together at most; each takes 16 KB in the driver.
ALL_SAMPLES = 20_000
# Ids are ranked in this many parts of a language before they are ranked in the whole language.
PARTS = 64
ROUNDS = 10
# A text is rejected below this part of the cosine that all but a few texts of its language's sample reach.
REJECT = 0.5
FEW = 0.02
LETTER = regex.compile(r"\p{L}")
# ASCII signs and digits all count as spaces between words.
FOLDED = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))
BLOCK = 256


@dataclass(frozen=True)
class Model:
    """Weights of the n-gram buckets, centroids with their languages, and the least cosine accepted for each."""

    rarity: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def count_ngrams(texts: list[str]) -> np.ndarray:
    """Hashed n-gram counts, one row per text."""
    coded = [b" " + t.lower().encode().translate(FOLDED) + b"   " for t in texts]
    sizes = np.array([len(c) for c in coded], np.int64)
    data = np.frombuffer(b"".join(coded), np.uint8).astype(np.uint32)
    cells = np.repeat(np.arange(len(texts)) * BUCKETS, sizes)
    total = np.zeros(len(texts) * BUCKETS, np.int64)
    gram = data
    for size in range(2, max(SIZES) + 1):
        gram = gram[:-1] * np.uint32(257) + data[size - 1 :]  # n-grams across two texts only meet their spaces
        if size in SIZES:
            bucket = (gram * np.uint32(2_654_435_761)) >> np.uint32(20)
            total += np.bincount(cells[: len(bucket)] + bucket, minlength=len(total))
    return total.reshape(len(texts), BUCKETS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one, with damped counts."""
    return _unit(np.log1p(counts) * rarity)


def _cluster(rows: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Up to ``k`` centroids of unit vectors, by cosine."""
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(ROUNDS):
        nearest = (rows @ centres.T).argmax(1)
        centres = _unit(np.stack([rows[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
    return centres


def fit(counts: np.ndarray, languages: list[str]) -> Model:
    """Centroids of each language from the n-gram counts of its texts."""
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    rows = weigh(counts, rarity)
    centroids, names, least = [np.empty((0, BUCKETS))], [], []
    for name in sorted(set(languages)):
        own = rows[[i for i, x in enumerate(languages) if x == name]]
        found = _cluster(own, CENTROIDS, np.random.default_rng(0))
        centroids.append(found)
        names += [name] * len(found)
        least += [REJECT * float(np.quantile((own @ found.T).max(1), FEW))] * len(found)
    return Model(rarity, np.vstack(centroids), names, np.array(least))


def predict(model: Model, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, cosine and rejection of each text."""
    names, scores, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
    known = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if model.languages else []
    for start in range(0, len(known), BLOCK):
        at = known[start : start + BLOCK]
        cosines = weigh(count_ngrams([texts[i] for i in at]), model.rarity) @ model.centroids.T
        best = cosines.argmax(1)
        scores[at] = np.clip(cosines.max(1), 0, 1)
        rejected[at] = scores[at] < model.least[best]
        for i, b in zip(at, best.tolist(), strict=True):
            names[i] = model.languages[b]
    return names, scores, rejected


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is in the fold that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def learn(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on up to ``sample`` texts of every ``lang`` in ``docs``, outside the held-out fold.

    An id counts once for a language, with the first of its texts in alphabetical order.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & F.col("doc_id").isNotNull() & ~held_out())
    ids = known.select("doc_id", "lang").distinct().withColumn("part", F.pmod(F.hash("doc_id"), F.lit(PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        ids = ids.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample)
    ids = ids.orderBy("rank", "lang").limit(ALL_SAMPLES).select("doc_id", "lang")
    chosen = known.select("doc_id", "text", "lang").join(F.broadcast(ids), ["doc_id", "lang"])
    chosen = chosen.groupBy("doc_id", "lang").agg(F.min("text").alias("text"))
    # Counts take the same room for texts of any length.
    rows = add_columns(
        chosen,
        ["doc_id", "lang"],
        ["text"],
        "counts binary",
        lambda texts: [[count_ngrams([t]).astype(np.int32).tobytes() for t in texts.to_pylist()]],
    ).collect()
    rows.sort(key=lambda r: (r.doc_id, r.lang))
    counts = np.frombuffer(b"".join(r.counts for r in rows), np.int32).reshape(-1, BUCKETS)
    return fit(counts, [r.lang for r in rows])


def identify(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, rejected`` for every row of ``docs``.

    Learns from the non-null ``lang`` of documents outside the held-out fold.
    ``score`` is the cosine to the nearest centroid. A text that is null or has
    no letter, or any text if nothing can be learned, is ``und`` with score 0
    and rejected. Repeated rows each get their row.
    """
    model = learn(docs)
    found = add_columns(
        docs,
        ["doc_id"],
        ["text"],
        "lang_pred string, score double, rejected boolean",
        lambda texts: predict(model, texts.to_pylist()),
    )
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language :func:`identify` does not reject, unchanged."""
    model = learn(docs)
    return keep_rows(docs, "text", lambda texts: ~predict(model, texts.to_pylist())[2])
