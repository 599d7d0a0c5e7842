"""A linear-chain conditional random field over the lines of a text.

Each line is good (1) or bad (0). Its features are simple shares (signs,
capitals, repeated words, ...) of the line itself and of the lines before and
after it; transition weights tie neighbours together. All functions work on
the lines of many texts at once: step ``t`` handles line ``t`` of every text
that has one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.llm.tables import add_columns, as_bytes

SIGNS = b"#*$%&|<>"
OWN_FEATURES = 9
FEATURES = 1 + 3 * OWN_FEATURES
# Labelled documents a model is fitted on at most: those whose ids have the smallest hashes.
SAMPLE = 4_000
# Lines of one document, and of all of them, that a model is fitted on at most; longer documents are not learned from.
DOCUMENT_LINES, ALL_LINES = 2_000, 400_000
STEPS = 120
PENALTY = 1e-4


def _bytes_in(chosen: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(chosen)] = 1
    return table


SPACE = _bytes_in(b" \t\n\v\f\r")
CAPITAL = _bytes_in(bytes(range(65, 91)))
LETTER = _bytes_in(bytes([*range(65, 91), *range(97, 123), *range(192, 256)]))
DIGIT = _bytes_in(b"0123456789")
BANG = _bytes_in(b"!?")
SIGN = _bytes_in(SIGNS)
FOLLOWS = _bytes_in(bytes(range(128, 192)))  # bytes after the first of a character
# Random odd factors by position, to tell words apart by a sum.
FACTORS = np.random.default_rng(11).integers(1, 1 << 40, 64) * 2 + 1


@dataclass(frozen=True)
class Lines:
    """Lines of several texts: features, characters per line, and lines per text."""

    features: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


def read_lines(texts: list[bytes]) -> Lines:
    """Features of every line of ``texts``; an empty text has one empty line."""
    counts = np.array([t.count(b"\n") + 1 for t in texts], np.int64)
    if not len(texts):
        return Lines(np.empty((0, FEATURES)), np.empty(0, np.int64), counts)
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.append(0, ends[:-1] + 1)

    def per_line(marks: np.ndarray) -> np.ndarray:
        return np.add.reduceat(marks, starts, dtype=np.int64)

    chars = per_line(1 - FOLLOWS[data]) - 1
    letters, capitals = per_line(LETTER[data]), per_line(CAPITAL[data])
    digits, bangs, signs = per_line(DIGIT[data]), per_line(BANG[data]), per_line(SIGN[data])
    space = SPACE[data].astype(bool)
    begins = np.flatnonzero(~space & np.append(True, space[:-1]))
    line = np.searchsorted(ends, begins)
    words = np.bincount(line, minlength=len(ends))
    if len(begins):
        place = np.arange(len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data)))) if begins[0] == 0 else None
        if place is None:
            place = np.arange(len(data)) - np.repeat(np.append(0, begins), np.diff(np.r_[0, begins, len(data)]))
        named = np.add.reduceat(np.where(space, 0, data * FACTORS[place & 63]), begins)
        again = np.append(False, (named[1:] == named[:-1]) & (line[1:] == line[:-1]))
        repeated = np.bincount(line, weights=again, minlength=len(ends))
    else:
        repeated = np.zeros(len(ends))
    last = data[np.maximum(ends - 1, 0)]
    per_word = np.maximum(words, 1)
    own = np.stack(
        [
            np.log1p(chars) / 5,
            words == 0,
            np.minimum(signs / per_word, 2),
            np.minimum(bangs / per_word, 2),
            capitals / np.maximum(letters, 1),
            digits / np.maximum(chars, 1),
            repeated / per_word,
            np.minimum(chars / per_word / 10, 3),
            (last == ord(".")) & (ends > starts),
        ],
        axis=1,
    ).astype(float)
    first = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[first + counts - 1] = 0
    return Lines(np.hstack([np.ones((len(own), 1)), own, before, after]), chars, counts)


@dataclass(frozen=True)
class Model:
    """Weight of each feature for a good line, and of each pair of neighbouring labels."""

    weights: np.ndarray
    steps: np.ndarray

    def potentials(self, features: np.ndarray) -> np.ndarray:
        good = features @ self.weights
        return np.stack([np.zeros_like(good), good], axis=1)


# Calls every line good; used where there is nothing to learn from.
TRUSTING = Model(np.eye(FEATURES)[0] * 5, np.zeros((2, 2)))


def _walk(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offset of each text's first line, longest text first, and how many texts have a line ``t``."""
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    alive = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), side="right")
    return first, alive


def marginals(model: Model, lines: Lines) -> tuple[np.ndarray, np.ndarray, float]:
    """Forward-backward: each line's chance per label, the expected label pairs, and the log partition sum."""
    unary = model.potentials(lines.features)
    first, alive = _walk(lines.counts)
    forward, backward = unary.copy(), np.zeros_like(unary)
    for t in range(1, len(alive)):
        at = first[: alive[t]] + t
        forward[at] += np.logaddexp.reduce(forward[at - 1][:, :, None] + model.steps, axis=1)
    for t in range(len(alive) - 1, 0, -1):
        at = first[: alive[t]] + t
        backward[at - 1] = np.logaddexp.reduce((backward[at] + unary[at])[:, None, :] + model.steps, axis=2)
    joint = forward + backward
    total = np.logaddexp.reduce(joint, axis=1)
    inner = np.ones(len(unary), bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] + model.steps + (unary[at] + backward[at])[:, None, :] - total[at][:, None, None]
    return np.exp(joint - total[:, None]), np.exp(pairs).sum(0), float(total[first].sum())


def best_labels(model: Model, lines: Lines) -> np.ndarray:
    """Viterbi: the most likely labels of all lines of each text together."""
    best = model.potentials(lines.features)
    first, alive = _walk(lines.counts)
    came = np.zeros(best.shape, np.int8)
    for t in range(1, len(alive)):
        at = first[: alive[t]] + t
        ways = best[at - 1][:, :, None] + model.steps
        came[at] = ways.argmax(1)
        best[at] += ways.max(1)
    labels = np.zeros(len(best), np.int8)
    for t in range(len(alive) - 1, -1, -1):
        at = first[: alive[t]] + t
        ends = alive[t + 1] if t + 1 < len(alive) else 0
        labels[at[ends:]] = best[at[ends:]].argmax(1)
        if t:
            labels[at - 1] = came[at, labels[at]]
    return labels


def fit(lines: Lines, good: np.ndarray) -> Model:
    """Maximise the likelihood of the labels ``good`` (one per line) by adaptive gradient steps."""
    known = np.stack([1 - good, good], axis=1)
    inner = np.ones(len(good), bool)
    inner[np.cumsum(lines.counts) - lines.counts] = False
    at = np.flatnonzero(inner)
    seen = known[at - 1].T @ known[at]
    x = np.zeros(FEATURES + 4)
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, STEPS + 1):
        chance, pairs, _ = marginals(Model(x[:FEATURES], x[FEATURES:].reshape(2, 2)), lines)
        slope = np.append(lines.features.T @ (good - chance[:, 1]), seen - pairs) / len(good) - PENALTY * x
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(x[:FEATURES], x[FEATURES:].reshape(2, 2))


def fit_on_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` documents of ``docs`` that ``labels`` (``doc_id``, ``quality``) marks 0 or 1.

    A document's label holds for its lines. Documents labelled both ways are
    left out. Of several texts with one ``doc_id`` the first in alphabetical
    order counts. Without labelled documents every line counts as good.
    """
    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("most"))
    known = marked.where("good = most").join(docs.select("doc_id"), "doc_id", "left_semi")
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    # At most ``sample`` rows.
    chosen = F.broadcast(known.orderBy(*order).limit(sample).select("doc_id", "good"))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id", "good").agg(F.min("text").alias("text"))
    texts = texts.withColumn("lines", F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)
    texts = texts.where(F.coalesce("lines", F.lit(1)) <= DOCUMENT_LINES)
    rows = add_columns(
        texts.withColumn("total", F.sum("lines").over(Window.orderBy(*order))).where(F.coalesce("total", F.lit(0)) <= ALL_LINES),
        ["good"],
        ["text"],
        "counts long, sizes binary, features binary",
        _packed_lines,
    ).collect()
    if not rows:
        return TRUSTING
    lines = Lines(
        np.vstack([np.frombuffer(r.features, np.float32).reshape(-1, FEATURES) for r in rows]).astype(float),
        np.concatenate([np.frombuffer(r.sizes, np.int64) for r in rows]),
        np.array([r.counts for r in rows]),
    )
    return fit(lines, np.repeat([float(r.good) for r in rows], lines.counts))


def _packed_lines(texts) -> list[list]:
    read = [read_lines([t or b""]) for t in as_bytes(texts)]
    return [
        [int(r.counts[0]) for r in read],
        [r.sizes.tobytes() for r in read],
        [r.features.astype(np.float32).tobytes() for r in read],
    ]


def weighted_share(values: np.ndarray, lines: Lines) -> np.ndarray:
    """Mean of ``values`` over each text's lines, weighted by their length; unweighted if all are empty."""
    if not len(lines.counts):
        return np.empty(0)
    first = np.cumsum(lines.counts) - lines.counts
    size = np.add.reduceat(lines.sizes, first)
    weights = lines.sizes + np.repeat(size == 0, lines.counts)
    return np.add.reduceat(values * weights, first) / np.add.reduceat(weights, first)
