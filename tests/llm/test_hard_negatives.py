"""Hard negatives, compared with a plain search over all rows."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from shopwright.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, place string, party string"


def plain_search(rows: list[tuple]) -> list[tuple]:
    """The same result by scoring every row for every anchor."""
    sound = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label, *_ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, (anchor, x, label) in enumerate(sound):
        if anchor % 50:
            continue
        scored = [(-sum(p * q for p, q in zip(x, y, strict=False)), i, other) for b, (i, y, other) in enumerate(sound) if a != b]
        scored.sort(key=lambda r: r[:2])
        for minus, positive, _ in [r for r in scored if r[2] == label][:5]:
            fit = [(i, -s) for s, i, other in scored if other != label and 50 * -minus <= 100 * -s <= 95 * -minus]
            out += [(anchor, positive, k, i, -minus, s) for k, (i, s) in enumerate(fit[:3], 1)]
    return sorted(out)


def mined(spark, rows: list[tuple]) -> list[tuple]:
    return sorted(tuple(r) for r in hn.mine(spark.createDataFrame(rows, SCHEMA)).collect())


@pytest.fixture(scope="module")
def clustered() -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    x = centres[rng.integers(12, size=1500)] + rng.normal(size=(1500, 6)) * 0.2
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.where(rng.random(1500) < 0.4, 0, rng.integers(5, size=1500))
    return [(i, v, int(n), "p", None) for i, (v, n) in enumerate(zip(x.tolist(), labels, strict=True))]


def test_equals_plain_search(spark, clustered, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK", 64)
    odd = [
        (50, [0.5] * 6, 1, None, None),  # a second row of this id
        (100, None, 1, None, None),
        (150, [0.1, None], 1, None, None),
        (200, [float("nan")] * 6, 1, None, None),
        (250, [0.9, 0.1], None, None, None),
        (None, [0.5] * 6, 1, None, None),
        (300, [0.9, 0.1], 2, None, None),  # shorter
        (350, [], 2, None, None),
        *clustered[:40],
        *[(2000 + i, [0.25] * 6, i % 3, None, None) for i in range(40)],  # ties
    ]
    assert mined(spark, clustered + odd) == plain_search(clustered + odd)


def test_small_tables(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(50, [1.0], 1, None, None)]) == []
    few = [(50, [1.0], 1, None, None), (51, [1.0], 1, None, None), (52, [0.6], 2, None, None), (0, [-1.0], 1, None, None)]
    assert mined(spark, few) == plain_search(few) == [(50, 51, 1, 52, 65536, 39168)]


def test_clustered_blocks_are_skipped(spark, clustered, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK", 32)
    chosen = []
    choose = hn.choose_blocks
    monkeypatch.setattr(hn, "choose_blocks", lambda *a, **k: chosen.append(choose(*a, **k)) or chosen[-1])
    mined(spark, clustered)
    assert chosen[0].count() < 1500 / 32  # one party of anchors, all blocks


def test_hilbert_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    rank = hn.hilbert_rank(cells, 3)
    assert sorted(rank) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(rank)], axis=0)).sum(1) == 1).all()


def test_bounds_hold():
    rng = np.random.default_rng(1)
    x, y = rng.integers(-99, 99, (20, 5)).astype(float), rng.integers(-99, 99, (30, 5)).astype(float)
    least, most = hn.score_bounds(x, y.min(0)[None], y.max(0)[None])
    assert (least <= x @ y.T).all() and (x @ y.T <= most).all()
