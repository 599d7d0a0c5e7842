"""Periodic runs, compared with a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shopwright.llm import periodic


def every_run(words: list) -> list[tuple[int, int, int]]:
    """All runs of at least 24 words and three periods, by comparing each word with the one a period before it."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(24, 3 * q):
                    found.setdefault((start, i - start), q)  # the smallest period comes first
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_words(rng: random.Random) -> list[bytes]:
    """Random words in which some stretches are repeated, exactly or nearly."""
    words: list[bytes] = []
    while len(words) < rng.choice([30, 200, 700]):
        part = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, rng.choice([3, 10, 80])))]
        words += (part * rng.randrange(1, 9))[: rng.randrange(1, 400)]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = b"odd"
    return words


@pytest.mark.parametrize("seed", range(300))
def test_finds_every_run(seed):
    words = made_up_words(random.Random(seed))
    assert periodic.find_runs(words) == every_run(words)


def test_words_may_come_in_any_portions():
    rng = random.Random(5)
    for _ in range(60):
        words = made_up_words(rng)
        coded = np.array([int(w) if w != b"odd" else 99 for w in words], np.uint64)
        catcher, at = periodic.SquareCatcher(), 0
        while at < len(coded):
            step = rng.choice([1, 1, 2, 5, 40])
            catcher.append(coded[at : at + step])
            at += step
        assert catcher.runs() == every_run(words)


def test_very_long_texts():
    word = [b"la"] * 300_000
    assert periodic.find_runs(word) == [(0, 300_000, 1)]
    verse = [b"%d" % (i % 70_001) for i in range(300_000)]
    assert periodic.find_runs(verse) == [(0, 300_000, 70_001)]


def test_documents(spark):
    song = " ".join(["oh yeah"] * 15)
    rows = [
        (1, f"first \t{song}\nlast", "x"),
        (1, f"first \t{song}\nlast", "x"),
        (2, "no repeats here", None),
        (3, None, "y"),
        (None, " ".join(["a"] * 24 + ["b", "c"] * 12), "z"),
        (4, " ".join(["a"] * 23), "z"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(periodic.detect_runs(docs).collect(), key=lambda r: (r.doc_id or 0, r.collapsed))
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.collapsed) for r in found] == [
        (None, [(0, 24, 1), (24, 24, 2)], (0, 24, 1), "a b c"),
        (1, [(1, 30, 2)], (1, 30, 2), "first oh yeah last"),
        (1, [(1, 30, 2)], (1, 30, 2), "first oh yeah last"),
        (2, [], None, "no repeats here"),
        (3, [], None, ""),
        (4, [], None, " ".join(["a"] * 23)),
    ]
    assert periodic.detect_runs(docs.limit(0)).count() == 0
