"""Periodic runs: stretches of a text that repeat the same words over and over.

The words of a text are read online. A run of period ``q`` consists of squares,
each a stretch of ``q`` words followed by itself, and squares are caught with
blocks whose sizes are powers of two. As soon as a block is complete it becomes
a catcher: every later suffix of the block's length, at one to two block sizes
behind the block's start, is compared with it by hash. A match is the sign of a
square, which is widened to all words that agree with the word one period away.
Squares that overlap in this way are one run, and a run that reaches the last
word read goes on growing with the next ones.

Each word is compared with one catcher per block size, so a text of ``n`` words
takes about ``n log n`` comparisons, however it repeats.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from shopwright.llm.tables import add_columns, as_bytes

LEAST_LENGTH = 24
LEAST_REPEATS = 3
# Words appended at once; bounds the room that comparisons take.
CHUNK = 1 << 18
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of stretches of words from the hashes of their halves."""
    x = left * MIX[0] + right
    x ^= x >> np.uint64(32)
    return x * MIX[1]


class SquareCatcher:
    """Runs of the words appended so far; words are given as numbers, equal words as equal numbers."""

    def __init__(self) -> None:
        self.words = np.empty(64, np.uint64)
        self.size = 0
        # Per block size: position of the first suffix hash kept, and the hashes from there on.
        self.levels: list[tuple[int, np.ndarray]] = []
        self.found: list[list[int]] = []  # start, end, period
        self.growing: list[list[int]] = []

    def append(self, words: np.ndarray) -> None:
        """Read further words."""
        total = self.size + len(words)
        if total > len(self.words):
            self.words = np.resize(self.words, max(total, 2 * len(self.words)))
        self.words[self.size : total] = words
        self.size = total
        self.growing = [run for run in self.growing if self._grow(run)]
        fresh, level = words.astype(np.uint64), 0
        while len(fresh):
            block = 1 << level
            if level == len(self.levels):
                self.levels.append((0, fresh[:0]))
            begin, kept = self.levels[level]
            done = begin + len(kept)
            kept = np.concatenate([kept, fresh])
            self._catch(block, begin, kept, done)
            # The next size joins pairs of these suffixes that it has not seen.
            halves = kept[self._done(level + 1) - begin :]
            fresh = _joined(halves[:-block], halves[block:])
            drop = max(0, len(kept) - 2 * block)
            self.levels[level] = (begin + drop, kept[drop:])
            level += 1

    def _done(self, level: int) -> int:
        """Suffixes of a block size hashed so far."""
        if level >= len(self.levels):
            return 0
        begin, kept = self.levels[level]
        return begin + len(kept)

    def _catch(self, block: int, begin: int, hashes: np.ndarray, done: int) -> None:
        """Compare the suffixes from position ``done`` on with the catcher one to two blocks before them."""
        at = np.arange(max(done, block), begin + len(hashes))
        catcher = (at // block - 1) * block
        hit = hashes[at - begin] == hashes[catcher - begin]
        if not hit.any():
            return
        start, period = catcher[hit], (at - catcher)[hit]
        if self.found:
            # Squares inside a known run repeat it, or a multiple of its period.
            runs = np.array(sorted(self.found))
            reach = np.maximum.accumulate(runs[:, 1])
            before = np.searchsorted(runs[:, 0], start, side="right")
            inside = (before > 0) & (reach[before - 1] >= start + period + block)
            start, period = start[~inside], period[~inside]
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        # Neighbouring blocks that match at one distance belong to one run.
        first = np.ones(len(start), bool)
        first[1:] = (np.diff(period) != 0) | (np.diff(start) != block)
        for s, q in zip(start[first].tolist(), period[first].tolist(), strict=True):
            run = [self._begin(s, q), s + q, q]
            open_ended = self._grow(run)
            if run[1] - run[0] >= 2 * q:
                self.found.append(run)
                if open_ended:
                    self.growing.append(run)

    def _grow(self, run: list[int]) -> bool:
        """Move the end of a run as far as its period holds; whether that is the last word."""
        _, end, q = run
        step = 64
        while end < self.size:
            upto = min(end + step, self.size)
            differ = self.words[end:upto] != self.words[end - q : upto - q]
            if differ.any():
                run[1] = end + int(differ.argmax())
                return False
            end, step = upto, 2 * step
        run[1] = end
        return True

    def _begin(self, start: int, q: int) -> int:
        """How far back the period ``q`` holds from ``start``."""
        step = 64
        while start:
            low = max(0, start - step)
            differ = self.words[low:start] != self.words[low + q : start + q]
            if differ.any():
                return start - int(differ[::-1].argmax())
            start, step = low, 2 * step
        return 0

    def runs(self, least_length: int = LEAST_LENGTH, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
        """``start, length, period`` of every run that is long enough, by start and then period.

        ``least_repeats`` must be 3 or more: shorter runs may go unseen.
        """
        return sorted(
            (start, end - start, q) for start, end, q in self.found if end - start >= max(least_length, least_repeats * q)
        )


def find_runs(words: Sequence[bytes]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of the runs of ``words``."""
    if len(words) < LEAST_LENGTH:
        return []
    numbers: dict[bytes, int] = {}
    catcher = SquareCatcher()
    coded = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    for at in range(0, len(coded), CHUNK):
        catcher.append(coded[at : at + CHUNK])
    return catcher.runs()


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` joined by spaces, every run cut down to its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def _scan(texts) -> list[list]:
    found, strongest, collapsed = [], [], []
    for text in as_bytes(texts):
        words = (text or b"").split()
        runs = find_runs(words)
        found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
        strongest.append(max(found[-1], key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None))
        collapsed.append(collapse(words, runs).decode())
    return [found, strongest, collapsed]


def detect_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, strongest, collapsed`` for every row of ``docs``.

    Words are runs of anything but ASCII white space, numbered from 0. A run is
    a stretch with a smallest period, at least 24 words and three periods long,
    that cannot be widened. ``strongest`` is the run with the most periods (the
    first of equals), null if there is none. ``collapsed`` is the text's words
    joined by single spaces, without what a run holds after its first period. A
    null text counts as empty. Repeated rows, and rows with a null ``doc_id``,
    each get their row.
    """
    run = "struct<start: bigint, length: bigint, period: bigint>"
    return add_columns(docs, ["doc_id"], ["text"], f"runs array<{run}>, strongest {run}, collapsed string", _scan)
