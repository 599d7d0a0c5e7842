"""Byte-level BPE encoding and decoding by a table of ranks.

Texts are cut into words without a regular expression. All characters of a
batch are classed at once (letter, number, white space, other, apostrophe that
starts a contraction); each class is a transition function on a few states
("inside letters", "inside other signs", ...). Functions compose associatively,
so rows of characters are combined side by side, the rows' start states follow
from a scan over the composed functions, and a second pass over all rows at
once yields every word boundary. Each distinct word is then merged once by
rank and cached.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import sys
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopwright.llm.tables import add_columns

# The split pattern that the automaton below implements.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"

# Character classes. A space that a following word takes along is JOIN; other
# white space starts a word of its own (BREAK) or goes on with it (MORE).
LETTER, NUMBER, OTHER, SHORT, LONG, JOIN, BREAK, MORE, START = range(9)
# States after a character: the kind of word it belongs to. TWO and ONE wait
# for the last characters of a contraction, FRESH follows a complete word.
IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, JOINED, TWO, ONE, FRESH = range(8)
ROW = 256
CACHED_WORDS = 800_000
# Longer words are merged but not cached.
CACHED_LENGTH = 64
BATCH_CHARS = 1 << 20


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a word starts here" by class and state."""
    after, starts = np.zeros((9, 8), np.int64), np.ones((9, 8), bool)
    after[LETTER], after[NUMBER], after[OTHER] = IN_LETTERS, IN_NUMBERS, IN_OTHER
    after[SHORT], after[LONG] = ONE, TWO
    after[JOIN], after[BREAK], after[MORE], after[START] = JOINED, IN_SPACE, IN_SPACE, FRESH
    for kind, inside in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER)):
        starts[kind, [inside, JOINED]] = False
    for kind in (SHORT, LONG):  # an apostrophe inside a run of signs, or after a taken space, is a plain sign
        after[kind, [IN_OTHER, JOINED]] = IN_OTHER
        starts[kind, [IN_OTHER, JOINED]] = False
    starts[MORE] = False
    for kind in (LETTER, NUMBER, OTHER):
        after[kind, TWO], after[kind, ONE] = ONE, FRESH
        starts[kind, [TWO, ONE]] = False
    return after, starts


AFTER, STARTS = _transitions()


def _compositions() -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All functions that chains of classes compose to, and the number of "function, then class" for each pair."""
    functions = [tuple(range(8))]
    numbers, then = {functions[0]: 0}, []
    for function in functions:  # grows while it is read
        row = []
        for kind in AFTER.tolist():
            made = tuple([kind[state] for state in function])
            if made not in numbers:
                numbers[made] = len(functions)
                functions.append(made)
            row.append(numbers[made])
        then.append(row)
    return functions, np.array(then)


FUNCTIONS, THEN = _compositions()


def _character_classes() -> np.ndarray:
    """Class of every code point by its Unicode category."""
    first = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1
    )
    table[[ord(c) for c in WHITE_SPACE]] = BREAK
    return table


def word_starts(texts: list[str], table: np.ndarray) -> list[np.ndarray]:
    """Start offsets of the words of each text."""
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes
    # Every text is preceded by a zero character of class START.
    points = np.frombuffer(("\0" + "\0".join(texts)).encode("utf-32-le"), np.uint32)
    kinds = table[points]
    kinds[begins] = START
    n = len(kinds)
    ahead = np.append(kinds[1:], START)
    space = kinds == BREAK
    last = space & (ahead != BREAK) & (ahead != START)
    follows = np.append(False, space[:-1])
    kinds[space & follows & ~last] = MORE
    kinds[last & (points == ord(" "))] = JOIN
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        padded = np.append(points, [0, 0])
        one, two = padded[quotes + 1], padded[quotes + 2]
        for end in CONTRACTIONS:
            fits = one == ord(end[0])
            if len(end) == 2:
                fits &= two == ord(end[1])
            kinds[quotes[fits]] = SHORT if len(end) == 1 else LONG
    rows = -(-n // ROW)
    grid = np.full(rows * ROW, START, np.uint8)
    grid[:n] = kinds
    columns = np.ascontiguousarray(grid.reshape(rows, ROW).T)
    # First pass: compose the transition functions of each row.
    composed = np.zeros(rows, np.int64)
    for column in columns:
        composed = THEN.take(composed * 9 + column)
    # Scan over the rows: the state in which each one begins.
    state, begin = FRESH, np.empty(rows, np.int64)
    for i, function in enumerate(composed.tolist()):
        begin[i] = state
        state = FUNCTIONS[function][state]
    # Second pass: walk all rows from their start states and note where words start.
    found = np.empty((ROW, rows), bool)
    for i, column in enumerate(columns):
        at = column * 8 + begin
        found[i] = STARTS.take(at)
        begin = AFTER.take(at)
    starts = np.flatnonzero(found.T.reshape(-1)[:n] & (kinds != START))
    cuts = np.searchsorted(starts, np.append(begins, n))
    return [starts[a:b] - at - 1 for a, b, at in zip(cuts, cuts[1:], begins, strict=False)]


class Spelling:
    """Byte strings by id, put together for many ids at once."""

    def __init__(self, strings: dict[int, bytes]) -> None:
        known = [strings.get(i, b"") for i in range(max(strings, default=-1) + 1)]
        self.sizes = np.array([len(s) for s in known], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(known), np.uint8)

    def spell(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        shift = self.begins[ids] - ends + sizes
        return self.letters[np.repeat(shift, sizes) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


class ByteBpe:
    """Encoder and decoder for a file of ranks (one base64 token and its rank a line)."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        self.tokens = Spelling({rank: token for token, rank in self.ranks.items()})
        self.decimals = Spelling({rank: b"%d," % rank for rank in self.ranks.values()})
        self.table = _character_classes()
        self.cache: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: adjacent parts of the lowest rank are merged first, leftmost first."""
        ranks = self.ranks
        if word in ranks:
            return [ranks[word]]
        n, none = len(word), len(ranks) + 1
        if n > CACHED_LENGTH:
            return self._merge_long(word)
        rank = ranks.get
        cuts = list(range(n + 1))  # between the parts
        scores = [rank(word[i : i + 2], none) for i in range(n - 1)]
        while scores and (best := min(scores)) != none:
            i = scores.index(best)
            del cuts[i + 1], scores[i]
            if i < len(scores):
                scores[i] = rank(word[cuts[i] : cuts[i + 2]], none)
            if i:
                scores[i - 1] = rank(word[cuts[i - 1] : cuts[i + 1]], none)
        return [ranks[word[a:b]] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _merge_long(self, word: bytes) -> list[int]:
        """As :meth:`merge`, with a heap of candidate merges, for words of any length."""
        ranks, n = self.ranks, len(word)
        end, left = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts at each offset
        heap = [(ranks[word[i : i + 2]], i, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            if not end[i] or end[i] >= n or end[end[i]] != stop:
                continue  # one of its parts has been merged otherwise
            end[end[i]], end[i] = 0, stop
            if stop < n:
                left[stop] = i
                if (pair := word[i : end[stop]]) in ranks:
                    heapq.heappush(heap, (ranks[pair], i, end[stop]))
            if (before := left[i]) >= 0 and (pair := word[before:stop]) in ranks:
                heapq.heappush(heap, (ranks[pair], before, stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[word[i : end[i]]])
            i = end[i]
        return out

    def _learn(self, word: str) -> bytes:
        """Ids of a word that is not cached, as packed 32-bit numbers."""
        packed = array("i", self.merge(word.encode())).tobytes()
        if len(self.cache) < CACHED_WORDS and len(word) <= CACHED_LENGTH:
            self.cache[word] = packed
        return packed

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text."""
        known, learn = self.cache.get, self._learn
        for text, starts in zip(texts, word_starts(texts, self.table), strict=True):
            cuts = starts.tolist()
            words = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=False)]
            yield np.frombuffer(b"".join([known(word) or learn(word) for word in words]), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return self.tokens.spell(ids)

    def written(self, ids: np.ndarray) -> bytes:
        """``ids`` as decimal numbers joined by commas."""
        return self.decimals.spell(ids)[:-1]


_LOADED: dict[str, ByteBpe] = {}


def load(path: str) -> ByteBpe:
    """The encoder of ``path``, read once per Python process."""
    if path not in _LOADED:
        _LOADED[path] = ByteBpe(path)
    return _LOADED[path]


def batches(texts: list[str], limit: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Runs of texts of about ``limit`` characters; a longer text is a run of its own."""
    run: list[str] = []
    size = 0
    for text in texts:
        if run and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs``.

    ``vocabulary`` is the path of the rank file (default: the multilingual one
    in ``$TOKENIZER_DIR``). The digests are of the decimal ids joined by commas
    and of the bytes the ids decode to. A null text counts as empty: no ids.
    Repeated rows, and rows with a null ``doc_id``, each get their row.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

    def compute(texts: pa.Array) -> list[list]:
        bpe = load(path)
        counts, coded, decoded = [], [], []
        for run in batches([t or "" for t in texts.to_pylist()]):
            for ids in bpe.encode(run):
                counts.append(len(ids))
                coded.append(hashlib.sha256(bpe.written(ids)).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
        return [counts, coded, decoded]

    return add_columns(docs, ["doc_id"], ["text"], "n_tokens long, ids_sha256 string, decoded_sha256 string", compute)
