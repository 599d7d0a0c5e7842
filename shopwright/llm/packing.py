"""Packing documents into training sequences with a grouping genetic algorithm.

Documents are tokenised where they lie; only ids and lengths of their pieces
move. Pieces are dealt into shares, and each share is packed by several
islands, which start from different packings and evolve apart. An individual
is a grouping of pieces into sequences: crossover injects whole well-filled
sequences of one parent into another, dissolves the sequences that hold the
same pieces, and puts the displaced pieces back: first into new sequences that
two or three of them fill exactly or nearly so, the rest by best fit. Islands go
on until several generations in a row bring no gain. After each epoch the best
grouping of an island migrates to the next island of its share. The
best grouping of all islands stands. The few badly filled sequences that each
share leaves are dissolved and packed together in the same way.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.llm.tables import as_bytes, slices, store

CAPACITY = 4096
END_OF_TEXT = 1
ISLANDS = 3
EPOCHS = 2
# An island stops after so many generations in a row without a better grouping, and after so many in all.
PATIENCE = 4
GENERATIONS = 24
POPULATION = 4
# Tokens that may stay free in a sequence made of displaced pieces.
SLACK = 12
# Pieces packed together by one island.
SHARE = 1 << 12
# Sequences at least this full are final when a share is packed.
FULL = 0.95
CACHED_WORDS = 500_000

# Words of plain Latin letters with at most one mark after them need no normalisation or further splitting.
SIMPLE = re.compile(r"([a-zß-öø-ÿ]+)([.,]?)")
# Printable stand-ins of the byte-level vocabulary: visible bytes stand for themselves, others follow from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def _byte_letters() -> dict[int, int]:
    letters = {b: b for b in VISIBLE}
    return letters | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in letters)}


class WordTokenizer:
    """Ids of texts, word by word, with the ids of frequent words cached.

    The vocabulary drops white space and never joins words across it, so a
    text's ids are those of its words in order.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.cache: dict[bytes, bytes] = {}

    def _part(self, text: str) -> list[int]:
        return [t.id for t in self.model.tokenize(text.encode().decode("latin-1").translate(self.letters))]

    def _learn(self, word: bytes) -> bytes:
        text = word.decode().lower()
        if simple := SIMPLE.fullmatch(text):
            ids = self._part(simple[1]) + (self._part(simple[2]) if simple[2] else [])
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if len(self.cache) < CACHED_WORDS and len(word) < 64:
            self.cache[word] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        """Ids of ``text`` as packed unsigned 32-bit numbers."""
        known, learn = self.cache.get, self._learn
        return b"".join([i if (i := known(w)) is not None else learn(w) for w in text.lower().split()])


_LOADED: dict[str, WordTokenizer] = {}


def load(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, read once per Python process."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]


def tokenize_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each row's ids and end mark, cut only where longer than ``capacity``."""
    end = array("I", [END_OF_TEXT]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(vocabulary)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc, text in zip(part.column(0).to_pylist(), as_bytes(part.column(1)), strict=True):
                    ids = tokenizer.encode(text or b"") + end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[at : at + 4 * capacity]
                        rows.append((doc, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
                columns = list(zip(*rows, strict=True))
                types = [part.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(lengths: np.ndarray, pieces: np.ndarray, bins: np.ndarray, free: dict[int, list[int]], capacity: int) -> None:
    """Put ``pieces``, longest first, into the fullest bin that takes each one; open new bins as needed.

    ``bins`` holds each piece's bin; ``free`` lists bins by free space. Open
    space is looked up in a bit set, so a piece costs a few steps however many
    bins there are.
    """
    spaces = 0
    for space in free:
        spaces |= 1 << space
    new = len(lengths) + max([int(bins.max(initial=-1)), *(b for at in free.values() for b in at)], default=0) + 1
    for piece in pieces[np.argsort(-lengths[pieces], kind="stable")].tolist():
        need = int(lengths[piece])
        above = spaces >> need
        if above:
            space = need + (above & -above).bit_length() - 1
            chosen = free[space].pop()
            if not free[space]:
                del free[space]
                spaces ^= 1 << space
        else:
            space, chosen, new = capacity, new, new + 1
        bins[piece] = chosen
        if left := space - need:
            free.setdefault(left, []).append(chosen)
            spaces |= 1 << left


def fill_closely(lengths: np.ndarray, pieces: np.ndarray, capacity: int, slack: int = SLACK) -> tuple[list[list[int]], np.ndarray]:
    """Sequences made of ``pieces`` that leave at most ``slack`` tokens free, and the pieces left over.

    Each sequence starts with the longest piece left; the one or two others that
    fill it best are read off two bit sets of the lengths at hand, one of them
    reversed: shifted against each other, they show all pairs with a given sum.
    If nothing fits closely, the longest piece that fits is added first.
    """
    held: dict[int, list[int]] = {}
    for piece in pieces.tolist():
        held.setdefault(int(lengths[piece]), []).append(piece)
    here = sum(1 << length for length in held)
    back = sum(1 << (capacity - length) for length in held)
    made, left = [], []

    def take(length: int) -> int:
        nonlocal here, back
        piece = held[length].pop()
        if not held[length]:
            del held[length]
            here ^= 1 << length
            back ^= 1 << (capacity - length)
        return piece

    while here:
        length = here.bit_length() - 1
        group, rest = [take(length)], capacity - length
        while rest > slack:
            fitting = here & ((1 << (rest + 1)) - 1)
            if not fitting:
                break
            longest = fitting.bit_length() - 1
            if rest - longest <= slack:
                group.append(take(longest))
                rest -= longest
                break
            for total in range(rest, rest - slack - 1, -1):
                pairs = here & (back >> (capacity - total))
                if total % 2 == 0 and pairs >> (total // 2) & 1 and len(held[total // 2]) < 2:
                    pairs ^= 1 << (total // 2)  # one piece is no pair
                if pairs:
                    long = pairs.bit_length() - 1
                    group += [take(long), take(total - long)]
                    rest -= total
                    break
            else:
                group.append(take(longest))
                rest -= longest
                continue
            break
        if rest <= slack:
            made.append(group)
        else:
            left += group
    return made, np.array(left, np.int64)


def compact(bins: np.ndarray) -> np.ndarray:
    """Bins numbered from 0."""
    return np.unique(bins, return_inverse=True)[1]


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among equals, more uneven ones, which leave larger gaps."""
    fill = np.bincount(bins, weights=lengths) / capacity
    return -len(fill), float(np.square(fill).sum())


def _regroup(lengths: np.ndarray, bins: np.ndarray, loose: np.ndarray, capacity: int, close: bool = False) -> np.ndarray:
    """Put the pieces marked ``loose`` back into the grouping of the others by best fit.

    With ``close``, those that fill new sequences closely are put there first.
    """
    out = np.where(loose, -1, bins)
    if close:
        made, left = fill_closely(lengths, np.flatnonzero(loose), capacity)
        for number, group in enumerate(made, int(bins.max(initial=0)) + 1):
            out[group] = number
        loose = np.zeros(len(lengths), bool)
        loose[left] = True
    held = np.flatnonzero(~loose)
    fill = np.bincount(out[held], weights=lengths[held], minlength=int(out.max(initial=0)) + 1).astype(int)
    free: dict[int, list[int]] = {}
    for b in np.flatnonzero((fill > 0) & (fill < capacity)).tolist():
        free.setdefault(capacity - int(fill[b]), []).append(b)
    best_fit(lengths, np.flatnonzero(loose), out, free, capacity)
    return compact(out)


def crossover(lengths: np.ndarray, mother: np.ndarray, father: np.ndarray, rng: np.random.Generator, capacity: int) -> np.ndarray:
    """``mother`` with some of the fullest bins of ``father`` injected whole."""
    fill = np.bincount(father, weights=lengths)
    chosen = (fill >= np.quantile(fill, 0.5)) & (rng.random(len(fill)) < 0.3)
    injected = chosen[father]
    touched = np.zeros(int(mother.max()) + 1, bool)
    touched[mother[injected]] = True  # these bins hold duplicates and are dissolved
    child = np.where(injected, father + len(touched), mother)
    return _regroup(lengths, child, touched[mother] & ~injected, capacity, close=True)


def mutate(lengths: np.ndarray, bins: np.ndarray, rng: np.random.Generator, capacity: int) -> np.ndarray:
    """Dissolve the emptiest bins and some others."""
    fill = np.bincount(bins, weights=lengths)
    dissolved = rng.random(len(fill)) < rng.choice([0.02, 0.1, 0.3])
    dissolved[fill < capacity - SLACK] = True
    return _regroup(lengths, bins, dissolved[bins], capacity, close=True)


def evolve(lengths: np.ndarray, elite: list[np.ndarray], seed: int, capacity: int = CAPACITY) -> np.ndarray:
    """The best grouping of ``lengths`` after some generations that start from ``elite`` or a best-fit packing."""
    rng = np.random.default_rng(seed)
    everything = np.ones(len(lengths), bool)
    people = elite or [_regroup(lengths, np.zeros(len(lengths), np.int64), everything, capacity)]
    least = -(-int(lengths.sum()) // capacity)

    def score(bins: np.ndarray) -> tuple[int, float]:
        return fitness(lengths, bins, capacity)

    people = sorted(people, key=score, reverse=True)
    idle = 0
    for _ in range(GENERATIONS):
        if idle == PATIENCE or -score(people[0])[0] <= least:
            break  # in the second case no grouping has fewer bins
        if len(people) < POPULATION:
            child = mutate(lengths, people[0], rng, capacity)
        else:
            mother, father = people[0], people[1 + rng.integers(len(people) - 1)]
            child = mutate(lengths, crossover(lengths, mother, father, rng, capacity), rng, capacity)
            people.pop()
        idle = 0 if score(child) > score(people[0]) else idle + 1
        people = sorted([*people, child], key=score, reverse=True)
    return people[0]


def _evolve_islands(members: DataFrame, epoch: int, capacity: int) -> DataFrame:
    """Evolve every island of every share for one epoch.

    The best grouping of an island stays there and also migrates to the next
    island of its share; after the last epoch it only stays.
    """
    last = epoch == EPOCHS - 1

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["origin", "id"], ignore_index=True)
        island = int(key[1])
        found = [own for _, own in rows.groupby("origin")]
        own = found[0]
        elite = [compact(f["bin"].to_numpy()) for f in found] if epoch else []
        seed = int(key[0]) * ISLANDS * EPOCHS + island * EPOCHS + epoch
        best = evolve(own["length"].to_numpy(), elite, seed, capacity)
        fill = np.bincount(best, weights=own["length"]).astype(np.int64)
        own = own.assign(bin=best, fill=fill[best], bins=len(fill), origin=island)
        return own if last else pd.concat([own, own.assign(island=(island + 1) % ISLANDS)])

    return members.groupBy("share", "island").applyInPandas(run, members.schema)


def _pack_shares(pieces: DataFrame, capacity: int) -> DataFrame:
    """``id, length, share, bin, fill``: the best grouping that the islands found for each share of ``pieces``."""
    shares = max(1, -(-pieces.count() // SHARE))
    members = pieces.select(
        "id",
        "length",
        F.pmod(F.xxhash64("id"), F.lit(shares)).alias("share"),
        F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])).alias("island"),
        F.lit(0).alias("origin"),
        *[F.lit(0).cast("long").alias(c) for c in ("bin", "fill", "bins")],
    )
    for epoch in range(EPOCHS):
        members = _evolve_islands(members, epoch, capacity)
    members = store(members)
    best = members.groupBy("share").agg(F.min_by("island", F.struct("bins", "island")).alias("island"))
    return members.join(best, ["share", "island"], "left_semi").select("id", "length", "share", "bin", "fill")


def pack(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every row of ``docs`` as pieces placed in sequences of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``
    per piece. ``vocabulary`` is the path of the tokenizer file (default: the
    word-based one in ``$TOKENIZER_DIR``). Only documents longer than
    ``capacity`` are cut. A null or empty text is one piece that holds the end
    mark alone. Repeated rows, and rows with a null ``doc_id``, are packed each.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = store(tokenize_pieces(docs, path, capacity).withColumn("id", F.monotonically_increasing_id()))
    whole = pieces.where(F.col("length") == capacity).select("id", (F.col("id") * 4).alias("sequence_id"))
    first = store(_pack_shares(pieces.where(F.col("length") < capacity), capacity))
    number = F.col("share") * (4 * SHARE * capacity) + F.col("bin") * 4
    full = F.col("fill") >= FULL * capacity
    rest = _pack_shares(first.where(~full), capacity)
    placed = whole.union(first.where(full).select("id", (number + 1).alias("sequence_id"))).union(
        rest.select("id", (number + 2).alias("sequence_id"))
    )
    # A sequence has at most one piece per token.
    before = Window.partitionBy("sequence_id").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        pieces.join(placed, "id")
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    )
