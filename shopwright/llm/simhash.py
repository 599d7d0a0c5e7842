"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are searched with a hierarchical index in Gray order. Two
fingerprints that differ in at most ``d`` bits agree on one of ``d + 1`` blocks
of bits, so every fingerprint is filed under each block's pattern: these shared
patterns are the top nodes. A node with too many members is filed again under
blocks of its remaining bits, until it fits a task. Inside a node the members
are sorted by Gray rank, which puts similar fingerprints side by side; runs of
them form lower nodes that factor out the bits all members share. A search
walks down from the top and adds up the differing bits of each node's own
pattern; a group whose sum exceeds the limit is dropped as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.components import connected_components
from shopwright.llm.tables import add_columns, as_bytes, store

SEED = 42
BITS = 64
FANOUT = 8
# Members of a top node searched in one task. Bits run out before a node of 2**13 distinct members must be cut again.
NODE_LIMIT = 1 << 14
# Shingles whose bits are counted at once, and pairs of a search expanded at once.
SHINGLE_BLOCK = 1 << 16
PAIR_BLOCK = 1 << 19


def fingerprint(text: bytes | None, width: int) -> int:
    """Signed 64-bit SimHash of the ``width``-word shingles of ``text``, repeats included.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < width:
        shingles: Iterator = iter([words])
        n = 1
    else:
        shingles, n = zip(*[words[i:] for i in range(width)], strict=False), len(words) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), ">u8", n)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, SHINGLE_BLOCK):
        block = hashes[start : start + SHINGLE_BLOCK]
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]`` in ``labels``, where each position points to the least of its set."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels[:] = up


def link_members(x: np.ndarray, group: np.ndarray, distance: int) -> np.ndarray:
    """For members ``x`` (sorted by ``group``, then Gray rank), the first member each one is connected to.

    Members of one group within ``distance`` bits are linked.
    """
    n = len(x)
    # Levels from the members up: first child, number of children, shared bits and their pattern.
    levels = [(np.arange(n), np.ones(n, np.int64), np.full(n, ~np.uint64(0)), x)]
    every, some, owner = x, x, group
    while len(owner) > 1 and (owner[1:] == owner[:-1]).any():
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        place = np.arange(len(owner)) - np.repeat(first, np.diff(np.r_[first, len(owner)]))
        start = np.flatnonzero(place % FANOUT == 0)
        every, some, owner = np.bitwise_and.reduceat(every, start), np.bitwise_or.reduceat(some, start), owner[start]
        levels.append((start, np.diff(np.r_[start, len(place)]), ~(every ^ some), every))
    labels = np.arange(n)
    root = np.searchsorted(owner, group)
    size = np.bincount(root, minlength=len(owner))[root]
    cuts = np.searchsorted(np.cumsum(size), np.arange(0, size.sum() + PAIR_BLOCK, PAIR_BLOCK)[1:])
    for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, n], strict=True):
        query = np.arange(lo, hi)
        node, spent, seen = root[lo:hi], np.zeros(hi - lo, np.int64), np.zeros(hi - lo, np.uint64)
        for depth in range(len(levels) - 1, -1, -1):
            start, count, shared, pattern = levels[depth]
            own = shared[node] & ~seen
            spent = spent + np.bitwise_count((x[query] ^ pattern[node]) & own)
            near = spent <= distance
            query, node, spent = query[near], node[near], spent[near]
            seen = shared[node]
            if depth:
                many = count[node]
                offset = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                query, spent, seen = np.repeat(query, many), np.repeat(spent, many), np.repeat(seen, many)
                node = np.repeat(start[node], many) + offset
        later = node > query
        merge_labels(labels, query[later], node[later])
    return labels


def _blocks(mask: int, parts: int) -> list[int]:
    """``mask`` extended by each of ``parts`` blocks of the bits it leaves free."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    return [mask | sum(1 << i for i in free[k::parts]) for k in range(parts)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _file(members: DataFrame, masks: list[int], parts: int) -> tuple[DataFrame, list[int]]:
    """File each row (``fp``, ``mask``) under the longer masks that follow its ``mask``."""
    longer = {m: _blocks(m, parts) for m in masks}
    choices = F.create_map(
        *[x for m, ms in longer.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(k)) for k in ms]))]
    )
    out = members.select("fp", F.explode(choices[F.col("mask")]).alias("mask"))
    return out.withColumn("pattern", F.col("fp").bitwiseAND(F.col("mask"))), sorted({k for ms in longer.values() for k in ms})


def near_links(prints: DataFrame, distance: int, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Edges ``a, b`` that connect the distinct fingerprints (column ``fp``) within ``distance`` bits.

    Not every close pair is listed, but two fingerprints are connected by the
    edges exactly if a chain of close pairs connects them.
    """
    parts = distance + 1
    filed, masks = _file(prints.select("fp", F.lit(0).cast("long").alias("mask")), [0], parts)
    ready = []
    while True:
        sizes = filed.groupBy("mask", "pattern").agg(F.count(F.lit(1)).alias("n"))
        large = store(sizes.where(F.col("n") > node_limit))
        if large.isEmpty():
            ready.append(filed)
            break
        ready.append(filed.join(large, ["mask", "pattern"], "left_anti").select("fp", "mask", "pattern"))
        filed, masks = _file(filed.join(large, ["mask", "pattern"], "left_semi"), masks, parts)
    nodes = ready[0]
    for more in ready[1:]:
        nodes = nodes.unionByName(more)
    return _search(nodes, distance)


def _search(nodes: DataFrame, distance: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)  # the last node of a batch may go on in the next one
        for batch in batches:
            rows = np.hstack([rest, np.stack([batch.column(i).to_numpy() for i in range(3)])])
            new = np.flatnonzero((np.diff(rows[1]) != 0) | (np.diff(rows[2]) != 0))
            cut = new[-1] + 1 if len(new) else 0
            rest = rows[:, cut:]
            yield from edges(rows[:, :cut])
        yield from edges(rest)

    def edges(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if rows.shape[1] < 2:
            return
        group = np.cumsum(np.r_[0, (np.diff(rows[1]) != 0) | (np.diff(rows[2]) != 0)])
        x = rows[0].view(np.uint64)
        several = np.bincount(group)[group] > 1
        x, group = x[several], group[several]
        order = np.lexsort((gray_rank(x), group))
        x, group = x[order], np.unique(group[order], return_inverse=True)[1]
        first = link_members(x, group, distance)
        linked = np.flatnonzero(first != np.arange(len(x)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[linked].view(np.int64)), pa.array(x[first[linked]].view(np.int64))], names=["a", "b"]
        )

    dealt = nodes.select("fp", "mask", "pattern").repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits. Documents whose
    fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable by links, itself
    included. A null text counts as empty: its fingerprint is zero and links
    like any other. Rows with a null ``doc_id`` take part but never name a
    component unless it has no other row (then it is null). Repeated rows each
    get their row.
    """
    printed = _print(docs, ["doc_id"], width)
    prints = store(printed.groupBy("fp").agg(F.min("doc_id").alias("first_doc")))
    member = _components(prints, distance)
    named = member.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    by_print = member.join(named, "component").select("fp", "component_id")
    return printed.join(by_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _print(docs: DataFrame, keep: list[str], width: int) -> DataFrame:
    """Columns ``keep`` of ``docs`` and the fingerprint ``fp`` of every text, stored."""
    return store(
        add_columns(docs, keep, ["text"], "fp long", lambda texts: [[fingerprint(t, width) for t in as_bytes(texts)]])
    )


def _components(prints: DataFrame, distance: int) -> DataFrame:
    """Add the ``component`` of every distinct fingerprint."""
    found = connected_components(near_links(prints, distance)).withColumnRenamed("node", "fp")
    return store(prints.join(found, "fp", "left").withColumn("component", F.coalesce("component", "fp")))


def keep_one(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """One row of ``docs``, unchanged, for each group that :func:`near_duplicates` finds.

    That is the row with the smallest ``doc_id``; null ids come last, and texts
    that share an id are told apart by their hashes.
    """
    content = F.xxhash64("text")
    printed = _print(docs.select("doc_id", "text", content.alias("content")), ["doc_id", "content"], width)
    member = _components(printed.select("fp").distinct(), distance)
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("content")).alias("first")
    kept = printed.join(member, "fp").groupBy("component").agg(F.min(order).alias("first")).select("first.doc_id", "first.content")
    # The columns travel in one struct, so their names cannot clash with those above.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), content.alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("content"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")
