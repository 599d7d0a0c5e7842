import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from shopwright.llm import simhash
from shopwright.llm.components import connected_components


def plain_fingerprint(text, width=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(nodes, linked):
    """Smallest node reachable from each node, by repeated passes over all pairs."""
    best = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if best[b] < best[a] and linked(a, b):
                    best[a] = best[b]
                    changed = True
    return best


def test_matches_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(120):
        if i % 3 and i > 3:
            base = texts[rng.randrange(i)]
            cut = (base or "").split(" ")
            cut[rng.randrange(len(cut))] = rng.choice(words)
            texts[i] = " ".join(cut)
        else:
            texts[i] = " ".join(rng.choices(words, k=rng.choice([1, 2, 5, 80, 300])))
    texts |= {200: None, 201: "", 202: " \n\t", 203: "ÀB c  Ab", 204: "ÀB c ab", 205: texts[0], 206: "x " * 30000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("fp", F.lit("clash"))
    rows = simhash.near_duplicates(docs).collect()
    expected = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{f:016x}" for i, f in expected.items()}
    reach = least_reachable(list(texts), lambda a, b: (expected[a] ^ expected[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in rows} == reach
    kept = simhash.keep_one(docs)
    assert {r.doc_id for r in kept.collect()} == set(reach.values())
    assert kept.columns == docs.columns


def test_crowded_nodes_are_filed_again(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(40)} | set(centres)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    full = (1 << 64) - 1
    reach = least_reachable(signed, lambda a, b: ((a ^ b) & full).bit_count() <= 2)
    for limit in (8, 1 << 14):
        found = connected_components(simhash.near_links(frame, 2, node_limit=limit)).collect()
        assert {r.node: r.component for r in found} == {n: c for n, c in reach.items() if list(reach.values()).count(c) > 1}


def test_empty_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).collect() == []
    twice = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (9, None)], "doc_id long, text string")
    found = simhash.near_duplicates(twice)
    assert sorted((r.doc_id or 0, r.component_id) for r in found.collect()) == [(0, 7), (7, 7), (7, 7), (9, 9)]
    assert sorted(r.doc_id for r in simhash.keep_one(twice).collect()) == [7, 9]


def test_one_row_of_each_group_stays_with_shared_or_null_ids(spark):
    # Made-up ids: several texts share one or have none.
    rows = [(None, "a b c d"), (None, "e f g h"), (None, "e f g h"), (5, "i j k l"), (5, "m n o p"), (5, "m n o p"), (6, "e f g h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "a b c d"), (5, "i j k l"), (5, "m n o p"), (6, "e f g h")]


def test_gray_rank_is_the_position_in_the_gray_sequence():
    n = np.arange(1000, dtype=np.uint64)
    assert (simhash.gray_rank(n ^ (n >> np.uint64(1))) == n).all()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (100, 101)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert len(found) == 101
