import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from shopwright.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None,
    "",
    " \n ",
    "The the, THE. don't we'll it's",
    "É é é Straße ÇA İstanbul ΣΑΣ ﬁn",
    "a b\x1cc　d 12 345½ 😀!? <|endoftext|>",
    "word " * 5000,
    "x" * 3000,
    "ñandú.,; ß, ÿ. Œuvre÷",
]


def test_ids_match_the_tokenizer():
    plain = Tokenizer.from_file(PATH)
    plain.encode_special_tokens = True
    ours = packing.WordTokenizer(PATH)
    rng = random.Random(2)
    letters = "abcdeÀéßñÿÆ .,'\n\t-1²Ωи日́ "
    texts = [t or "" for t in ODD] + ["".join(rng.choices(letters, k=40)) for _ in range(3000)]
    for text in texts:
        ids = np.frombuffer(ours.encode(text.encode()), np.uint32).tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_is_whole_and_tight(spark):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices(["the", "and", "of", "tion"], k=rng.choice([5, 60, 300, 900, 4500]))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack(docs, PATH).collect()
    plain = Tokenizer.from_file(PATH)
    plain.encode_special_tokens = True
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    total = 0
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        total += len(ids)
        cuts = [ids[k : k + 4096] for k in range(0, len(ids), 4096)]
        got = sorted(pieces[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in got] == [(k, 4096 * k, len(c)) for k, c in enumerate(cuts)]
        assert [r.ids_crc32 for r in got] == [zlib.crc32(np.array(c, "<u4").tobytes()) for c in cuts]
    for members in sequences.values():
        end = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 4096
    assert len(sequences) <= -(-total // 4096) * 1.02 + 1
    assert packing.pack(docs.limit(0), PATH).count() == 0


def test_operators_keep_groupings_valid():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 100, 500)
    mother = packing._regroup(lengths, np.zeros(500, np.int64), np.ones(500, bool), 100)
    father = packing.mutate(lengths, mother, rng, 100)
    child = packing.crossover(lengths, mother, father, rng, 100)
    for bins in (mother, father, child, packing.evolve(lengths, [mother, father], 1, 100)):
        fill = np.bincount(bins, weights=lengths)
        assert fill.max() <= 100 and fill.min() > 0 and fill.sum() == lengths.sum()


def test_best_fit_takes_the_fullest_bin():
    lengths = np.array([70, 50, 30])
    bins = packing._regroup(lengths, np.zeros(3, np.int64), np.ones(3, bool), 100)
    assert bins[2] == bins[0] != bins[1]


def fewest_bins(lengths, capacity):
    """The smallest number of bins, by trying every bin for every piece."""
    best = len(lengths)

    def place(i, fill):
        nonlocal best
        if len(fill) >= best:
            return
        if i == len(lengths):
            best = len(fill)
            return
        for b in range(len(fill)):
            if fill[b] + lengths[i] <= capacity:
                place(i + 1, [f + lengths[i] * (k == b) for k, f in enumerate(fill)])
        place(i + 1, [*fill, lengths[i]])

    place(0, [])
    return best


def test_small_packings_are_nearly_always_best():
    rng = np.random.default_rng(4)
    extra = 0
    for seed in range(150):
        lengths = rng.integers(5, 60, rng.integers(1, 10))
        bins = packing.evolve(lengths, [], seed, 100)
        assert np.bincount(bins, weights=lengths).max() <= 100
        extra += bins.max() + 1 - fewest_bins(lengths.tolist(), 100)
    assert extra <= 3


def test_search_finds_what_best_fit_misses():
    rng = np.random.default_rng(0)
    first, second = rng.integers(900, 1_700, (2, 1_300))
    lengths = rng.permutation(np.concatenate([first, second, 4_096 - first - second]))  # three fill a sequence exactly
    start = packing._regroup(lengths, np.zeros(len(lengths), int), np.ones(len(lengths), bool), 4_096)
    assert start.max() + 1 > 1.05 * 1_300
    assert packing.evolve(lengths, [], 1).max() + 1 <= 1.03 * 1_300
