"""Personal data: fixed patterns compared with a plain reading of them, judged spans on held-out sentences.

All addresses and numbers in here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from shopwright.llm import boosting
from shopwright.llm import personal_data as pii
from shopwright.llm.personal_examples import passes_luhn, sentences

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_reading(text: str) -> list[tuple[str, int, int]]:
    """Every pattern searched as it is written; matches that fail their check are dropped."""
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": all(int(part) <= 255 for part in m[0].split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if fits:
                found.append((kind, *m.span()))
    return found


def test_patterns_read_as_written():
    rng = random.Random(2)
    parts = ["a", "b@c", "@", ".", "-", " ", "+", "(", ")", "é", "\n", "1", "22", "255", "256", "0", "4111111111111111", ".d", "1.2.3.4", "+12"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert pii.plain_spans(text) == plain_reading(text), text


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_judged_spans_on_held_out_sentences():
    judge, right, total, wrong = pii.learn(), Counter(), Counter(), 0
    for text, kind, start, end in sentences(2_000, seed=9):
        spans = pii.personal_spans(judge, text)
        if kind:
            total[kind] += 1
            right[kind] += any((s["kind"], s["start"], s["end"]) == (kind, start, end) for s in spans)
        else:
            wrong += any(not s["plain"] for s in spans)
    assert all(right[k] >= 0.9 * total[k] for k in pii.KINDS), right
    assert wrong <= 20


def test_long_texts_take_linear_time():
    judge = pii.learn()
    for piece in ("a", "1", "1.", "1 ", "+", "a@", "@a.", "(", "a:", "AB12"):
        pii.personal_spans(judge, piece * (200_000 // len(piece)))


def test_documents(spark):
    rows = [
        (1, "Write to jo@mail.example.com or call (555) 010-4477.", 5, "x"),
        (1, "Write to jo@mail.example.com or call (555) 010-4477.", 5, "x"),
        (2, None, None, None),
        (None, "Order 123456789 is ready.", 1, "y"),
        (3, "é +1 555 010 4477 +1 555 010 4477", 1, "y"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans long, kind string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert found == {
        1: [("email", 9, 28, True), ("phone", 37, 51, False)],
        2: [],
        None: [],
        3: [("phone", 2, 17, True), ("phone", 18, 33, True)],
    }
    clean = pii.redact(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == [
        "Order 123456789 is ready.",
        *["Write to [email] or call [phone]."] * 2,
        None,
        "é [phone] [phone]",
    ]
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_trees_learn_a_rule():
    x = np.random.default_rng(0).integers(10, size=(2_000, 5))
    rule = (x[:, 1] > 3) & ((x[:, 3] > 6) | (x[:, 0] < 2))
    forest = boosting.fit(x[:1_500], rule[:1_500].astype(float))
    assert ((forest.chance(x[1_500:]) > 0.5) == rule[1_500:]).mean() > 0.99
