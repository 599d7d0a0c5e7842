"""Personal data in texts: plain patterns, and candidates judged by boosted trees.

Addresses and numbers of a fixed form are always found. Everything else comes
from generators that propose many spans, overlapping ones too: hidden e-mail
addresses, chains of digits and their parts, account numbers. Boosted trees
judge each proposal by its form and by the words around it. They are trained on
made-up sentences; on sentences held out from the training, every kind gets the
lowest limit at which nearly all proposals above it are right.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm import boosting
from shopwright.llm.personal_examples import FORMATS, passes_luhn, sentences
from shopwright.llm.tables import add_columns, replace_text

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = tuple(FORMATS)  # the base kinds come first
# Sentences to learn from and to set the limits on, and how many of the chosen proposals must be right.
LEARNED, CALIBRATED = 5_000, 5_000
PRECISION = 0.99
# No kind accepts proposals that are more likely wrong than right.
LEAST_CHANCE = 0.5

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number starts where no digit stands before it, so long runs of digits are read once.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

HIDDEN_AT = re.compile(r"\s?[(\[{]\s?at\s?[)\]}]\s?[A-Za-z0-9-]+(?:(?:\.|\s?[(\[{]\s?dot\s?[)\]}]\s?)[A-Za-z0-9-]+)+", re.IGNORECASE)
NAME_BEFORE = re.compile(r"[A-Za-z0-9._%+-]{1,64}$")
NUMBERS = re.compile(r"(?<![0-9A-Za-z])[(0-9](?:[\x20()./-]{0,2}[0-9]){6,24}(?:\x20?[A-Z])?(?![0-9A-Za-z])")
GROUPS = re.compile(r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){3,7}(?![0-9A-Za-z:])")
ACCOUNT = re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{2,4}){3,8}(?![0-9A-Za-z])")

# Words before a span that tell what it is; the last line tells of numbers that belong to nobody.
HINTS = tuple(
    re.compile(rf"(?:^|[^\w])(?:{words})\W", re.IGNORECASE)
    for words in (
        "mail|e-mail|write|contact|reach|courriel|correo",
        "ip|host|client|login",
        "card|visa|credit|carte|tarjeta|kreditkarte|mastercard|amex",
        "call|tel|phone|mobile|fax|t[ée]l[ée]phone|telefon|tel[ée]fono|handy|whatsapp|my number is",
        "iban|account|compte|konto|cuenta|transfer",
        "ssn|social|passport|dni|personalausweis|sociale|national id",
        "born|birth|dob|n[ée]e? le|geboren|nacid[oa]|birthday",
        "order|invoice|isbn|version|total|page|ref|ticket|tracking|serial|article|commande|rechnung|pedido|facture|part|model"
        "|build|score|population|since|price|sku",
    )
)
CONTEXT = 28


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of what the fixed patterns find, by kind and then start."""
    found, last = [], 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            found.append(("email", start, last))
    for match in IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = _digits(match[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= len(_digits(match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def propose(text: str) -> list[tuple[str, int, int]]:
    """Spans that may be personal data, once for every kind that each may be."""
    found = []
    for match in HIDDEN_AT.finditer(text):
        if name := NAME_BEFORE.search(text, max(0, match.start() - 64), match.start()):
            found.append(("email", name.start(), match.end()))
    for match in NUMBERS.finditer(text):
        start, end = match.span()
        pieces = {(start, end)}
        gaps = [start, *(m.end() for m in re.finditer(r"\x20", match[0])), end]
        if len(gaps) > 2:  # the chain may run on into a number that has nothing to do with it
            spaces = [start + g for g in gaps[1:-1]]
            pieces |= {(start, spaces[-1] - 1), (spaces[0], end)}
        for a, b in pieces:
            count = len(_digits(text[a:b]))
            if 13 <= count <= 19:
                found.append(("card", a, b))
            if 7 <= count <= 15:
                found += [("phone", a, b), ("identity", a, b)]
            if count == 8:
                found.append(("birth", a, b))
    found += [("ip", *match.span()) for match in GROUPS.finditer(text)]
    found += [("account", *match.span()) for match in ACCOUNT.finditer(text)]
    return found


def describe(text: str, kind: str, start: int, end: int) -> list[float]:
    """Features of a proposal: its form, and the words before it."""
    span = text[start:end]
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    digits = _digits(span)
    before = text[max(0, start - CONTEXT) : start]
    heard = [max((m.end() for m in hint.finditer(before)), default=-1) for hint in HINTS]
    return [
        *[kind == k for k in KINDS],
        len(digits),
        len(span) - len(digits),
        len(groups),
        groups[0],
        groups[-1],
        max(groups),
        min(groups),
        *[span.count(c) for c in " -./():"],
        span[:1] == "0",
        sum(c.isalpha() for c in span),
        bool(digits) and passes_luhn(digits),
        1 <= int(digits[:2] or 0) <= 31 and 1 <= int(digits[2:4] or 0) <= 12,
        int(digits[-4:] or 0) if len(digits) == 8 and groups[-1] == 4 else int(digits[:4] or 0) if len(digits) == 8 else 0,
        *[h >= 0 for h in heard],
        *[h == max(heard) >= 0 for h in heard],
    ]


@dataclass(frozen=True)
class Judge:
    """Boosted trees and the least chance that each kind must have."""

    forest: boosting.Forest
    limits: np.ndarray

    def choose(self, text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """The likeliest proposals for ``text`` above their limits that overlap neither each other nor ``taken``."""
        free = [p for p in propose(text) if all(p[2] <= a or b <= p[1] for _, a, b in taken)]
        if not free:
            return []
        chances = self.forest.chance(np.array([describe(text, *p) for p in free], float))
        chosen: list[tuple[str, int, int]] = []
        for i in np.argsort(-chances, kind="stable").tolist():
            kind, start, end = free[i]
            if chances[i] >= self.limits[KINDS.index(kind)] and all(end <= a or b <= start for _, a, b in chosen):
                chosen.append(free[i])
        return chosen


@cache
def learn() -> Judge:
    """Fit the trees and set the limits, once per process."""

    def examples(count: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        made = [(text, p, p == truth) for text, *truth in sentences(count, seed) for p in map(list, propose(text))]
        rows = np.array([describe(text, *p) for text, p, _ in made], float)
        return rows, np.array([right for *_, right in made], float), np.array([KINDS.index(p[0]) for _, p, _ in made])

    x, right, _ = examples(LEARNED, 1)
    forest = boosting.fit(x, right)
    x, right, kind = examples(CALIBRATED, 2)
    chances, limits = forest.chance(x), np.full(len(KINDS), np.inf)
    for k in range(len(KINDS)):
        own = np.flatnonzero(kind == k)
        own = own[np.argsort(-chances[own], kind="stable")]
        good = np.flatnonzero(np.cumsum(right[own]) >= PRECISION * np.arange(1, len(own) + 1))
        if len(good):
            limits[k] = max(LEAST_CHANCE, chances[own[good[-1]]])
    return Judge(forest, limits)


def personal_spans(judge: Judge, text: str | None) -> list[dict]:
    """All personal data of a text by kind, start and end; ``plain`` marks what the fixed patterns find."""
    text = text or ""
    plain = plain_spans(text)
    spans = [(KINDS.index(k), a, b, True) for k, a, b in plain]
    spans += [(KINDS.index(k), a, b, False) for k, a, b in judge.choose(text, plain)]
    return [{"kind": KINDS[k], "start": a, "end": b, "plain": p} for k, a, b, p in sorted(spans)]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``.

    ``spans`` lists ``kind, start, end, plain`` by kind (in the order of
    ``KINDS``), start and end; positions count characters, the end excluded. A
    null text counts as empty and has none. Repeated rows, and rows with a null
    ``doc_id``, each get their row.
    """
    judge = learn()
    return add_columns(
        docs,
        ["doc_id"],
        ["text"],
        "spans array<struct<kind: string, start: bigint, end: bigint, plain: boolean>>",
        lambda texts: [[personal_spans(judge, t) for t in texts.to_pylist()]],
    )


def count_kind(kind: str) -> F.Column:
    """How many spans of a kind the fixed patterns found."""
    return F.size(F.filter("spans", lambda s: s["plain"] & (s["kind"] == kind))).cast("long")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by the name of its kind in brackets; all else stays as it is."""
    judge = learn()

    def clean(text: str | None) -> str | None:
        at, parts = 0, []
        for start, end, kind in sorted((s["start"], -s["end"], s["kind"]) for s in personal_spans(judge, text)):
            if -end > at:
                parts += [text[at : max(at, start)], f"[{kind}]" if start >= at else ""]
                at = -end
        return "".join([*parts, text[at:]]) if parts else text

    return replace_text(docs, "text", clean)
