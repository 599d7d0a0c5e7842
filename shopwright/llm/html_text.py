"""Main text of web pages by a graphical model over the page's element tree.

Every block element and every run of text is a node that is content or not.
A node's own evidence (tag, names, length, share of links) and potentials
between parents and children are learned from pages whose boilerplate is
marked. Messages passed from the leaves up and from the root down give each
node's chance of being content in view of the whole page; text that is more
likely content than not is kept, in page order.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from shopwright.llm.page_layouts import MARK, marked_pages
from shopwright.llm.tables import add_columns

# Elements by kind; each kind is a feature. Elements not listed here are inline and belong to the text around them.
KINDS = (
    ("nav", "menu"),
    ("header", "hgroup"),
    ("footer", "address"),
    ("aside", "dialog"),
    ("form", "button", "select", "option", "textarea", "fieldset", "label", "datalist"),
    ("article", "main"),
    ("p",),
    ("h1", "h2", "h3", "h4", "h5", "h6"),
    ("ul", "ol", "li", "dl", "dt", "dd"),
    ("table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"),
    ("blockquote", "pre", "figure", "figcaption", "details", "summary"),
    ("div", "section", "center", "body", "html"),
)
KIND = {tag: i for i, tags in enumerate(KINDS) for tag in tags}
SKIPPED = {"script", "style", "template", "noscript", "title", "iframe", "svg", "object", "canvas", "audio", "video"}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Inline elements that, like all in KINDS, end an open svg, and the parts of an svg that may hold them.
NOT_IN_SVG = {"b", "big", "br", "code", "em", "embed", "hr", "i", "img", "s", "small", "span", "strong", "sub", "sup", "tt", "u", "var"}
HOLD_HTML = {"foreignobject", "desc", "title"}
# A new element of these ends an open one of the same group, up to the nearest element that may hold another.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
HOLDERS = {"ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "select", "datalist", "body", "article", "div", "section"}
# Words in class names, ids and roles.
FURNITURE_NAMES = frozenset(
    """ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs captcha comment comments complementary
    consent contact contentinfo cookie cookies copyright dialog discussion disqus feedback foot footer form gdpr head
    header legal links login masthead menu modal nav navbar navigation newsletter notice notification overlay pager
    pagination popup privacy promo promotion recommended related replies reply respond search share sharing sidebar
    signup skip social sponsor sponsored subscribe tags teaser toolbar topbar tracking widget""".split()
)
CONTENT_NAMES = frozenset("article articlebody body content entry main page post prose story text".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
FEATURES = 1 + len(KINDS) + 2 + 6
STEPS = 300
PENALTY = 1e-4


class _Reader(HTMLParser):
    """Collects the nodes of one page: parent, depth, features, text and whether it is marked as boilerplate."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.depths, self.features = [-1], [0], [_element("html", [])]
        self.texts: list[str | None] = [None]
        self.marked = [False]
        self.open = [("html", 0)]
        self.run: list[str] = []
        self.linked = 0
        self.in_link = False
        self.inline: Counter[str] = Counter()  # open elements that are no nodes
        self.skipped: list[str] = []  # the skipped element that is open, and the open ones inside it

    def add(self, features: list[float], text: str | None, marked: bool) -> int:
        parent = self.open[-1][1]
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.features.append(features)
        self.texts.append(text)
        self.marked.append(marked or self.marked[parent])
        return len(self.parents) - 1

    def end_run(self) -> None:
        if self.run:
            text = " ".join("".join(self.run).split())
            if text:
                self.add(_run(text, self.linked), text, False)
            self.run, self.linked = [], 0

    def close_to(self, place: int) -> None:
        self.end_run()
        del self.open[max(place, 1) :]
        self.in_link = False

    def end_skipped(self, tag: str) -> None:
        """End the skipped elements that cannot hold a new element ``tag``."""
        if tag == "body" and self.inline["head"]:
            self.handle_endtag("head")
        if tag in KIND or tag in NOT_IN_SVG:
            for place in range(len(self.skipped) - 1, -1, -1):
                name = self.skipped[place]
                if name == "svg":
                    del self.skipped[place:]
                if name in KIND or name in SKIPPED or name in HOLD_HTML:
                    break
        # A new item ends the item around it, and a new block the paragraph, and with them what was left open there.
        around = self.open[-1][0]
        if around in SIBLINGS.get(tag, ()) and not any(name in HOLDERS for name in self.skipped):
            self.skipped.clear()
        elif around == "p" and KIND.get(tag, KIND["form"]) != KIND["form"] and self.skipped in (["canvas"], ["audio"], ["video"]):
            self.skipped.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            if self.skipped[-1] in ("script", "style"):
                return
            self.end_skipped(tag)
        if self.skipped or tag in SKIPPED:
            if tag not in VOID:
                self.skipped.append(tag)
            return
        if tag not in KIND and tag not in VOID:
            self.inline[tag] += 1
        if tag in KIND:
            if tag in ("html", "body"):
                self.end_run()
                return
            for place in range(len(self.open) - 1, 0, -1):
                name = self.open[place][0]
                if name in SIBLINGS.get(tag, ()) or (name == "p" and tag not in ("button", "label")):
                    self.close_to(place)
                    if name == "p" or tag != "tr" or name == "tr":
                        break
                elif name in HOLDERS or name not in SIBLINGS and name != "p":
                    break
            self.end_run()
            self.open.append((tag, self.add(_element(tag, attrs), None, any(k == MARK for k, _ in attrs))))
        elif tag == "a":
            self.in_link = True
        elif tag in ("br", "wbr", "img", "input"):
            self.run.append(" " if tag != "wbr" else "")
        elif tag == "hr":
            self.end_run()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        drawn = "svg" in self.skipped and tag not in KIND and tag not in NOT_IN_SVG
        if not drawn and (tag not in SKIPPED or tag in ("script", "style")):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
                return
            around = self.inline[tag] > 0 or any(name == tag for name, _ in self.open[1:])
            if self.skipped[-1] in ("script", "style") or not around:
                return
            self.skipped.clear()  # the element around the skipped one ends
        if self.inline[tag]:
            self.inline[tag] -= 1
        if tag == "a":
            self.in_link = False
        elif tag in KIND:
            self.end_run()
            for place in range(len(self.open) - 1, 0, -1):
                if self.open[place][0] == tag:
                    self.close_to(place)
                    break

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.run.append(data)
            if self.in_link:
                self.linked += len(data)


@lru_cache(maxsize=4096)
def _names(value: str) -> tuple[int, int]:
    parts = {p.lower() for p in NAME_PART.findall(value)}
    return len(parts & FURNITURE_NAMES), len(parts & CONTENT_NAMES)


def _element(tag: str, attrs: list[tuple[str, str | None]]) -> list[float]:
    features = [0.0] * FEATURES
    features[0] = features[1 + KIND[tag]] = 1.0
    named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
    if named:
        furniture, content = _names(named)
        features[1 + len(KINDS)], features[2 + len(KINDS)] = float(furniture > 0), float(content > 0)
    return features


def _run(text: str, linked: int) -> list[float]:
    words = text.count(" ") + 1
    rest = [1.0, min(words, 100) / 20, float(words < 4), min(1.0, linked / len(text)), float(text[-1] in ".!?…:\"”"), float("©" in text)]
    return [0.0] * (FEATURES - 6) + rest


@dataclass(frozen=True)
class Forest:
    """The nodes of several pages; parents come before their children."""

    parents: np.ndarray
    levels: list[np.ndarray]  # nodes by depth
    features: np.ndarray
    texts: list[str | None]
    marked: np.ndarray
    pages: np.ndarray


def read_pages(pages: list[str | None]) -> Forest:
    """Element trees of ``pages``."""
    parents, depths, features, texts, marked, owner = [], [], [], [], [], []
    for i, page in enumerate(pages):
        reader = _Reader()
        reader.feed(page or "")
        reader.close()
        reader.end_run()
        at = len(texts)
        parents += [p + at if p >= 0 else -1 for p in reader.parents]
        depths += reader.depths
        features += reader.features
        texts += reader.texts
        marked += reader.marked
        owner += [i] * len(reader.texts)
    order = np.argsort(depths, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(depths))[:-1]) if texts else []
    table = np.array(features).reshape(-1, FEATURES)
    return Forest(np.array(parents, int), levels, table, texts, np.array(marked, bool), np.array(owner, int))


@dataclass(frozen=True)
class Model:
    """Weight of each feature for content, and the potentials between parent and child: elements, and runs of text."""

    weights: np.ndarray
    ties: np.ndarray  # kind of child, label of the parent, label of the child


def tie_kinds(features: np.ndarray) -> np.ndarray:
    """1 for runs of text, 2 for paragraphs and headings without a telling name, 0 for other elements.

    Boilerplate seldom begins at the first two kinds, so they follow their parents more closely.
    """
    text, named = features[:, FEATURES - 6] > 0, features[:, 1 + len(KINDS)] > 0
    flowing = (features[:, 1 + KIND["p"]] + features[:, 1 + KIND["h1"]] > 0) & ~named
    return np.where(text, 1, np.where(flowing, 2, 0))


def marginals(model: Model, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Sum-product: each node's chance of being content, and the expected parent and child labels by kind of child."""
    good = forest.features @ model.weights
    inward = np.stack([np.zeros_like(good), good], axis=1)
    kind = tie_kinds(forest.features)
    ties, parents = model.ties[kind], forest.parents
    upward = np.zeros_like(inward)
    for level in forest.levels[:0:-1]:
        upward[level] = np.logaddexp.reduce(ties[level] + inward[level][:, None, :], axis=2)
        np.add.at(inward, parents[level], upward[level])
    joint = inward.copy()
    pairs = np.zeros_like(model.ties)
    for level in forest.levels[1:]:
        above = joint[parents[level]] - upward[level]
        both = above[:, :, None] + ties[level] + inward[level][:, None, :]
        joint[level] = np.logaddexp.reduce(both, axis=1)
        total = np.logaddexp.reduce(joint[level], axis=1)
        np.add.at(pairs, kind[level], np.exp(both - total[:, None, None]))
    return np.exp(joint[:, 1] - np.logaddexp.reduce(joint, axis=1)), pairs


def fit(pages: list[str]) -> Model:
    """Learn from pages whose boilerplate elements carry the attribute ``data-boilerplate``."""
    forest = read_pages(pages)
    good = (~forest.marked).astype(float)
    below = np.flatnonzero(forest.parents >= 0)
    seen = np.zeros((3, 2, 2))
    kind = tie_kinds(forest.features[below])
    np.add.at(seen, (kind, good[forest.parents[below]].astype(int), good[below].astype(int)), 1)
    x = np.zeros(FEATURES + 12)
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, STEPS + 1):
        chance, pairs = marginals(Model(x[:FEATURES], x[FEATURES:].reshape(3, 2, 2)), forest)
        slope = np.append(forest.features.T @ (good - chance), seen - pairs) / len(good) - PENALTY * x
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(x[:FEATURES], x[FEATURES:].reshape(3, 2, 2))


def main_texts(model: Model, pages: list[str | None]) -> list[str]:
    """Content blocks of each page, one per line."""
    forest = read_pages(pages)
    blocks: list[list[str]] = [[] for _ in pages]
    if len(forest.texts):
        chance = marginals(model, forest)[0]
        for i in np.flatnonzero(chance >= 0.5).tolist():
            if forest.texts[i] is not None:
                blocks[forest.pages[i]].append(forest.texts[i])
    return ["\n".join(b) for b in blocks]


def extract_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    ``labelled`` are the pages to learn from (default: generated layouts).
    White space inside a block becomes one space; blocks are joined by line
    breaks. A null or empty ``html`` gives an empty text. Repeated rows each
    get their row.
    """
    model = fit(labelled or marked_pages())

    def compute(html) -> list[list]:
        texts = main_texts(model, html.to_pylist())
        return [texts, [len(t) for t in texts]]

    return add_columns(pages, ["page_id", "url"], ["html"], "text string, n_chars long", compute)
