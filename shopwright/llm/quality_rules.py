"""Quality rules: which documents hold enough content to keep.

Fixed rules reject texts with few words and texts that repeat themselves. For
the others, Viterbi decoding of a linear-chain conditional random field marks
every line as content or boilerplate, and the share of content decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopwright.llm import line_crf
from shopwright.llm.tables import add_columns, as_bytes, keep_rows

LEAST_WORDS = 50
MOST_REPEATED = 0.5
LEAST_CONTENT = 0.5
WINDOW = 3
CHARACTER_STARTS = bytes(range(128, 192))  # left out when characters are counted


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    once, again = set(), set()
    if len(set(windows)) == len(windows):
        return 0
    for window in windows:
        (again if window in once else once).add(window)
    total = covered = 0
    for i, window in enumerate(windows):
        if window in again:
            total += i + WINDOW - max(i, covered)
            covered = i + WINDOW
    return total


def measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, signs, lines equal to an earlier one, and repeated words of a text."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    chars = len(b"".join(words).translate(None, CHARACTER_STARTS))
    signs = len(text) - len(text.translate(None, line_crf.SIGNS))
    return len(words), chars, signs, len(lines) - len(set(lines)), repeated_words(words)


def judge(model: line_crf.Model, texts: list[bytes], least_content: float) -> list:
    """Measures of each text, whether the fixed rules reject it, whether it is kept, and its share of content."""
    lines = line_crf.read_lines(texts)
    share = line_crf.weighted_share(line_crf.best_labels(model, lines), lines)
    measures = [measure(t) for t in texts]
    failed = [words < LEAST_WORDS or repeated > MOST_REPEATED * words for words, *_, repeated in measures]
    kept = [not f and s >= least_content for f, s in zip(failed, share.tolist(), strict=True)]
    return [*zip(*measures, strict=True), failed, kept, share]


def judge_documents(docs: DataFrame, labels: DataFrame, least_content: float = LEAST_CONTENT) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, content_share``. Words are runs of
    anything but ASCII white space. The line model learns from ``labels``
    (``doc_id``, ``quality``); without any, all lines count as content. A null
    text counts as empty and fails. Repeated rows each get their row.
    """
    model = line_crf.fit_on_documents(docs, labels)
    return add_columns(
        docs,
        ["doc_id"],
        ["text"],
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, content_share double",
        lambda texts: judge(model, [t or b"" for t in as_bytes(texts)], least_content),
    )


def keep_content(docs: DataFrame, labels: DataFrame, least_content: float = LEAST_CONTENT) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, unchanged."""
    model = line_crf.fit_on_documents(docs, labels)
    return keep_rows(docs, "text", lambda texts: judge(model, [t or b"" for t in as_bytes(texts)], least_content)[-2])
