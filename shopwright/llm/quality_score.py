"""Document quality from the chance that each line is good.

A linear-chain conditional random field labels the lines; forward-backward
gives every line's chance of being good in view of its neighbours, and the
mean over the lines, weighted by length, is the document's score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm import line_crf
from shopwright.llm.tables import add_columns, as_bytes

FOLDS = 5
LIMIT = 0.3


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is in the fold that is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0


def score_documents(docs: DataFrame, labels: DataFrame, limit: float = LIMIT) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Learns from ``labels`` of documents outside the held-out fold. ``score``
    (0 to 1) is higher for better texts; ``predicted`` is 1 from ``limit`` up.
    A null text counts as empty. A null ``doc_id`` is not held out, as it has
    no labels. Repeated rows each get their row.
    """
    model = line_crf.fit_on_documents(docs, labels.where(~held_out()))

    def compute(texts) -> list[np.ndarray]:
        lines = line_crf.read_lines([t or b"" for t in as_bytes(texts)])
        return [np.clip(line_crf.weighted_share(line_crf.marginals(model, lines)[0][:, 1], lines), 0, 1)]

    scored = add_columns(docs, ["doc_id"], ["text"], "score double", compute)
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= limit).cast("int").alias("predicted"),
    )
