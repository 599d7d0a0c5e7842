import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = "the harbour was quiet when morning came and boats with grey sails left for open water under slow clouds".split()


def test_whole_pipeline(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    rows = pieces.collect()
    kept = {r.doc_id for r in rows}
    assert 0 < len(kept) < docs.count()
    fill = {}
    for r in rows:
        fill[r.sequence_id] = fill.get(r.sequence_id, 0) + r.length
    assert max(fill.values()) <= 4096


LABELS = "doc_id long, quality int"


@pytest.fixture
def label_folder(spark, tmp_path):
    """A folder with labels for the first stage."""
    spark.createDataFrame([(1, 1), (3, 0)], LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_stages_keep_all_columns_as_they_are(spark, label_folder):
    lines = [" ".join(random.Random(i).choices(WORDS, k=12)).capitalize() + "." for i in range(12)]
    text = "\n".join(lines)
    secret = "\n".join([*reversed(lines), "token=abcdefgh12"])  # made up for the test
    rows = [(1, text, "en", "a", 5), (2, text, "en", "a", 5), (3, None, None, None, None), (4, secret, "en", "b", 1), (None, secret[::-1], None, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # Names that the stages might use themselves.
    names = ["kept", "_kept", "_rejected", "blob_id", "last", "gaps", "row", "id", "hash", "fp", "component", "content", "rank", "good"]
    docs = docs.select("*", *[F.concat_ws("-", F.lit(n), "doc_id").alias(n) for n in names])
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, label_folder)
        assert docs.columns == columns
    found = docs.collect()
    assert {r.doc_id for r in found} >= {1, 4} and 2 not in {r.doc_id for r in found}
    assert all(r[n] == "-".join([n, *[str(r.doc_id)] * (r.doc_id is not None)]) for r in found for n in names)
    assert not any("abcdefgh12" in r.text for r in found)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, label_folder)
    assert packed.select("doc_id").distinct().count() == len(found)


def test_no_documents(spark, label_folder):
    docs = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], docs).write.parquet(f"{label_folder}/documents.parquet")
    assert corpus_pipeline.run(spark, label_folder).count() == 0
