"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and decides on all of
them; the result is written as Parquet to the cluster's shared folder and read
again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.llm import language, packing, quality_rules, secrets, simhash
from shopwright.llm.tables import read_table
from shopwright.session import scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    return quality_rules.keep_content(docs, read_table(spark, folder, "labels"))


def check_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs, width=3, distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.redact(docs, scratch_path(spark, "secret-ledger"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut and pack the documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("language ID", check_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    root = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
