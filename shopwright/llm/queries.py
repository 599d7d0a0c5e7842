"""The corpus operators applied to whole tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from pyspark.sql import functions as F

from shopwright.llm import (
    byte_bpe,
    embeddings,
    hard_negatives,
    html_text,
    language,
    packing,
    periodic,
    personal_data,
    quality_rules,
    quality_score,
    secrets,
    simhash,
    urls,
)
from shopwright.llm.tables import read_table
from shopwright.session import scratch_path


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), width=3, distance=2)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality_score.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger."""
    return secrets.scan_documents(read_table(spark, folder, "documents"), scratch_path(spark, "secret-ledger"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep."""
    return quality_rules.judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into training sequences."""
    return packing.pack(read_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.93."""
    return embeddings.near_duplicates(read_table(spark, folder, "embeddings"), cosine=0.93)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return language.identify(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages the URL rules and host reputations allow."""
    return urls.judge_urls(read_table(spark, folder, "pages"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, decoded again, as digests."""
    return byte_bpe.encode_documents(read_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what fixed patterns find, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])
    return found.select(
        "doc_id",
        *[personal_data.count_kind(k).alias(f"n_{k}") for k in personal_data.BASE_KINDS],
        F.sha2(_listed(plain), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def periodic_documents(docs: DataFrame) -> DataFrame:
    """Per document of ``docs``: number of periodic runs, the strongest one, and digests of all runs and of the collapsed text."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return periodic.detect_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def hard_negatives_of(vectors: DataFrame) -> DataFrame:
    """Three hard negatives for every anchor in ``vectors`` and each of its five positives."""
    return hard_negatives.mine(vectors)
