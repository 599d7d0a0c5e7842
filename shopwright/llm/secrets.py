"""Secret scanning with an incremental ledger of scanned contents.

Every text version is addressed by its SHA-256. The ledger records which rule
versions have scanned which content and what they found, so a run scans only
contents and rule versions it has not seen together, each distinct content
once, and joins the findings back to every document that holds the content.
All steps are DataFrame functions.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwright.llm.tables import store

LEDGER_SCHEMA = "blob_id string, rules array<string>, findings array<struct<start long, end long, place int, kind string, rule string>>"
REDACTED = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A pattern; a match counts if its ``group`` has at least ``least`` characters. Raise ``version`` on any change."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# Passwords and keys given a value, cloud access keys, long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Private key blocks, source-hosting tokens and signed web tokens.
RULES = (
    *BASE_RULES,
    # Up to the end line, whatever stands between, unless another block begins first. Without an end line, all that
    # looks like headers and key; line breaks may be written as a backslash and a letter.
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?s:(?!-----BEGIN ).)*?-----END [A-Z ]*PRIVATE KEY-----"
        r"|(?:[\s\\rn]*(?:Proc-Type|DEK-Info):[^\n\\\"']*){0,2}[A-Za-z0-9+/=\s\\]*)",
        version=2,
    ),
    Rule("git_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def blob_id(text: Column) -> Column:
    """Content address of a text; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(rule: Rule, place: int) -> Column:
    """Lengths around each match of ``rule``: the text before it since the last match, the match, the tested group."""
    pattern = F.lit(rule.pattern)
    return F.struct(
        F.lit(place).alias("place"),
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.name).alias("rule"),
        F.lit(rule.least).alias("least"),
        F.arrays_zip(
            F.transform(F.regexp_extract_all("text", pattern, 0), F.length).alias("size"),
            F.transform(F.regexp_extract_all("text", pattern, rule.group), F.length).alias("tested"),
            F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
        ).alias("hits"),
    )


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All scans recorded under ``ledger``; empty if there are none yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(f"{ledger}/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_unseen(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the contents of ``docs`` with the rule versions the ledger lacks for them, and record it in the ledger."""
    known = read_ledger(docs.sparkSession, ledger).groupBy("blob_id").agg(F.flatten(F.collect_list("rules")).alias("seen"))
    blobs = (
        docs.select(blob_id(F.col("text")).alias("blob_id"), F.coalesce("text", F.lit("")).alias("text"))
        .groupBy("blob_id")
        .agg(F.first("text").alias("text"))
        .join(known, "blob_id", "left")
    )
    todo = F.array_except(F.array(*[F.lit(r.name) for r in rules]), F.coalesce("seen", F.array().cast("array<string>")))
    found = F.array_compact(
        F.array(
            *[
                F.when(F.array_contains("todo", r.name) & F.col("text").rlike(r.pattern), _matches(r, place))
                for place, r in enumerate(rules)
            ]
        )
    )
    scanned = store(blobs.withColumn("todo", todo).where(F.size("todo") > 0).select("blob_id", "todo", found.alias("found")))
    # Match positions are running sums of the lengths, taken over the rows of one text and rule.
    before = Window.partitionBy("blob_id", "place").orderBy("pos")
    findings = (
        scanned.select("blob_id", F.explode("found").alias("f"))
        .select("blob_id", "f.place", "f.kind", "f.rule", "f.least", F.posexplode("f.hits").alias("pos", "hit"))
        .withColumn("end", F.sum(F.col("hit.gap") + F.coalesce("hit.size", F.lit(0))).over(before))
        .where(F.col("hit.tested") >= F.col("least"))
        .withColumn("start", F.col("end") - F.col("hit.size"))
        .groupBy("blob_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "place", "kind", "rule"))).alias("findings"))
    )
    scanned.select("blob_id", F.col("todo").alias("rules")).join(findings, "blob_id", "left").write.parquet(
        f"{ledger}/scan-{uuid.uuid4().hex}"
    )


def findings_by_content(spark: SparkSession, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob_id, findings`` of the contents where current rule versions found something, by start and rule order."""
    current = [r.name for r in rules]
    place = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)])
    return (
        read_ledger(spark, ledger)
        .select("blob_id", F.explode("findings").alias("f"))
        .where(F.col("f.rule").isin(current))
        .select("blob_id", F.struct("f.start", place[F.col("f.rule")].alias("place"), "f.end", "f.kind").alias("f"))
        .groupBy("blob_id")
        .agg(F.sort_array(F.collect_set("f")).alias("findings"))
    )


def _of_kinds(*kinds: str) -> Column:
    return F.filter("findings", lambda f: f["kind"].isin(*kinds))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def scan_documents(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, findings per base kind, a digest of the base spans, and all ``spans``.

    Spans are ``kind:start:end`` in characters, end exclusive, ordered by start
    and then rule order. A null text counts as empty and has none. Repeated
    rows, and rows with a null ``doc_id``, each get their row.
    """
    scan_unseen(docs, ledger, rules)
    base = [r.kind for r in BASE_RULES]
    found = findings_by_content(docs.sparkSession, ledger, rules).select(
        "blob_id",
        *[F.size(_of_kinds(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(_listed(_of_kinds(*base)), 256).alias("base_sha256"),
        _listed(F.col("findings")).alias("spans"),
    )
    return (
        docs.select("doc_id", blob_id(F.col("text")).alias("blob_id"))
        .join(found, "blob_id", "left")
        .select(
            "doc_id",
            *[F.coalesce(f"n_{k}", F.lit(0).cast("long")).alias(f"n_{k}") for k in base],
            F.coalesce("base_sha256", F.sha2(F.lit(""), 256)).alias("base_sha256"),
            F.coalesce("spans", F.lit("")).alias("spans"),
        )
    )


def redact(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark, and ``n_chars``, if there, set to the new length.

    Rows without secrets, null texts included, stay as they are, and so do all other columns.
    """
    scan_unseen(docs, ledger, rules)
    upto = Window.partitionBy("blob_id").orderBy("f.start", "f.end").rowsBetween(Window.unboundedPreceding, -1)
    # The stretches of text between secrets; secrets that overlap or touch count as one.
    kept = (
        findings_by_content(docs.sparkSession, ledger, rules)
        .select("blob_id", F.explode("findings").alias("f"))
        .withColumn("from", F.max("f.end").over(upto))
        .groupBy("blob_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.when(
                        F.col("from").isNull() | (F.col("f.start") > F.col("from")),
                        F.struct(F.coalesce("from", F.lit(0)).alias("from"), F.col("f.start").alias("to")),
                    )
                )
            ).alias("gaps"),
            F.max("f.end").alias("last"),
        )
    )
    text = F.concat(
        F.array_join(
            F.transform(
                "gaps", lambda g: F.col("row.text").substr((g["from"] + 1).cast("int"), (g["to"] - g["from"]).cast("int"))
            ),
            REDACTED,
        ),
        F.lit(REDACTED),
        F.col("row.text").substr((F.col("last") + 1).cast("int"), F.length("row.text")),
    )
    # The columns travel in one struct, so their names cannot clash with those above.
    rows = docs.select(F.struct(*docs.columns).alias("row"), blob_id(F.col("text")).alias("blob_id")).join(kept, "blob_id", "left")
    clean = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        clean = clean.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return rows.select(F.when(F.col("last").isNull(), F.col("row")).otherwise(clean).alias("row")).select("row.*")
