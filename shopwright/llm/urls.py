"""URL filtering by explicit rules and, where none fits, by the reputation of the host.

Pages that a rule allows or blocks are labelled outcomes. A host's share of
blocked pages is estimated with beta-binomial priors: the host is shrunk
towards its registered domain, the domain towards its suffix, the suffix
towards all pages. How strongly each level is shrunk follows from how much the
shares of its members differ. A page without a rule is blocked only if the
lower posterior bound of its host's share exceeds a limit. All steps are
DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """Applies to ``host``, its subdomains and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Public suffixes of two labels; any other suffix is the last label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.nz", "co.jp", "com.br", "co.in", "co.za")
LEVELS = ("suffix", "domain", "host")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of ``url``; both empty for a null or a text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER), F.regexp_extract(text, parts, 2)


def fitting_rule(rules: tuple[UrlRule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of its name and verdict; null if none does."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.name))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<name string, verdict string>")


def _domains(host: Column, long_suffixes: tuple[str, ...]) -> tuple[Column, Column]:
    """Suffix and registered domain of a host; a port or user name is left out."""
    name = F.regexp_replace(host, r"^.*@|:[0-9]*$", "")
    labels = F.when(F.substring_index(name, ".", -2).isin(*long_suffixes), 2).otherwise(1)
    suffix = F.when(labels == 2, F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -1))
    domain = F.when(labels == 2, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))
    return suffix, domain


def _prior_strength(groups: DataFrame) -> DataFrame:
    """One row ``weight``: by moments, how many pages the prior of a member of ``groups`` (``n``, ``bad``) is worth."""
    rate = F.sum("bad") / F.sum("n")
    sums = groups.where("n > 0").agg(
        rate.alias("p"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares"),
        F.sum("n").cast("double").alias("total"),
        (F.sum(F.col("n") * F.col("n").cast("double")) / F.sum("n")).alias("own"),
        F.count(F.lit(1)).alias("k"),
    )
    within = F.col("p") * (1 - F.col("p"))
    # Spread of the members' shares beyond what sampling their pages explains.
    spread = (F.col("squares") - F.col("total") * F.col("p") * F.col("p") - (F.col("k") - 1) * within) / F.greatest(
        F.col("total") - F.col("own"), F.lit(1.0)
    )
    weight = F.when(spread > 0, within / spread - 1)
    return sums.select(F.least(F.greatest(F.coalesce(weight, F.lit(100.0)), F.lit(1.0)), F.lit(100.0)).alias("weight"))


def host_reputation(outcomes: DataFrame, long_suffixes: tuple[str, ...] = LONG_SUFFIXES, z: float = 1.64) -> DataFrame:
    """``host, bad_share, bad_bound`` from pages' ``host`` and ``blocked`` (0 or 1, null where unknown).

    ``bad_bound`` is the lower bound of the posterior share, ``z`` standard
    deviations below its mean.
    """
    suffix, domain = _domains(F.col("host"), long_suffixes)
    hosts = (
        outcomes.groupBy("host")
        .agg(F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
        .withColumns({"suffix": suffix, "domain": domain})
    )
    # One row: the share over all pages starts the chain of priors.
    level = hosts.agg((F.coalesce(F.sum("bad"), F.lit(0)) + 1).alias("b"), (F.coalesce(F.sum("n"), F.lit(0)) + 2).alias("n"))
    prior = level.select((F.col("b") / F.col("n")).alias("prior"))
    keys: list[str] = []
    for name in LEVELS:
        keys = [name, *keys]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        weighed = groups.crossJoin(F.broadcast(_prior_strength(groups)))  # one row
        weighed = weighed.crossJoin(F.broadcast(prior)) if name == LEVELS[0] else weighed.join(prior, keys[1:])
        a = F.col("bad") + F.col("weight") * F.col("prior")
        b = F.col("n") - F.col("bad") + F.col("weight") * (1 - F.col("prior"))
        weighed = weighed.select(*keys, a.alias("a"), b.alias("b"))
        prior = weighed.select(*keys, (F.col("a") / (F.col("a") + F.col("b"))).alias("prior"))
    share = F.col("a") / (F.col("a") + F.col("b"))
    deviation = F.sqrt(share * (1 - share) / (F.col("a") + F.col("b") + 1))
    return weighed.select("host", share.alias("bad_share"), (share - z * deviation).alias("bad_bound"))


def judge_urls(
    pages: DataFrame,
    rules: tuple[UrlRule, ...] = RULES,
    limit: float = 0.5,
    long_suffixes: tuple[str, ...] = LONG_SUFFIXES,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_bound`` for every row of ``pages``.

    ``rule`` is null where none fits; the verdict is then ``block`` if the
    host's ``bad_bound`` exceeds ``limit``, else ``allow``. Null urls and urls
    without ``://`` have an empty host and path and share one reputation.
    Repeated rows each get their row.
    """
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("fit", fitting_rule(rules, F.col("host"), F.col("path")))
    outcomes = judged.select("host", (F.col("fit.verdict") == "block").cast("int").alias("blocked"))
    by_host = host_reputation(outcomes, long_suffixes)
    reputed = F.when(F.col("bad_bound") > limit, "block").otherwise("allow")
    return judged.join(by_host, "host", "left").select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"), F.coalesce("fit.verdict", reputed).alias("verdict"), "bad_bound"
    )
