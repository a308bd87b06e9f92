"""URL filtering by listed rules and by rules mined from the URLs they judge.

The list decides wherever one of its rules fits. Those verdicts also label the
URLs for an FP-growth run over URL tokens; confident token combinations then
judge the URLs that no listed rule fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_SUPPORT = 0.005
LEAST_CONFIDENCE = 0.8


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed_rule(rules: list[UrlRule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``name`` and ``verdict``, else null."""
    host, path = F.col("host"), F.col("path")
    return F.coalesce(*[
        F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
               F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")))
        for rule in sorted(rules, key=lambda r: -len(r.name))])


def _tokens(rules: list[UrlRule]) -> Column:
    """Distinct tokens of a URL: labels of its host, parts of its path; numbers are alike.

    What the listed rules themselves test is left out: it goes with their
    verdicts by definition and says nothing about other URLs.
    """
    listed = {f"host:{x}" for rule in rules for x in rule.host.split(".")} \
        | {f"path:{x}" for rule in rules for x in rule.path.split("/")}
    parts = F.concat(F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x)),
                     F.transform(F.split("path", "/"), lambda x: F.concat(F.lit("path:"), x)))
    plain = F.transform(parts, lambda x: F.regexp_replace(x, "[0-9]+", "0"))
    return F.array_distinct(F.filter(plain, lambda x: ~x.endswith(":") & ~x.isin(*sorted(listed))))


def mined_rules(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """Token combinations that imply a verdict, from ``tokens`` and ``verdict``."""
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(minSupport=support, minConfidence=confidence).fit(baskets)
    return model.associationRules.filter(F.col("consequent")[0].startswith("verdict:")).select(
        F.sort_array("antecedent").alias("needed"), "confidence", "support",
        F.substring_index(F.col("consequent")[0], ":", -1).alias("mined"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow", support: float = LEAST_SUPPORT,
               confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` of every row.

    Without a listed rule the mined rule with the highest confidence decides,
    ties going to higher support, then to ``block``; without any, ``default``.
    A null URL or one without ``://`` has an empty host and path. Repeated rows
    are judged alike and other columns ignored.
    """
    url = F.col("url")
    parsed = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    judged = written(parsed.withColumn("listed", listed_rule(rules)).withColumn("tokens", _tokens(rules)), "url-rules")
    labelled = judged.filter("listed is not null").select("tokens", F.col("listed.verdict").alias("verdict"))
    mined = written(mined_rules(labelled, support, confidence), "url-rules") if not labelled.isEmpty() else None
    verdict = F.col("listed.verdict")
    if mined is not None:
        # Each rule is filed under one of its tokens; equal token sets are judged once.
        index = mined.withColumn("token", F.col("needed")[0])
        sets = judged.filter("listed is null").select("tokens").distinct()
        best = sets.withColumn("token", F.explode("tokens")).join(index, "token") \
            .filter(F.size(F.array_except("needed", "tokens")) == 0) \
            .groupBy("tokens").agg(F.max(F.struct("confidence", "support", "mined")).alias("best"))
        judged = judged.join(best, "tokens", "left")
        verdict = F.coalesce(verdict, F.col("best.mined"))
    return judged.select("page_id", "host", "path", F.col("listed.name").alias("rule"),
                         F.coalesce(verdict, F.lit(default)).alias("verdict"))
