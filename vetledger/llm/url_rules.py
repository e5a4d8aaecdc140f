"""Allow and block rules for URLs, looked up by their rarest token.

A rule is a regular expression over ``host/path`` with literal tokens that any
matching URL holds. Rules are indexed by the one of their tokens that fewest
rules share; the tokens of a URL fetch the few rules that could fit, and only
those run.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` has to be found in ``host/path``; each of ``tokens`` (runs of a-z and 0-9) is in every URL that fits."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    weight: int


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with all its subdomains and for paths that start alike, written ``host/path``."""
    host, _, path = site.partition("/")
    return UrlRule(site, verdict, rf"^([^/]*\.)?{re.escape(host)}/{re.escape(path)}",
                   tuple(re.findall("[a-z0-9]+", host)), 1_000_000 + len(site))


def pattern_rule(verdict: str, name: str, pattern: str, *tokens: str) -> UrlRule:
    """A general pattern; it only decides where no site rule fits."""
    return UrlRule(name, verdict, pattern, tokens, len(pattern))


SPAM_RULES = (
    pattern_rule("block", "spam host", r"^([^/]*[.-])?spam[.-]", "spam"),
    pattern_rule("block", "link farm", r"^([^/]*[.-])?farm[.-]", "farm"),
    pattern_rule("block", "advertising host", r"^([^/]*[.-])?ads[.-]", "ads"),
    pattern_rule("block", "click counter", r"/click/", "click"),
    pattern_rule("block", "casino", r"(^|[./-])casino([./-]|$)", "casino"),
)


def url_host(url: Column) -> Column:
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row of ``pages (url, ...)``; these columns are replaced if there.

    The fitting rule of the greatest weight decides: the longest site rule, else
    the longest pattern. URLs that no rule fits are allowed, with a null rule;
    so are null URLs and those without ``://``, whose host and path are empty.
    Each distinct ``host/path`` is judged once.
    """
    spark = pages.sparkSession
    common = Counter(t for r in rules for t in set(r.tokens))
    index = spark.createDataFrame(
        [(min(r.tokens, key=lambda t: (common[t], -len(t), t)), r.name, r.verdict, r.pattern, r.weight) for r in rules],
        "token string, rule string, verdict string, pattern string, weight int")
    pages = pages.drop("host", "path", "rule", "verdict").withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    judged = pages.withColumn("address", F.concat("host", "path"))
    tokens = F.array_distinct(F.split(F.lower("address"), "[^a-z0-9]+"))
    best = (judged.select("address").distinct().withColumn("token", F.explode(tokens)).join(index, "token")
            .where(F.expr("address rlike pattern"))
            .groupBy("address").agg(F.max(F.struct("weight", "rule", "verdict")).alias("best")))
    return (judged.join(best, "address", "left")
            .withColumn("rule", F.col("best.rule")).withColumn("verdict", F.coalesce("best.verdict", F.lit("allow")))
            .drop("address", "best"))
