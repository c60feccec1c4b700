"""Allow and block rules for URLs, found by their rarest token.

Each rule is a regular expression over host and path, together with the literal tokens that
every match contains whole. A rule is filed under the one of these that fewest URLs contain.
The tokens of a URL fetch the rules filed under them, and only those run.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.frames import lower_ascii, narrow, positional

RULES = "rule string, pattern string, tokens array<string>, verdict string, rank int"

#: Host names of these words are blocked where no site rule decides.
UNWANTED_WORDS = ("ads", "bets", "bet", "casino", "escort", "pills", "poker", "porn", "spam", "viagra", "xxx")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both empty without ://."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*).*$"
    has_host = F.coalesce(F.contains(url, F.lit("://")), F.lit(False))
    part = lambda i: F.when(has_host, F.regexp_extract(url, parts, i)).otherwise("")
    return lower_ascii(part(1)), part(2)


def site_rules(rules: Iterable[tuple[str, str]]) -> list[tuple]:
    """Rules such as ("example.com/de/", "block"): a host with all its subdomains, from a path on.

    The longest one that fits a URL wins.
    """
    made = []
    for rule, verdict in rules:
        host, _, path = rule.partition("/")
        pattern = rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape('/' + path)}"
        # The last token may be the start of a longer one, unless something ends it.
        whole = re.findall(r"[a-z0-9]+", host) + re.findall(r"[A-Za-z0-9]+(?=[^A-Za-z0-9])", path)
        made.append((rule, pattern, [token.lower() for token in whole], verdict, 1_000 + len(rule)))
    return made


def word_rules(words: Iterable[str], verdict: str = "block") -> list[tuple]:
    """Rules for hosts that have one of the words between dots or hyphens. Site rules come first."""
    return [(f"*{word}*", rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-][^/]*)?(?:/|$)", [word], verdict, len(word)) for word in words]


def tokens(target: Column) -> Column:
    """The distinct tokens of host and path, lower-cased."""
    return F.array_distinct(F.regexp_extract_all(lower_ascii(target), F.lit("[a-z0-9]+"), F.lit(0)))


def judged_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(target, rule, verdict) for each distinct host and path in urls.target that a rule fits.

    Of several rules that fit, the one with the highest rank holds, ties by rule text.
    """
    targets = narrow(urls, "target").distinct()
    spread = targets.select("target", F.explode(tokens(F.col("target"))).alias("token"))
    listed = rules.select("*", F.explode("tokens").alias("token"))
    common = spread.join(listed.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    filed = (
        listed.join(common, "token", "left")
        .groupBy("rule", "pattern", "verdict", "rank")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token")).getField("token").alias("token"))
    )
    fits = spread.join(filed, "token").where(F.expr("target rlike pattern"))
    return fits.groupBy("target").agg(F.max(F.struct("rank", "rule", "verdict")).alias("best")).select(
        "target", "best.rule", "best.verdict")


def rule_table(spark: SparkSession, rules: Iterable[tuple]) -> DataFrame:
    rules = list(rules)
    if without := [rule[0] for rule in rules if not rule[2]]:
        raise ValueError(f"no whole literal token in {without}")
    return spark.createDataFrame(rules, RULES)


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The pages with all their columns, and host, path, rule and verdict.

    These four replace columns of the same names. URLs that no rule fits, null ones included,
    get the default and no rule. Repeated rows stay.
    """
    inner, column = positional(pages)
    host, path = host_and_path(column["url"])
    ours = inner.select("*", host.alias("host"), path.alias("path")).withColumn("target", F.concat("host", "path"))
    judged = ours.join(judged_urls(ours, rules), "target", "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    new = ("host", "path", "rule", "verdict")
    kept = [(inner_name, name) for inner_name, name in zip(inner.columns, pages.columns) if name.lower() not in new]
    return judged.select(*(name for name, _ in kept), *new).toDF(*(name for _, name in kept), *new)
