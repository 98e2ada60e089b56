"""Filter URLs by host and path rules, and by the links between hosts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Absolute links in a page; the first group is the host.
LINK = r"""(?i)\bhref\s*=\s*["']?[a-z][a-z0-9+.-]*://([^/?#"'\s<>]+)"""


class Rule(NamedTuple):
    """``verdict`` (``allow`` or ``block``) for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A to Z lower-cased; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; both are null if none does."""

    def fits(rule: Rule) -> Column:
        return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)

    nothing = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(
        *[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ranked], nothing
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and how many ``links`` there are."""
    targets = F.regexp_extract_all("html", F.lit(LINK), F.lit(1))
    found = pages.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
    found = found.withColumn("target", F.translate("target", _UPPER, _LOWER))
    return found.where("source != '' and source != target").groupBy("source", "target").agg(F.count("*").alias("links"))


def link_shares(links: DataFrame) -> DataFrame:
    """``source``, ``target`` and the ``share`` of the source's links that lead to the target."""
    sums = links.groupBy("source").agg(F.sum("links").alias("all_links")).checkpoint()
    return links.join(sums, "source").select("source", "target", (F.col("links") / F.col("all_links")).alias("share")).checkpoint()


def propagate(seeds: DataFrame, shares: DataFrame, damping: float = 0.85, max_rounds: int = 30, tolerance: float = 1e-3) -> DataFrame:
    """Spread the weights of ``seeds`` (columns ``host`` and ``weight``) from ``source`` to ``target`` of ``shares``.

    Returns ``host``, ``score`` and ``received``, the part of the score that
    came along links. Every seed has ``1 - damping`` times its weight of its
    own, and every host passes on ``damping`` times the ``share`` of what it
    gets. Rounds end when no host gets ``tolerance`` or more. Hosts that nothing
    reaches are left out. Each round is stored in the shared checkpoint folder.
    """
    passed = seeds.select("host", ((1 - damping) * F.col("weight")).alias("score")).checkpoint()
    scores = passed.withColumn("received", F.lit(0.0))
    for _ in range(max_rounds):
        passed = (
            passed.join(shares, F.col("host") == F.col("source"))
            .groupBy(F.col("target").alias("host"))
            .agg(F.sum(damping * F.col("score") * F.col("share")).alias("score"))
            .checkpoint()
        )
        scores = scores.union(passed.withColumn("received", F.col("score")))
        if (passed.agg(F.max("score")).first()[0] or 0.0) < tolerance:
            break
    return scores.groupBy("host").agg(F.sum("score").alias("score"), F.sum("received").alias("received")).checkpoint()


def judge_urls(pages: DataFrame, rules: list[Rule], least_distrust: float = 0.05) -> DataFrame:
    """Allow or block every page by its URL.

    Adds ``host``, ``path``, ``rule`` and ``verdict`` to ``page_id`` and
    ``url``. The longest fitting rule decides. Without one, the host does:
    trust spreads along links from hosts with allowed pages, and distrust
    spreads against links, to those who link there, from hosts with blocked
    pages, each weighted by the share of such pages. Trust is shared out among
    all hosts that a host links to (personalised PageRank). Distrust is measured
    by the share of a host's own links that lead to blocked pages, so it does
    not shrink when others link there too: 0.1275 comes from direct links alone
    if all of them lead to hosts with only blocked pages. A host is blocked if the
    distrust it receives is at least ``least_distrust`` and above its trust; a
    rule that blocks some of its own pages says nothing about the others. All
    others are allowed, as are null URLs and those without ``://``, whose host
    is empty. Repeated rows are judged each. Other columns than these and
    ``html`` are not read.
    """
    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.select("*", longest_rule(F.col("host"), F.col("path"), rules).alias("found"))
    verdict = F.col("found.verdict")
    hosts = judged.where("host != ''").groupBy("host").agg(
        F.count_if(verdict == "allow").alias("allowed"), F.count_if(verdict == "block").alias("blocked"), F.count("*").alias("pages")
    ).checkpoint()
    shares = link_shares(host_links(pages.select(url_host(F.col("url")).alias("host"), "html")).checkpoint())
    trust = propagate(hosts.where("allowed > 0").selectExpr("host", "allowed / pages as weight"), shares)
    backwards = shares.select(F.col("target").alias("source"), F.col("source").alias("target"), "share")
    distrust = propagate(hosts.where("blocked > 0").selectExpr("host", "blocked / pages as weight"), backwards)
    bad = (
        distrust.where(F.col("received") >= least_distrust)
        .join(trust.select("host", F.col("score").alias("trust")), "host", "left")
        .where(F.col("received") > F.coalesce("trust", F.lit(0.0)))
        .select("host", F.lit("block").alias("by_links"))
        .checkpoint()
    )
    return judged.join(bad, "host", "left").select(
        "page_id", "url", "host", "path", "found.rule", F.coalesce(verdict, "by_links", F.lit("allow")).alias("verdict")
    )
