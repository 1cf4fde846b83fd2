"""Allow or block pages by URL rules and by the neighbourhood of their hosts.

Rules name a host and the beginning of a path.  Where no rule fits, the host is
judged by the graph of hosts: trust starts at hosts with allowed pages and follows
links; distrust starts at hosts with blocked pages and goes against links, to
those who link there.  Both spread as personalised PageRank until the scores settle.
"""

from __future__ import annotations

import functools
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomet.session import materialize

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """The host, A to Z in lower case; empty for null or without ``://``."""
    return _lower(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What stands between the host and the query or fragment."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _domains(host: Column) -> Column:
    """The host and every domain above it."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and the ``rules`` (columns ``host, path, verdict``) of it and the domains above it."""
    named = rules.select(F.col("host").alias("domain"), F.struct(
        F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "path", "verdict").alias("r"))
    above = hosts.where("host != ''").select("host", F.explode(_domains(F.col("host"))).alias("domain"))
    return above.join(named, "domain").groupBy("host").agg(F.collect_set("r").alias("rules"))


def _fitting(rules: Column, path: Column) -> Column:
    """The longest rule whose path the URL's path starts with; of equally long ones, the last by name."""
    return F.array_max(F.filter(rules, lambda r: F.startswith(path, r["path"])))


def _edges(links: DataFrame) -> DataFrame:
    """``source, target, trust, distrust``: the part of each score that goes from source to target."""
    out, into = links.groupBy("a").agg(F.sum("n").alias("out")), links.groupBy("b").agg(F.sum("n").alias("into"))
    links = links.join(out, "a").join(into, "b")
    return links.select(F.col("a").alias("source"), F.col("b").alias("target"), (F.col("n") / F.col("out")).alias("trust"), F.lit(0.0).alias("distrust")).union(
        links.select("b", "a", F.lit(0.0), F.col("n") / F.col("into")))


def spread(seeds: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """``host, trust, distrust``: personalised PageRank from the seeds' own values along the edges.

    Each round passes on what hosts got in the round before.  It ends when nothing
    is left, or when no host is reached for the first time and what is on its way is less than
    ``tolerance`` of what the seeds had.
    """
    own = 1 - damping
    got = [materialize(seeds.select("host", (own * F.col("trust")).alias("trust"), (own * F.col("distrust")).alias("distrust")), "host-scores")]
    amount = F.coalesce(F.sum(F.col("trust") + F.col("distrust")), F.lit(0.0))
    first = left = got[0].agg(amount).first()[0]
    while left > 0:
        last = got[-1].select(F.col("host").alias("source"), F.col("trust").alias("t"), F.col("distrust").alias("d"))
        sent = edges.join(last, "source").groupBy(F.col("target").alias("host")).agg(
            F.sum(damping * F.col("t") * F.col("trust")).alias("trust"), F.sum(damping * F.col("d") * F.col("distrust")).alias("distrust"))
        got.append(materialize(sent.where("trust + distrust > 0"), "host-scores"))
        left = got[-1].agg(amount).first()[0]
        if left < tolerance * first and got[-1].join(functools.reduce(DataFrame.union, got[:-1]), "host", "left_anti").isEmpty():
            break
    return functools.reduce(DataFrame.union, got).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))


def judge_urls(pages: DataFrame, rules: DataFrame, id: str = "page_id", url: str = "url", html: str = "html",
               damping: float = 0.85, margin: float = 2.0) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's; the longest wins.  Without a rule, a page is blocked if its host has
    more than ``margin`` times as much distrust as trust, so hosts without any link
    to judged ones are allowed.  Null URLs have an empty host and path and are allowed.
    """
    url, html = F.col(f"`{url}`"), F.col(f"`{html}`")
    judged = pages.select(F.col(f"`{id}`").alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    hosts = materialize(judged.groupBy("host").agg(F.count(F.lit(1)).alias("n")), "hosts")
    rules = materialize(host_rules(hosts, rules), "host-rules")
    ruled = judged.join(rules, "host", "left").select("page_id", "host", "path", _fitting(F.col("rules"), F.col("path")).alias("r"))
    share = [F.avg(F.when(F.col("r.verdict") == v, 1.0).otherwise(0.0)).alias(name) for v, name in (("allow", "trust"), ("block", "distrust"))]
    seeds = materialize(ruled.where("host != ''").groupBy("host").agg(*share), "host-seeds")
    targets = F.array_distinct(F.regexp_extract_all(html, F.lit(_LINK), 1))
    links = pages.where(html.isNotNull()).select(host_of(url).alias("a"), F.explode(targets).alias("b"))
    links = links.select("a", _lower(F.col("b")).alias("b")).where("a != '' and a != b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    scores = spread(seeds, materialize(_edges(materialize(links, "host-links")), "host-edges"), damping)
    bad = scores.where(F.col("distrust") > margin * F.col("trust")).select("host", F.lit("block").alias("neighbours"))
    return ruled.join(bad, "host", "left").select(
        "page_id", "host", "path", F.col("r.rule").alias("rule"), F.coalesce("r.verdict", "neighbours", F.lit("allow")).alias("verdict"))
