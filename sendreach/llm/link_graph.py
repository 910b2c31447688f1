"""URL filtering by rules, and by trust and distrust that spread over the host graph.

Rules decide the pages they fit.  For all others the host decides: trust
spreads from hosts of allowed pages along their links, distrust spreads from
hosts of blocked pages against the direction of links (who links to bad hosts
is suspect).  Both are personalised PageRanks over one table of weighted edges.
Everything is built-in DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendreach.llm.text import staged

#: (verdict, host and path) of the editors' rules.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: An absolute address, as (host, path).
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: The host of a link to another site in HTML.
LINK = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
#: Rounds after which a damped walk has all but forgotten its start.
ROUNDS = 20
#: Rounds between two written tables, which cut the lineage.
STAGED_ROUNDS = 5
#: Shares of distrust closer than this are equal; sums differ by less with their order.
SAME = 1e-9


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits, else null."""
    chosen = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    return chosen


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted edges (source, target, weight) between hosts, from ``pages`` with host and html.

    A link counts once for each time it stands in a page.  A host is also tied
    both ways to the domain above it, whose owner answers for both.
    """
    links = pages.where("host <> ''").select(
        F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target")
    )
    links = links.withColumn("target", lower_ascii(F.col("target"))).where("source <> target")
    links = links.groupBy("source", "target").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    hosts = pages.select("host").union(links.select("target")).distinct()
    labels = F.split("host", r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1),
        lambda i: F.struct(
            F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("source"),
            F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("target"),
        ),
    )
    kin = hosts.where(F.size(labels) > 2).select(F.explode(F.slice(above, F.lit(1), F.size(above) - 1)).alias("x")).select("x.*").distinct()
    kin = kin.union(kin.select("target", "source")).withColumn("weight", F.lit(1.0))
    return links.union(kin).groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread_ranks(edges: DataFrame, seeds: DataFrame, damping: float, rounds: int) -> DataFrame:
    """Personalised PageRank: (kind, host, rank), apart for each kind of ``edges`` and ``seeds``.

    ``edges`` has kind, source, target and weight; ``seeds`` has kind, host and
    weight.  All seeds together sum to 1, so that ranks of different kinds
    compare: a seed weighs the same whatever its kind, and seeds elsewhere do
    not change how the kinds stand to each other at a host.  Ranks sum to the
    same, less what reaches hosts without edges.
    """
    out = edges.groupBy("kind", "source").agg(F.sum("weight").alias("all"))
    steps = staged(edges.join(out, ["kind", "source"]).select("kind", "source", "target", (F.col("weight") / F.col("all")).alias("share")), "steps")
    total = seeds.agg(F.sum("weight").alias("all"))
    start = staged(seeds.crossJoin(F.broadcast(total)).select("kind", "host", (F.col("weight") / F.col("all")).alias("rank")), "seeds")
    ranks = start
    for i in range(1, rounds + 1):
        moved = ranks.withColumnRenamed("host", "source").join(steps, ["kind", "source"])
        moved = moved.select("kind", F.col("target").alias("host"), (damping * F.col("rank") * F.col("share")).alias("rank"))
        ranks = moved.union(start.withColumn("rank", (1 - damping) * F.col("rank"))).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if i % STAGED_ROUNDS == 0:
            ranks = staged(ranks, "ranks")
    return ranks


def judge_pages(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, most_distrust: float = 0.5, damping: float = 0.85, rounds: int = ROUNDS
) -> DataFrame:
    """A verdict for the address of every row of ``pages``.

    Returns page_id, host, path, rule (the longest that fits, else null),
    verdict (``allow`` or ``block``), trust and distrust of the host.  Without a
    rule, a page is blocked when distrust makes up more than ``most_distrust``
    of what its host received; hosts that nothing reached are allowed.  A null
    address and one without ``://`` have empty host and path and are allowed.
    Repeated rows are judged alike; null HTML has no links; an empty table
    gives an empty result.  Other columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    rows = pages.select(
        "page_id", lower_ascii(F.regexp_extract(url, ADDRESS, 1)).alias("host"), F.regexp_extract(url, ADDRESS, 2).alias("path"), "html"
    )
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    edges = staged(host_edges(rows), "edges")
    both = edges.withColumn("kind", F.lit("allow")).unionByName(
        edges.select(F.lit("block").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    )
    seeds = rows.where("fit is not null").groupBy(F.col("fit.verdict").alias("kind"), "host").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    ranks = spread_ranks(both, seeds, damping, rounds)
    gained = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0))
    hosts = ranks.groupBy("host").agg(gained("allow").alias("trust"), gained("block").alias("distrust"))
    suspect = F.col("distrust") > (most_distrust + SAME) * (F.col("trust") + F.col("distrust"))
    return rows.drop("html").join(hosts, "host", "left").select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
