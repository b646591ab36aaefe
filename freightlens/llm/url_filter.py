"""Allow or block pages by URL rules and, where none fits, by their host's place in the link graph.

Trust flows along links: a host that trusted hosts link to is probably good. Distrust flows
against them: a host that links to blocked hosts is probably bad. Both are personalised
PageRanks, one from hosts with allowed pages, one over reversed links from hosts with blocked
pages. A host is blocked where distrust outweighs trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.tables import settle

#: Links of one host that share a copy of its score; hosts with more are dealt out.
LINKS_PER_COPY = 10_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule, like ``example.com/en/``, for the host or a parent of it and the path's start."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda x: (len(x[0]), x[0].index("/"), x[0])):
        rule_host, _, rule_path = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{rule_host}")) & F.startswith(path, F.lit(f"/{rule_path}"))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """``page_id, url`` of every link to a full address in ``pages(page_id, html)``."""
    address = r"""(?i)href\s*=\s*["']?([a-z][a-z0-9+.-]*://[^\s"'>]+)"""
    return pages.select("page_id", F.explode(F.regexp_extract_all("html", F.lit(address), F.lit(1))).alias("url"))


def host_ranks(links: DataFrame, seeds: DataFrame, steps: int = 10, damping: float = 0.85) -> DataFrame:
    """``host, trust, distrust`` for every host reached from ``seeds(host, allowed, blocked)``.

    ``links(source, target, n)`` are links between hosts. Each of the two ranks starts as the
    seeds' shares of allowed or blocked pages and takes ``steps`` steps.
    """
    links = links.where("source <> target")
    moves = links.select(F.lit("trust").alias("kind"), F.col("source").alias("a"), F.col("target").alias("b"), "n")
    moves = moves.unionAll(links.select(F.lit("distrust"), "target", "source", "n"))
    out = moves.groupBy("kind", "a").agg(
        F.sum("n").alias("total"), F.ceil(F.count("*") / LINKS_PER_COPY).cast("int").alias("copies")
    )
    moves = settle(
        moves.join(out, ["kind", "a"]).select(
            "kind", "a", F.pmod(F.xxhash64("b"), F.col("copies")).cast("int").alias("copy"), "b", (F.col("n") / F.col("total")).alias("share"), "copies"
        )
    )
    totals = F.broadcast(seeds.agg(F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked")))
    start = settle(
        seeds.join(totals)
        .select(
            "host",
            F.explode(
                F.create_map(
                    F.lit("trust"), F.try_divide("allowed", "all_allowed"), F.lit("distrust"), F.try_divide("blocked", "all_blocked")
                )
            ).alias("kind", "score"),
        )
        .where("score > 0")
    )
    copies = moves.select("kind", F.col("a").alias("host"), "copies").distinct()
    ranks = start
    for _ in range(steps):
        dealt = ranks.join(copies, ["kind", "host"]).select(
            "kind", F.col("host").alias("a"), "score", F.explode(F.expr("sequence(0, copies - 1)")).alias("copy")
        )
        passed = moves.join(dealt, ["kind", "a", "copy"]).select(
            "kind", F.col("b").alias("host"), (damping * F.col("score") * F.col("share")).alias("score")
        )
        own = start.select("kind", "host", ((1 - damping) * F.col("score")).alias("score"))
        ranks = settle(passed.unionByName(own).groupBy("kind", "host").agg(F.sum("score").alias("score")))
    score = {kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)) for kind in ("trust", "distrust")}
    return ranks.groupBy("host").agg(*(column.alias(kind) for kind, column in score.items()))


def judge_urls(
    pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]], tolerance: float = 2.0
) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every page.

    ``links(page_id, url)`` says where pages link to. ``rules`` pairs a rule with ``allow`` or
    ``block``; the longest that fits decides. Other pages are blocked if their host's distrust
    exceeds ``tolerance`` times its trust, so a host that nothing is known of is allowed. A URL that
    is null or has no ``://`` has empty host and path and fits no rule.
    """
    addressed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    addressed = addressed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    ruling = F.lit(None).cast("string")
    for rule, verdict in rules:
        ruling = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(ruling)
    ruled = addressed.withColumn("ruling", ruling)
    seeds = (
        ruled.where("ruling is not null")
        .groupBy("host")
        .agg(F.count_if(F.col("ruling") == "allow").alias("allowed"), F.count_if(F.col("ruling") == "block").alias("blocked"))
    )
    between = (
        links.select("page_id", host_of(F.col("url")).alias("target"))
        .join(addressed.select("page_id", F.col("host").alias("source")), "page_id")
        .where("source <> '' and target <> ''")
        .groupBy("source", "target")
        .agg(F.count("*").alias("n"))
    )
    ranks = host_ranks(between, seeds)
    judged = F.when(F.col("distrust") > tolerance * F.col("trust"), "block").otherwise("allow")
    return ruled.join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", judged).alias("verdict"), "trust", "distrust"
    )
