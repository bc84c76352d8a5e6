"""URL verdicts from rules and, where none fits, from trust that spreads over the hosts' link graph.

Only DataFrame functions are used.  Trust flows from hosts that rules allow, along the links, as in personalised PageRank;
distrust flows from hosts that rules block, against the links: who links to a blocked host is suspect.
A host is also linked with its parent domain, both ways, but not with a top-level domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from massmine.session import cut_lineage

ROUNDS = 12
DAMPING = 0.85
#: Hosts with a larger share of distrust than this are blocked.
MAX_DISTRUST = 0.5

#: (host, path, verdict): a rule fits its host, all subdomains, and every path that starts with its own.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _after_scheme() -> Column:
    return F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(pages: DataFrame) -> DataFrame:
    """Adds host and path; both are empty for a null url or one without '://'."""
    rest = F.coalesce(_after_scheme(), F.lit(""))
    return pages.withColumns({"host": lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)),
                              "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def _parents(host: Column) -> Column:
    """The host and all domains above it."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, action) of the longest rule for every distinct host and path that has one."""
    length = F.length("rule_host") + F.length("rule_path")
    return (urls.select("host", "path").distinct().withColumn("rule_host", F.explode(_parents(F.col("host"))))
            .join(rules, "rule_host").where(F.expr("startswith(path, rule_path)"))
            .groupBy("host", "path").agg(F.max(F.struct(length.alias("n"), F.concat("rule_host", "rule_path").alias("rule"), "action")).alias("m"))
            .select("host", "path", "m.rule", "m.action"))


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst, n) between different hosts: links in the pages, and the steps between a host and its parent domain."""
    target = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""), F.lit(1)))
    links = pages.select(F.col("host").alias("src"), target.alias("dst")).withColumn("dst", lower_ascii(F.col("dst")))
    links = links.where("src <> '' and src <> dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    hosts = pages.select("host").union(links.select("dst")).where("host <> ''").distinct()
    steps = (hosts.select(F.explode(_parents(F.col("host"))).alias("src")).distinct()
             .withColumn("dst", F.expr("substring(src, instr(src, '.') + 1)")).where("instr(dst, '.') > 0")
             .withColumn("n", F.lit(1).cast("long")))
    both = links.union(steps).union(steps.select("dst", "src", "n"))
    return both.groupBy("src", "dst").agg(F.sum("n").alias("n"))


def propagate(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """(kind, host, rank): personalised PageRank from ``seeds`` (kind, host, weight), for each kind over its own direction.

    ``links`` is (src, dst, n).  The kind 'trust' follows the links, 'distrust' goes against them.
    """
    flow = (links.select(F.lit("trust").alias("kind"), "src", "dst", "n")
            .union(links.select(F.lit("distrust"), "dst", "src", "n")))
    out = flow.groupBy("kind", "src").agg(F.sum("n").alias("total"))
    flow = cut_lineage(flow.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("n") / F.col("total")).alias("share")))
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = cut_lineage(seeds.join(total, "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("rank")))
    ranks = start
    for i in range(1, rounds + 1):
        moved = (flow.join(ranks.withColumnRenamed("host", "src"), ["kind", "src"])
                 .select("kind", F.col("dst").alias("host"), (damping * F.col("rank") * F.col("share")).alias("rank")))
        restart = start.select("kind", "host", ((1 - damping) * F.col("rank")).alias("rank"))
        ranks = moved.union(restart).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if i % 3 == 0:
            ranks = cut_lineage(ranks)
    return ranks


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(rules, "rule_host string, rule_path string, action string")


def judge_urls(pages: DataFrame, rules: DataFrame, max_distrust: float = MAX_DISTRUST) -> DataFrame:
    """(page_id, host, path, rule, verdict, distrust) of every page.

    The longest fitting rule decides.  Hosts with pages that rules allow are trusted seeds, hosts most of whose
    pages they block are blocked seeds.  Without a rule, a page is blocked if distrust makes up more than
    ``max_distrust`` of its host's trust and distrust; hosts that neither reaches are allowed.
    A page without a host has no links and is allowed.
    """
    pages = split_url(pages.select("page_id", "url", "html"))
    urls = cut_lineage(pages.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n")))
    ruled = cut_lineage(match_rules(urls, rules))
    pages_with = lambda action: F.sum(F.when(F.col("action") == action, F.col("n")).otherwise(0))
    by_host = urls.join(ruled, ["host", "path"], "left").groupBy("host").agg(
        F.sum("n").alias("n"), pages_with("allow").alias("trust"), pages_with("block").alias("distrust"))
    # a host with a blocked section is no blocked host: most of its pages must be
    seeds = by_host.where("trust > 0").select(F.lit("trust").alias("kind"), "host", F.col("trust").alias("weight")).union(
        by_host.where("2 * distrust > n").select(F.lit("distrust"), "host", "distrust"))
    ranks = propagate(host_links(pages), seeds)
    distrust = (ranks.groupBy("host").agg(
        (F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0.0)) / F.sum("rank")).alias("distrust")))
    return (pages.select("page_id", "host", "path").join(ruled, ["host", "path"], "left").join(distrust, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("action", F.when(F.col("distrust") > max_distrust, "block").otherwise("allow")).alias("verdict"), "distrust"))
