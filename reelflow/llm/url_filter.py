"""URL filtering by rules, and by trust that spreads over the links between hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.session import work_root

#: Verdict, and host and path start that a rule covers; a host covers its subdomains.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
FOLLOW = 0.85
#: Trust and distrust spread until less than this share of a page is on the move, which is looked at every few steps.
NEGLIGIBLE = 1e-6
STEPS = 4
#: A host is blocked if its distrust is over this many times its trust.
BLOCK_RATIO = 1.0

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both are empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.coalesce(_lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.lit(""))
    return host, F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that covers a host and path, as a struct of ``rule`` and ``verdict``, or null."""
    def covers(rule: str) -> Column:
        rule_host, _, rule_path = rule.partition("/")
        return ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rule_path)

    longest_first = sorted(rules, key=lambda r: -len(r[1]))
    return F.coalesce(*(F.when(covers(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
                        for verdict, rule in longest_first))


def host_scores(seeds: DataFrame, links: DataFrame, follow: float = FOLLOW) -> DataFrame:
    """``trust`` and ``distrust`` of every host reached from ``seeds`` (``host``, ``trust``, ``distrust``).

    Both are personalised PageRank walks over ``links`` (``source``, ``target``,
    ``weight``): trust follows links from trusted hosts, distrust goes back
    from blocked hosts to those that link to them.  They go on until what is
    left to spread is negligible.
    """
    def walk(kind: str, start: str, end: str) -> DataFrame:
        total = links.groupBy(F.col(start).alias("_from")).agg(F.sum("weight").alias("_total"))
        return (links.join(total, F.col(start) == F.col("_from"))
                .select(F.lit(kind).alias("kind"), F.col(start).alias("at"), F.col(end).alias("next"),
                        (F.col("weight") / F.col("_total") * follow).alias("share")))

    moves = walk("trust", "source", "target").union(walk("distrust", "target", "source")).checkpoint()
    first = seeds.select("host", F.explode(F.create_map(F.lit("trust"), F.col("trust"),
                                                        F.lit("distrust"), F.col("distrust"))).alias("kind", "mass"))
    mass = F.col("mass") * (1 - follow)
    reached = first.filter("mass > 0").select("host", "kind", mass.alias("mass"), mass.alias("moving")).checkpoint()
    while (reached.agg(F.sum("moving")).first()[0] or 0) > NEGLIGIBLE:
        for _ in range(STEPS):
            moved = (reached.select(F.col("kind").alias("_kind"), "host", "moving").filter("moving > 0")
                     .join(moves, (F.col("_kind") == F.col("kind")) & (F.col("host") == F.col("at")))
                     .select(F.col("next").alias("host"), "kind", (F.col("moving") * F.col("share")).alias("mass")))
            reached = (reached.select("host", "kind", "mass", F.lit(0.0).alias("moving"))
                       .union(moved.select("host", "kind", "mass", F.col("mass").alias("moving")))
                       .groupBy("host", "kind").agg(F.sum("mass").alias("mass"), F.sum("moving").alias("moving")))
        reached = reached.checkpoint()
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0)).alias(kind)
    return reached.groupBy("host").agg(of("trust"), of("distrust"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
                block_ratio: float = BLOCK_RATIO) -> DataFrame:
    """Allow or block every row of ``pages`` (``page_id``, ``url``, ``html``).

    A rule's verdict holds where one covers the URL.  Elsewhere the host
    decides: pages that rules allow or block seed its trust and distrust, which
    spread over the links in ``html``, and a host is blocked if distrust
    prevails.  Hosts without either are allowed, as are null URLs and those
    without a host.  Repeated rows each appear; other columns are ignored.
    """
    work_root(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"), "html")
              .withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules)))
    ruled = lambda verdict: F.count(F.when(F.col("matched.verdict") == verdict, 1)).cast("double")
    seeds = (judged.filter("host != ''").groupBy("host")
             .agg(ruled("allow").alias("trust"), ruled("block").alias("distrust")))
    links = (judged.select(F.col("host").alias("source"),
                           F.explode(F.regexp_extract_all("html", F.lit(_LINKED_HOST), F.lit(1))).alias("target"))
             .select("source", _lower(F.col("target")).alias("target"))
             .filter("source != '' and source != target")
             .groupBy("source", "target").agg(F.count("target").alias("weight")).checkpoint())
    blocked = host_scores(seeds, links).filter(F.col("distrust") > block_ratio * F.col("trust"))
    blocked = blocked.select(F.col("host").alias("blocked_host"))
    by_host = F.when(F.col("blocked_host").isNotNull(), "block").otherwise("allow")
    return (judged.drop("html").join(blocked, F.col("host") == F.col("blocked_host"), "left")
            .select("page_id", "host", "path", F.col("matched.rule").alias("rule"),
                    F.coalesce("matched.verdict", by_host).alias("verdict")))
