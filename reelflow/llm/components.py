"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until the links no longer change: every node's larger
    neighbours link to its smallest neighbour, then its smaller ones do.  The
    links become stars around the smallest nodes after about log(n) steps.
    Each step is kept in the shared checkpoint folder.  A link with a null end
    or of a node to itself is ignored.
    """
    work_root(links.sparkSession)
    links = (links.filter(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    while True:
        links = _to_smallest(_to_smallest(links, both_ways=True), both_ways=False).checkpoint()
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours of each node to the smallest among them; links run from the larger to the smaller node.

    ``both_ways`` moves a node's larger neighbours and looks at all of them;
    otherwise its smaller neighbours, and the node itself, move.
    """
    if both_ways:
        ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = ends.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("node"), F.least("a", "m").alias("m"))
        moved = links.join(smallest, links.b == smallest.node).select("a", F.col("m").alias("b"))
    else:
        smallest = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), "m")
        moved = (links.join(smallest, links.a == smallest.node).select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smallest.select(F.col("node").alias("a"), F.col("m").alias("b"))))
    return moved.filter("a != b").distinct()
