"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node of its neighbourhood."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node reachable, for every node with a link.

    ``edges`` has two columns of one sortable type.  Each round halves the depth
    of the graph at least about once, keeps the number of links no larger than
    it was, and writes its result to the checkpoint folder.  Neighbourhoods are
    only ever summed or joined, never gathered, so a node may have any number
    of links.  Loops and repeated links are harmless; no edges give no rows.
    """
    edges = edges.toDF("a", "b").where("a <> b")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = _small_star(_large_star(edges)).where("a <> b").distinct().checkpoint()
    roots = edges.select("b").distinct()
    return edges.toDF("node", "root").union(roots.select("b", "b"))
