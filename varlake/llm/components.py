"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varlake.llm.common import saved


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node among them.

    With ``larger_only`` the smallest is taken over all neighbours and only
    larger ones move; otherwise over the smaller neighbours, which move along
    with the node itself.  The smallest is an aggregate joined back, so a hub
    with millions of neighbours never sits in one row.
    """
    if larger_only:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if larger_only:
        moved = edges.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either one edge to a smaller node or only edges to larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up + down > 1 and up > 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for every linked node.

    ``links`` has two columns of the same orderable type; direction, loops and
    repeats don't matter.  Alternating "large star" and "small star" steps
    turn every component into a star around its smallest node, in a number of
    steps that grows with the logarithm of its size.
    """
    a, b = links.columns[:2]
    # Saved first: every step reads its edges many times.
    edges = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    while not _are_stars(edges):
        edges = saved(_to_smallest(_to_smallest(edges, larger_only=True), larger_only=False))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
