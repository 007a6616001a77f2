"""Connected components of a large graph, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.session import cut_lineage


def _point(edges: DataFrame, upward: bool) -> DataFrame:
    """Links each node's neighbours to the smallest node around: those above it, or those below and the node itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if upward else edges
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = near.join(least, "a")
    links = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if upward else (
        joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))))
    return links.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node for each node that has one below: columns ``node`` and ``root``.

    ``edges`` has columns ``a`` and ``b``, in any direction; loops and repeats do no harm.  Nodes that are missing
    from the result are their own root.  In turns, nodes link the larger and the smaller ones around them to the
    smallest; the number of links never grows, and the turns needed grow with the logarithm of the graph.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    last = None
    while True:
        now = cut_lineage(_point(_point(now, True), False))
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == last:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        last = mark
