"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import checkpointed


def shortened(edges: DataFrame) -> DataFrame:
    """Edges that connect the same nodes over fewer steps, each from a larger node ``a`` to ``b``.

    Rewires them to the smallest neighbour, first of their smaller and then of their larger end.
    ``edges`` is read several times. The result is checkpointed.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        # the node itself is also a neighbour of its smallest one
        least.where("a > least").select("a", F.col("least").alias("b"))
    )
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    edges = edges.join(least, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e"))
    return checkpointed(edges.select(F.col("e.a").alias("a"), F.col("e.least").alias("b")).where("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    ``edges`` has columns ``a`` and ``b``; direction, repeats and loops don't matter. Returns
    ``node`` and ``component``. Edges are shortened until every component is a star around its
    smallest node, which takes a logarithmic number of steps.
    """
    edges = shortened(edges)
    while not _only_stars(edges):
        edges = shortened(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either has a single edge to a smaller node or only edges to larger ones."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("least"))
    return nodes.agg(F.max(F.expr("up > 1 or up = 1 and least = 0"))).first()[0] is not True
