"""Connected components of a link table, as joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    links has two columns of one type, a and b; order, repeats and links of a
    node to itself don't matter, and links with a null end are ignored.
    Returns one row (node, root) per node that has a link to another; no links
    give an empty table. Each pass ties all neighbours of a node to the smallest
    of them, first the larger ones and then the smaller ones, until every node
    hangs on its root; the number of passes grows with the logarithm of the
    longest path, not with its length.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges = stored(edges.distinct(), "links")
    while not _settled(edges):
        edges = stored(_tie_smaller(_tie_larger(edges)), "links")
    return edges.union(edges.select("root", "root").distinct())


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one root, and no root on another."""
    ends = edges.select("node", F.lit(1).alias("roots")).union(edges.select("root", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("roots").alias("roots"), F.min("roots").alias("least"))
    return nodes.where("roots > 1 or (roots = 1 and least = 0)").isEmpty()


def _tie_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("root", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("root"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "root").distinct()


def _tie_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").where("root > least").select(F.col("root").alias("node"), "least")
    return moved.union(least).toDF("node", "root").distinct()
