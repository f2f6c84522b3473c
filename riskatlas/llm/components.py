"""Connected components of a graph given as edges, by rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("b"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("a"), "b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    smaller = edges.join(least, "a").select("b", "least")
    return smaller.union(least).toDF("a", "b").where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable, for every node of ``edges`` (a, b: long) not itself the smallest.

    Each round brings nodes nearer to the smallest of their component; the rounds
    end when every node has a single link, to a node that has none further.
    Loops and repeated edges do no harm; no edges give no rows.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    while True:
        many = edges.groupBy("a").count().where("count > 1").limit(1)
        chained = edges.select("a").join(edges.select(F.col("b").alias("a")), "a", "left_semi").limit(1)
        if many.select("a").union(chained).isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = _small_star(_large_star(edges)).checkpoint()
