"""Connected components of a graph by alternating large-star and small-star steps.

Each step points nodes at the smallest neighbour they know.  Only minima are
aggregated, so a node with very many neighbours needs no more memory than any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.runtime import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest of the node and its neighbours."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of ids) that isn't its component's smallest."""
    a, b = (F.col(c) for c in links.columns)
    edges = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
                        "edges")
    while not _finished(edges):
        edges = cut_lineage(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "component")


def _finished(edges: DataFrame) -> bool:
    """Whether every node points at one other, which itself points nowhere."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("pointed_at")).union(
        edges.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("points").alias("n"), F.max("pointed_at").alias("m")).where("n + m > 1").isEmpty()
