"""Connected components of an undirected graph, as DataFrame rounds.

Alternating large-star and small-star rounds turn every component into a star
around its smallest node, in about log2(longest path) rounds. A node's
neighbours are never gathered: the smallest one comes from an aggregate that
starts map-side, and a join hands it back to the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    moved = down.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in an edge, ``root`` being its component's smallest node.

    ``edges`` has two columns of one orderable type. NULL ends and self-loops
    are ignored, repeated edges count once, no edges give no rows.
    """
    a, b = edges.columns
    edges = checkpointed(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
