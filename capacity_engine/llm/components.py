"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_engine.session import materialize


def _form_stars(downward: DataFrame) -> bool:
    """Whether every node is either the top of its component or has a single edge, to that top."""
    low = downward.select(F.col("a").alias("node"), F.lit(1).alias("hangs"))
    ends = low.unionByName(downward.select(F.col("b").alias("node"), F.lit(0).alias("hangs"))).groupBy("node")
    return ends.agg(F.count("*").alias("ends"), F.sum("hangs").alias("hanging")).where("hanging > 0 AND ends > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (columns ``a, b``), the component being its smallest id.

    Every step hangs a node's larger neighbours, then its smaller ones, on the smallest
    one, until each component is a star. Edges are never gathered: a node with very many
    of them only meets its smallest neighbour in a join that Spark can split. ``edges`` is read several
    times and should be a stored table; edges that form stars from the start take no step.
    """

    def hang(pairs: DataFrame) -> DataFrame:
        """Link the ``near`` nodes of each ``node`` to the smallest of them all."""
        least = pairs.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        return pairs.join(least, "node")

    downward = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    while not _form_stars(downward):
        down = downward.select(F.col("a").alias("node"), F.col("b").alias("near"))
        both = down.unionByName(down.select(F.col("near").alias("node"), F.col("node").alias("near")))
        hung = hang(hang(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct())
        hung = hung.select(F.explode(F.array("near", "node")).alias("a"), F.col("least").alias("b"))
        downward = materialize(hung.where("a != b").distinct(), "graph-edges")
    leaves = downward.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return leaves.unionByName(leaves.select("component").distinct().select(F.col("component").alias("id"), "component"))
