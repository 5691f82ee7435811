"""Exact search for the vectors with the highest inner product.

Vectors are spread over shards, and each shard is searched with a ball tree:
the inner product with anything in a ball is at most that with its centre plus
the query's length times the radius. Balls are visited in the order of this
bound, and the search ends when the bound falls below the k-th score found.
Every query first searches its own shard; the k-th score found there is shared
with the searches of all other shards, which then can skip most balls from the start.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capacity_engine.session import materialize

SCALE = 256
SHARD_ROWS = 8192
QUERY_ROWS = 4096
LEAF_ROWS = 128
FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """Points with their ids, halved along the widest dimension down to leaves."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.order = np.arange(len(ids))
        self.nodes: list[tuple[np.ndarray, float, int, int, int]] = []  # centre, radius, rows from, to, first child
        waiting = [(0, len(ids))]
        for node, (start, stop) in enumerate(waiting):
            own = points[self.order[start:stop]]
            centre = own.mean(0)
            child = 0
            if stop - start > LEAF_ROWS:
                middle, widest = (stop - start) // 2, np.ptp(own, axis=0).argmax()
                self.order[start:stop] = self.order[start:stop][np.argpartition(own[:, widest], middle)]
                child = len(waiting)
                waiting += [(start, start + middle), (start + middle, stop)]
            self.nodes.append((centre, float(np.sqrt(((own - centre) ** 2).sum(1).max())), start, stop, child))
        self.ids, self.points = ids[self.order], points[self.order]
        self.centres = np.array([node[0] for node in self.nodes])
        self.radii = np.array([node[1] for node in self.nodes])

    def search(self, query_id: int, query: np.ndarray, k: int, at_least: float) -> list[tuple[int, int]]:
        """The k best ``(score, -id)`` other than the query's own row, with no need for scores under ``at_least``."""
        # The margin covers rounding of the bounds; the scores themselves are whole numbers and exact.
        bounds = self.centres @ query + np.linalg.norm(query) * self.radii * (1 + 1e-9) + 1e-3
        best: list[tuple[int, int]] = []
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            if -bound < at_least:
                break
            _, _, start, stop, child = self.nodes[node]
            if child:
                for below in (child, child + 1):
                    heapq.heappush(open_nodes, (-bounds[below], below))
                continue
            scores = self.points[start:stop] @ query
            good = np.flatnonzero((scores >= at_least) & (self.ids[start:stop] != query_id))
            if len(good) > k:
                good = good[np.lexsort((self.ids[start:stop][good], -scores[good]))[:k]]
            best = heapq.nlargest(k, best + [(int(scores[i]), -int(self.ids[start + i])) for i in good])
            if len(best) == k:
                at_least = max(at_least, best[-1][0])
        return best


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors as whole numbers ``floor(256 * x)``, without those that are null or hold null or non-finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("point"),
    )


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of every query with all vectors but its own row.

    Both tables have ``vec_id, point`` from ``whole_vectors``, with one dimension for all. Returns ``query_id, rank,
    vec_id, score``, all there are if fewer than k; ties go to the smaller vec_id.
    Scores are exact up to 2**53. An empty table on either side gives no rows.
    """
    shards = vectors.count() // SHARD_ROWS + 1
    blocks = queries.count() // QUERY_ROWS + 1
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(stored):
            tree = BallTree(stored["stored_id"].to_numpy(), np.stack(stored["stored_point"]))
            for query_id, point, at_least in zip(asked["vec_id"], asked["point"], asked["at_least"]):
                found += [(query_id, -vec_id, score) for score, vec_id in tree.search(query_id, point, k, at_least)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    def searched(asked: DataFrame) -> DataFrame:
        stored = vectors.select(
            F.col("vec_id").alias("stored_id"),
            F.col("point").alias("stored_point"),
            shard.alias("shard"),
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        )
        return asked.groupBy("shard", "block").cogroup(stored.groupBy("shard", "block")).applyInPandas(search, FOUND)

    placed = queries.withColumn("home", shard).withColumn("block", block)
    nothing_known = F.lit(float("-inf"))
    at_home = materialize(
        searched(placed.withColumn("shard", F.col("home")).withColumn("at_least", nothing_known)), "matches-at-home"
    )
    known = at_home.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score").cast("double")).otherwise(nothing_known).alias("at_least")
    )
    elsewhere = (
        placed.join(known, F.col("vec_id") == F.col("query_id"), "left")
        .withColumn("at_least", F.coalesce("at_least", nothing_known))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .where("shard != home")
        .drop("query_id")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        at_home.unionByName(searched(elsewhere))
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
