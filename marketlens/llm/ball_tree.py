"""Exact top-k search by inner product with ball trees.

Vectors are dealt to shards of bounded size and queries to blocks.  Each shard
builds a ball tree; a node can hold no product above ``q . centre + |q| *
radius``.  A first pass looks only into each query's most promising leaf of
every shard.  The k-th best score found anywhere is then shared with all
shards, which search their trees for products that reach it.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ship_package

LEAF = 128
#: Vectors in a shard and queries in a block, on average.
SHARD, BLOCK = 20_000, 2_000
NOBODY = np.iinfo(np.int64).max


class BallTree:
    """A balanced tree over the rows of ``points``."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.arange(len(ids))
        self.nodes: list[tuple[int, int, int]] = []  # first row, row after the last, left child (right follows) or 0
        centres, radii = [], []
        waiting = [(0, len(ids))]
        while len(self.nodes) < len(waiting):
            start, end = waiting[len(self.nodes)]
            own = points[order[start:end]]
            centre = own.mean(axis=0)
            away = np.linalg.norm(own - centre, axis=1)
            centres.append(centre)
            radii.append(away.max())
            child = 0
            if end - start > LEAF and radii[-1] > 0:
                # Split in halves along the line through the farthest point and the point farthest from it.
                far = own[away.argmax()]
                other = own[np.linalg.norm(own - far, axis=1).argmax()]
                order[start:end] = order[start:end][np.argsort(own @ (other - far), kind="stable")]
                middle, child = (start + end) // 2, len(waiting)
                waiting += [(start, middle), (middle, end)]
            self.nodes.append((start, end, child))
        self.ids, self.points = ids[order], points[order]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No product with a point of the node is above this, by query and node; allows for rounding."""
        reach = np.linalg.norm(queries, axis=1)[:, None] * self.radii
        return queries @ self.centres.T + reach * (1 + 1e-9) + 1e-3


class Search:
    """The best ``k`` scores of each query so far; ties go to smaller ids."""

    def __init__(self, tree: BallTree, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        self.tree, self.own, self.queries, self.least = tree, ids, queries, least.copy()
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), NOBODY)
        self.bounds = tree.bounds(queries)

    def visit(self, node: int, who: np.ndarray) -> None:
        """Compare queries ``who`` with all points of a node."""
        start, end, _ = self.tree.nodes[node]
        ids = self.tree.ids[start:end]
        scores = self.queries[who] @ self.tree.points[start:end].T
        scores[self.own[who][:, None] == ids] = -np.inf
        better = scores.max(axis=1) >= self.least[who]
        who, scores = who[better], scores[better]
        scores = np.concatenate([self.scores[who], scores], axis=1)
        found = np.concatenate([self.found[who], np.broadcast_to(ids, (len(who), len(ids)))], axis=1)
        best = np.lexsort((found, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[who] = np.take_along_axis(scores, best, axis=1)
        self.found[who] = np.take_along_axis(found, best, axis=1)
        self.least[who] = np.maximum(self.least[who], self.scores[who, -1])

    def probe(self) -> None:
        """Look into one leaf for each query: the one with the highest bound."""
        leaves = np.array([n for n, (_, _, child) in enumerate(self.tree.nodes) if not child])
        best = leaves[self.bounds[:, leaves].argmax(axis=1)]
        for leaf in np.unique(best):
            self.visit(leaf, np.flatnonzero(best == leaf))

    def run(self) -> None:
        """Branch and bound: nodes in the order of their highest bound, for the queries they can still serve."""
        waiting = [(-self.bounds[:, 0].max(), 0)]
        while waiting:
            _, node = heapq.heappop(waiting)
            who = np.flatnonzero(self.bounds[:, node] >= self.least)
            if not len(who):
                continue
            child = self.tree.nodes[node][2]
            if child:
                for n in (child, child + 1):
                    heapq.heappush(waiting, (-self.bounds[who, n].max(), n))
            else:
                self.visit(node, who)


def _search(vectors: DataFrame, queries: DataFrame, k: int, probe: bool) -> DataFrame:
    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(points) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        points = points.sort_values("vec_id")
        tree = BallTree(points.vec_id.to_numpy(), np.stack(points.vector.to_list()))
        job = Search(tree, asked.vec_id.to_numpy(), np.stack(asked.vector.to_list()), asked.least.to_numpy(), k)
        job.probe() if probe else job.run()
        query, place = np.nonzero(np.isfinite(job.scores))
        return pd.DataFrame(
            {"query_id": job.own[query], "vec_id": job.found[query, place], "score": job.scores[query, place].astype(np.int64)}
        )

    key = ["dims", "shard", "block"]
    return vectors.groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector`` (array of whole numbers as
    double).  A query is never its own result; ties go to the smaller id.
    Queries with fewer candidates get all of them.  Rows without an id take no
    part, of rows that repeat an id the one with the smallest vector does, and
    only vectors of equal length are compared.
    """
    ship_package(vectors.sparkSession)

    def once(table: DataFrame) -> DataFrame:
        rows = table.where("vec_id is not null and size(vector) > 0").groupBy("vec_id").agg(F.min("vector").alias("vector"))
        # New columns, since both tables may come from one.
        return rows.select(F.col("vec_id").alias("vec_id"), "vector", F.size("vector").alias("dims"))

    vectors, queries = once(vectors), once(queries)
    shards = math.ceil(vectors.count() / SHARD) or 1
    blocks = math.ceil(queries.count() / BLOCK) or 1

    def dealt(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Deal rows to ``n`` parts and repeat them for each of the ``m`` parts of the other table."""
        part = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
        return table.withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    points = dealt(vectors, "shard", shards, "block", blocks)
    asked = dealt(queries, "block", blocks, "shard", shards)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    none = F.lit(float("-inf"))
    first = ranked(_search(points, asked.withColumn("least", none), k, probe=True)).where(F.col("rank") == k)
    shared = first.select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    bounded = asked.join(shared, "vec_id", "left").withColumn("least", F.coalesce("least", none))
    return ranked(_search(points, bounded, k, probe=False)).select("query_id", "rank", "vec_id", "score")
