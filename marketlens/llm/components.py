"""Connected components of a graph that only the cluster can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest node around: the larger ones (large star) or the smaller ones and the node itself."""
    low, high = F.least("node", "other"), F.greatest("node", "other")
    if large:
        both = F.explode(F.array(F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other"))))
        around = edges.select(both.alias("edge")).select("edge.*")
        near, moved = edges.select(low.alias("node"), high.alias("other")), F.array("other")
    else:
        near = around = edges.select(high.alias("node"), low.alias("other"))
        moved = F.array("node", "other")
    least = around.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    linked = near.join(least, "node").select(F.explode(moved).alias("node"), F.col("least").alias("other"))
    return linked.where("node != other").distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node reaches: ``node``, ``component``.

    ``edges`` has ``node`` and ``other`` of any ordered type; an edge from a
    node to itself only adds the node.  Large and small stars alternate until
    nothing changes.  Every star is written to ``folder``, which keeps its plan
    small and lets a lost executor's work be redone from the last one.
    """
    spark = edges.sparkSession
    edges.where("node != other").distinct().write.parquet(f"{folder}/edges")
    current, seen, turn = spark.read.parquet(f"{folder}/edges"), None, 0
    while True:
        for star in ("large", "small"):
            _star(current, star == "large").write.parquet(f"{folder}/{star}-{turn}")
            current = spark.read.parquet(f"{folder}/{star}-{turn}")
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen or not state[0]:
            break
        seen, turn = state, turn + 1
    nodes = edges.select(F.explode(F.array("node", "other")).alias("node")).distinct()
    found = current.groupBy("node").agg(F.min("other").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
