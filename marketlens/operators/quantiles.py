"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(keys: Sequence[str]) -> Column:
    """Join condition of the frames aliased ``a`` and ``b``, where null equals null."""
    return reduce(Column.__and__, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys])


def exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys`` and ``median`` of each group's non-null values; the mean of the middle two if their number is even.

    Values are counted by their whole part first.  Only the parts that hold
    the middle positions are then put in order, so no task sorts or holds all
    values of a large group.  Keys may be null.
    """
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_part", F.floor("_v"))
    group = Window.partitionBy(*keys)
    parts = counts.groupBy(*keys, "_part").agg(F.sum("_n").alias("_size")).select(
        *keys, "_part",
        (F.sum("_size").over(group.orderBy("_part")) - F.col("_size")).alias("_before"),
        F.col("_size"), F.sum("_size").over(group).alias("_all"),
    )
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = parts.where((F.col("_before") < high) & (F.col("_before") + F.col("_size") >= low))
    inside = counts.alias("a").join(middle.alias("b"), _same([*keys, "_part"])).select(
        "a.*", "b._before", "b._all"
    )
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_part").orderBy("_v"))
    placed = inside.withColumn("_upto", upto)
    # The smallest values that reach the lower and the upper middle position.
    return placed.groupBy(*keys).agg(
        ((F.min(F.when(F.col("_upto") >= low, F.col("_v"))) + F.min(F.when(F.col("_upto") >= high, F.col("_v")))) / 2)
        .alias("median")
    )
