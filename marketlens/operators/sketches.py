"""Mergeable distinct-count sketches.

A daily summary stores one HyperLogLog sketch per key and day; any range of
days is answered by unioning the stored sketches, so a dashboard never
rescans raw clicks or orders.  The sketches are Spark's built-in
DataSketches HLL functions, which aggregate partially on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 buckets: about 0.8% relative standard error, so a 5% tolerance is
# about six standard errors even for a shop with millions of visitors.
# Small sets stay in the compact exact mode, so storage grows only for big
# shops.
DEFAULT_LG_K = 14


def daily_sketches(df: DataFrame, keys: Sequence[str], value: Column, lg_k: int = DEFAULT_LG_K, extra=()) -> DataFrame:
    """One sketch of distinct ``value`` per ``keys`` (``keys`` includes the day)."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(value, lg_k).alias("sketch"), *extra)


def merged_estimate(sketches: DataFrame, keys: Sequence[str], extra=()) -> DataFrame:
    """Union stored sketches over ``keys`` and estimate the distinct count."""
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("estimate"), *extra
    )
