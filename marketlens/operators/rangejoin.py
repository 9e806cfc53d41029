"""Range lookup as a bucketed equi-join.

A bare ``between`` join is a nested loop.  Ranges that do not overlap are
cut into fixed-width buckets of the key space (``key >> bits``); a lookup
then equi-joins on the bucket and checks ``between`` inside it.  Because the
ranges do not overlap, the bucketed table has at most
``ranges + 2**(32 - bits)`` rows, a bound that does not grow with the
looked-up data, so it is broadcast when that bound is small and shuffled
on the bucket otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000_000


def bucket_ranges(ranges: DataFrame, start: str, end: str, bits: int) -> DataFrame:
    """One row per (range, bucket) the range touches."""
    return ranges.withColumn(
        "_bucket",
        F.explode(F.sequence(F.shiftright(F.col(start), bits), F.shiftright(F.col(end), bits))),
    )


def lookup_range(
    df: DataFrame,
    key: Column,
    ranges: DataFrame,
    start: str,
    end: str,
    value_cols: list[str],
    bits: int = 16,
    key_space_bits: int = 32,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left-join each row of ``df`` to the range holding ``key`` (null when none)."""
    bucketed = bucket_ranges(ranges.select(start, end, *value_cols), start, end, bits)
    bound = ranges.count() + (1 << (key_space_bits - bits))
    right = F.broadcast(bucketed) if bound <= broadcast_max_rows else bucketed
    left = df.withColumn("_key", key).withColumn("_lbucket", F.shiftright(F.col("_key"), bits))
    cond = (
        (F.col("_lbucket") == F.col("_bucket"))
        & (F.col("_key") >= F.col(start))
        & (F.col("_key") <= F.col(end))
    )
    return left.join(right, cond, "left").drop("_lbucket", "_bucket", "_key", start, end)
