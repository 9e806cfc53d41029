"""Current versions of extract rows.

An extract holds a row per version of an entity; the current version of a
key is the row with the latest change time, later extract day breaking
ties.  Exact repeats collapse because only one row per key survives.

The plan is a window ``row_number() == 1``: Spark inserts a partial
``WindowGroupLimit`` before the shuffle, so each map task sends at most one
row per key, and the shuffle is keyed on the entity id, which no single
value dominates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Keep, per key, the first row by ``order`` (columns already sorted desc/asc)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_version(
    df: DataFrame,
    key: str | Sequence[str],
    modified: str | None = "modify_time",
    created: str = "create_time",
    tie: str | None = "dt",
) -> DataFrame:
    """Current version per key: latest ``modified`` else ``created``; ties by later ``tie``."""
    keys = [key] if isinstance(key, str) else list(key)
    ct = F.coalesce(F.col(modified), F.col(created)) if modified else F.col(created)
    order = [ct.desc_nulls_last()]
    if tie:
        order.append(F.col(tie).desc_nulls_last())
    return latest_per_key(df, keys, order)


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows equal in the key are copies."""
    return df.dropDuplicates(list(keys))
