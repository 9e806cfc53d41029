"""Extracts from the operational database over JDBC.

Snapshot tables are copied in parallel by splitting on a numeric key;
change tables are read for one day through a pushed, half-open time range on
their creation and modification columns, so the database filters the rows.
A driver jar for the database must be on the Spark class path.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def extract_snapshot(
    spark: SparkSession, url: str, table: str, split_col: str, lower: int, upper: int, partitions: int,
    properties: dict, day: _dt.date,
) -> DataFrame:
    """Full parallel copy of ``table`` labelled with extract day ``day``."""
    df = spark.read.jdbc(url, table, column=split_col, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties)
    return df.withColumn("dt", F.lit(day).cast("date"))


def extract_changes(
    spark: SparkSession, url: str, table: str, time_cols: Sequence[str], day: _dt.date, properties: dict,
    partitions: int = 8,
) -> DataFrame:
    """Rows of ``table`` created or changed on ``day`` (any of ``time_cols`` in ``[day, day + 1)``).

    The range is split into ``partitions`` time slices, each a predicate the
    database evaluates, so the read is parallel and pushed down.
    """
    start = _dt.datetime.combine(day, _dt.time())
    step = _dt.timedelta(days=1) / partitions
    predicates = []
    for i in range(partitions):
        lo, hi = start + i * step, start + (i + 1) * step
        # A row belongs to the slice of its first time column that falls on the day.
        conds = []
        for j, c in enumerate(time_cols):
            earlier_off_day = [f"({p} IS NULL OR {p} < '{start}' OR {p} >= '{start + _dt.timedelta(days=1)}')"
                               for p in time_cols[:j]]
            conds.append(" AND ".join([*earlier_off_day, f"{c} >= '{lo}' AND {c} < '{hi}'"]))
        predicates.append(" OR ".join(f"({c})" for c in conds))
    df = spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    return df.withColumn("dt", F.lit(day).cast("date"))


def read_lookup(spark: SparkSession, url: str, table: str, columns: Sequence[str], properties: dict) -> DataFrame:
    """A few columns of a lookup table, read with the projection pushed to the database."""
    query = f"(SELECT {', '.join(columns)} FROM {table}) lookup"
    return spark.read.jdbc(url, query, properties=properties)


def write_rows(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10000) -> None:
    """Append rows to a serving table in parallel batches."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)
