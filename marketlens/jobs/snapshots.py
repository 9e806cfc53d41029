"""Stored daily snapshots of shop members, followers and client stores."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.shops import CLIENT_STORE, FOLLOWER
from marketlens.plans.snapshots import next_links, next_members
from marketlens.session import scratch_path, use_business_clock
from marketlens.sources.sinks import path_exists
from marketlens.sources.tables import Extracts

SNAPSHOTS = ("members", "followers", "client_stores")


def _day_folder(store: str, name: str, day: _dt.date) -> str:
    return f"{store}/{name}/day={day}"


def carry_forward(spark: SparkSession, root: str, store: str, name: str, day: _dt.date) -> None:
    """Write one snapshot's partition of ``day`` from the day before and the extract rows of ``day``.

    Nothing else is read or replaced, so a rerun writes the same rows again.
    The first day ever starts from nothing.
    """
    x = Extracts(spark, root)
    before = _day_folder(store, name, day - _dt.timedelta(days=1))
    previous = spark.read.parquet(before) if path_exists(spark, before) else None
    on_day = F.col("dt") == F.lit(day)
    if name == "members":
        snapshot = next_members(previous, x.shop_members.where(on_day), day)
    else:
        kind = FOLLOWER if name == "followers" else CLIENT_STORE
        snapshot = next_links(previous, x.shop_links.where(on_day & (F.col("kind") == kind)), day)
    snapshot.write.mode("overwrite").parquet(_day_folder(store, name, day))


def snapshot_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Carry every snapshot from the first extract day to the last; rows, new rows and grade changes per day.

    The snapshots stay in ``store`` (default: a fresh scratch folder), one
    partition per day.  They don't depend on each other and run side by side.
    """
    use_business_clock(spark)
    store = store or scratch_path(spark, "snapshots")
    x = Extracts(spark, root)
    span = x.shop_members.select("dt").unionByName(x.shop_links.select("dt")).agg(F.min("dt"), F.max("dt"))
    first, last = span.first()
    days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)] if first else []

    def load(name: str) -> None:
        for day in days:
            carry_forward(spark, root, store, name, day)

    with ThreadPoolExecutor(len(SNAPSHOTS)) as side_by_side:
        list(side_by_side.map(load, SNAPSHOTS))
    if not days:
        return spark.createDataFrame(
            [], "snapshot string, day date, row_count bigint, new_rows bigint, upgraded bigint, downgraded bigint"
        )
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    return reduce(DataFrame.unionByName, [_per_day(spark, store, name, calendar) for name in SNAPSHOTS])


def _per_day(spark: SparkSession, store: str, name: str, calendar: DataFrame) -> DataFrame:
    rows = spark.read.parquet(f"{store}/{name}")
    flags = {c: F.sum(c) if name == "members" else F.lit(0) for c in ("upgraded", "downgraded")}
    counts = rows.groupBy("day").agg(
        F.count("*").alias("row_count"), F.count(F.when(F.col("first_day") == F.col("day"), 1)).alias("new_rows"),
        *[total.alias(c) for c, total in flags.items()],
    )
    columns = ["row_count", "new_rows", "upgraded", "downgraded"]
    return calendar.join(counts, "day", "left").select(
        F.lit(name).alias("snapshot"), "day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in columns]
    )
