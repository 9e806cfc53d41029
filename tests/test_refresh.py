"""Refreshing only the days an extract touches gives the same summaries as a full rebuild."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlens.jobs.warehouse import ORDER_SUMMARIES, publish, refresh_days
from marketlens.sources.tables import SCHEMAS, Extracts


def _copy_until(spark, src, dst, last_day):
    """A copy of the tables as they stood after ``last_day``'s extract."""
    x = Extracts(spark, src)
    for name in SCHEMAS:
        df = x.read(name)
        if "dt" in df.columns:
            df = df.where(F.col("dt") <= F.lit(last_day).cast("date"))
        df.write.mode("overwrite").parquet(os.path.join(dst, f"{name}.parquet"))


def test_refresh_equals_rebuild(spark, sf0001, scratch_dir):
    x = Extracts(spark, sf0001)
    days = sorted(r.dt for r in x.trade_orders.select("dt").distinct().collect())
    start, later = days[len(days) // 2], days[len(days) // 2 + 1: len(days) // 2 + 4]
    wh = os.path.join(scratch_dir, "wh")
    root = os.path.join(scratch_dir, "root-0")
    _copy_until(spark, sf0001, root, start)
    publish(spark, root, wh)
    for i, d in enumerate(later, start=1):
        root = os.path.join(scratch_dir, f"root-{i}")
        _copy_until(spark, sf0001, root, d)
        refresh_days(spark, root, wh, d)
    full = os.path.join(scratch_dir, "full")
    publish(spark, root, full)
    for name in ORDER_SUMMARIES:
        a = spark.read.parquet(os.path.join(wh, name))
        b = spark.read.parquet(os.path.join(full, name)).select(a.columns)
        assert a.exceptAll(b).count() == 0, name
        assert b.exceptAll(a).count() == 0, name
