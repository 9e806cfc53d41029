"""The buyer trajectory built day by day from the previous snapshot equals the all-days build."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marketlens.jobs.model import Model
from marketlens.plans import summaries as S


def test_daily_snapshots_equal_batch(spark, sf0001, scratch_dir):
    orders = Model(spark, sf0001).orders
    days = sorted(r.d for r in orders.select(F.to_date("create_time").alias("d")).distinct().collect())
    snapshot = None
    for i, d in enumerate(days):
        nxt = S.advance_trajectory(snapshot, orders, d)
        path = os.path.join(scratch_dir, f"snap-{i}")
        nxt.write.parquet(path)
        snapshot = spark.read.parquet(path)
    batch = S.buyer_trajectory(orders)
    cols = batch.columns
    assert snapshot.select(cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(snapshot.select(cols)).count() == 0


def test_rerunning_a_day_reproduces_its_snapshot(spark, sf0001):
    orders = Model(spark, sf0001).orders
    day = dt.date(2026, 3, 10)
    before = S.buyer_trajectory(orders.where(F.to_date("create_time") < F.lit(day)))
    once = S.advance_trajectory(before, orders, day)
    twice = S.advance_trajectory(before, orders, day)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
