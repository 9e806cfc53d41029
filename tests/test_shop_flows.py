"""Snapshots, refund waiting times, stock ledger and baskets against SQL and small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from helpers import duck, same_rows
from marketlens.jobs import shops, snapshots
from marketlens.operators.quantiles import exact_medians
from marketlens.plans.baskets import BOUGHT_TOGETHER_SQL, bought_together
from marketlens.plans.refund_flow import REFUND_BOTTLENECKS_SQL, refund_stays
from marketlens.plans.snapshots import SNAPSHOT_LOAD_SQL
from marketlens.plans.stock_ledger import STOCK_LEDGER_SQL

CASES = {
    "refund_bottlenecks": (shops.refund_bottlenecks, REFUND_BOTTLENECKS_SQL),
    "bought_together": (shops.bought_together, BOUGHT_TOGETHER_SQL),
    "stock_ledger": (shops.stock_ledger, STOCK_LEDGER_SQL),
    "snapshot_load": (snapshots.snapshot_load, SNAPSHOT_LOAD_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    root = os.path.join(data_root(), folder)
    df = job(spark, root)
    rel = duck(root).sql(sql)
    assert rel.columns == df.columns
    rows = df.collect()
    assert rows
    same_rows(rows, rel.fetchall())


def test_medians_of_any_group(spark):
    values = {1: [5.0], 2: [1.25, 1.5], 3: [2.0, 2.0, 9.0, 100.5], None: [7.5, 3.25, 3.5], 4: [-1.5, -1.25, 0.0, 0.5]}
    rows = [(k, v) for k, vs in values.items() for v in vs] + [(5, None), (3, None)]
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r.k: r.median for r in exact_medians(df, ["k"], "v").collect()}
    assert got == {k: statistics.median(vs) for k, vs in values.items()}


def test_a_refund_that_returns_to_a_status_stays_there_twice(spark):
    at = [dt.datetime(2026, 3, 1, h) for h in range(5)]
    rows = [(1, 7, s, at[0], at[i] if i else None, at[i].date()) for i, s in enumerate([1, 2, 2, 1, 5])]
    df = spark.createDataFrame(rows + rows[:1], "id long, shop_id long, refund_status int, create_time timestamp, modify_time timestamp, dt date")
    got = sorted(((r.refund_status or 0, r.minutes) for r in refund_stays(df).collect()), key=repr)
    assert got == sorted([(0, 240.0), (1, 60.0), (1, 60.0), (2, 120.0), (5, None)], key=repr)


def test_pairs_count_baskets_not_lines(spark):
    orders = spark.createDataFrame([(1, 9, 2), (2, 9, 2), (3, 9, 1)], "order_id long, shop_id long, paid int")
    lines = spark.createDataFrame(
        [(1, 5), (1, 4), (1, 4), (2, 4), (2, None), (3, 4), (3, 5)], "order_id long, item_id long"
    )
    assert [tuple(r) for r in bought_together(orders, lines).collect()] == [(9, 4, 5, 1, 0.5, 1.0, 1.0)]


def test_a_rerun_of_a_day_writes_the_same_snapshot(spark, sf0001, scratch_dir):
    store = f"{scratch_dir}/snapshots"
    before = snapshots.snapshot_load(spark, sf0001, store).collect()
    day = dt.date(2026, 3, 12)
    table = spark.read.parquet(f"{store}/members").where(F.col("day") == day)
    rows = sorted(map(repr, table.collect()))
    assert rows
    snapshots.carry_forward(spark, sf0001, store, "members", day)
    again = spark.read.parquet(f"{store}/members").where(F.col("day") == day)
    assert sorted(map(repr, again.collect())) == rows
    assert len(before) == 3 * len({r.day for r in before})
