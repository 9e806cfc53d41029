"""Laws of the versioned histories."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.history import build_history, public_columns
from marketlens.plans.history import SPECS, merge_history_day
from marketlens.sources.tables import Extracts


def _check_laws(h, key):
    w = Window.partitionBy(key).orderBy("valid_from")
    gaps = h.withColumn("_next", F.lead("valid_from").over(w)).where(
        F.col("_next").isNotNull() & (F.date_add("valid_to", 1) != F.col("_next"))
    )
    assert gaps.count() == 0
    assert h.where(F.col("valid_to") < F.col("valid_from")).count() == 0
    open_per_key = h.groupBy(key).agg(F.count_if(F.col("valid_to") == F.lit("9999-12-31").cast("date")).alias("n"))
    assert open_per_key.where("n != 1").count() == 0


def test_every_history_keeps_its_laws(spark, sf001):
    x = Extracts(spark, sf001)
    for table, spec in SPECS.items():
        _check_laws(build_history(x.read(table), spec), spec.key)


def test_day_by_day_merge_equals_one_load_and_rerun_is_stable(spark, sf0001, scratch_dir):
    x = Extracts(spark, sf0001)
    spec = SPECS["trade_orders"]
    orders = x.trade_orders
    days = sorted(r.dt for r in orders.select("dt").distinct().collect())
    path = os.path.join(scratch_dir, "order_history")
    for d in days:
        merge_history_day(spark, path, orders.where(F.col("dt") == d), spec)
    merge_history_day(spark, path, orders.where(F.col("dt") == days[len(days) // 2]), spec)
    stored = public_columns(spark.read.parquet(path), spec)
    expected = public_columns(build_history(orders, spec), spec)
    cols = expected.columns
    assert stored.select(cols).exceptAll(expected).count() == 0
    assert expected.exceptAll(stored.select(cols)).count() == 0


def test_every_history_refreshes_day_by_day(spark, sf0001, scratch_dir):
    from marketlens.jobs.warehouse import load_histories, refresh_histories

    x = Extracts(spark, sf0001)
    days = sorted(r.dt for r in x.trade_orders.select("dt").distinct().collect())
    cut, later = days[len(days) // 2], days[len(days) // 2 + 1: len(days) // 2 + 3]
    wh = os.path.join(scratch_dir, "wh")
    load_histories(spark, sf0001, wh, until=cut)
    for d in later:
        refresh_histories(spark, sf0001, wh, d)
    for table, spec in SPECS.items():
        upto = x.read(table).where(F.col("dt") <= F.lit(later[-1]))
        expected = public_columns(build_history(upto, spec), spec)
        stored = public_columns(spark.read.parquet(os.path.join(wh, "history", table)), spec)
        assert stored.exceptAll(expected).count() == 0, table
        assert expected.exceptAll(stored).count() == 0, table
