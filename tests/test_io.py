"""Sources and sinks: landed days, schema evolution, period replacement, paging, feed loading."""

from __future__ import annotations

import datetime as dt
import os
from marketlens.sources.logs import read_landed_days
from marketlens.sources.sinks import read_evolving, write_report


def test_landed_days_skip_missing(spark, scratch_dir):
    base = os.path.join(scratch_dir, "landing")
    rows = spark.createDataFrame(
        [(dt.date(2026, 3, 1), '{"a":1}'), (dt.date(2026, 3, 1), '{"a":2}'), (dt.date(2026, 3, 3), '{"b":1}')],
        "arrival_day date, payload string",
    )
    rows.write.partitionBy("arrival_day").text(base)
    got = read_landed_days(spark, base, [dt.date(2026, 3, d) for d in (1, 2, 3)])
    assert sorted((r.arrival_day.day, r.payload) for r in got.collect()) == [(1, '{"a":1}'), (1, '{"a":2}'), (3, '{"b":1}')]
    assert read_landed_days(spark, base, [dt.date(2026, 3, 9)]).count() == 0


def test_old_partitions_stay_readable_after_columns_change(spark, scratch_dir):
    path = os.path.join(scratch_dir, "evolving")
    spark.createDataFrame([(1, "x", 1)], "id bigint, gone string, dt int").write.partitionBy("dt").parquet(path)
    spark.createDataFrame([(2, 5.0, 2)], "id bigint, added double, dt int").write.mode("append").partitionBy("dt").parquet(path)
    got = {r.id: r.added for r in read_evolving(spark, path, "id bigint, added double, dt int").collect()}
    assert got == {1: None, 2: 5.0}
    assert set(read_evolving(spark, path).columns) == {"id", "gone", "added", "dt"}


def test_report_rerun_replaces_its_period(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    df = spark.createDataFrame([(1, 10)], "shop_id bigint, n bigint")
    write_report(df, path, "week", dt.date(2026, 3, 20))
    write_report(df, path, "week", dt.date(2026, 3, 20))
    write_report(df, path, "day", dt.date(2026, 3, 20))
    got = spark.read.parquet(path).groupBy("period").count().collect()
    assert {r.period: r["count"] for r in got} == {"week": 1, "day": 1}
