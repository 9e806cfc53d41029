"""The night's reports equal the reports run alone, and a rerun replaces them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marketlens.jobs import reports
from marketlens.jobs.nightly import CONTROL_MEASURES, nightly_shop_reports
from marketlens.sources.sinks import write_report


def test_week_equals_single_reports(spark, sf0001, scratch_dir):
    rows = nightly_shop_reports(spark, sf0001, reports_dir=scratch_dir).collect()
    assert len(rows) == 3 * len(CONTROL_MEASURES)
    week = {r.report: (r.row_count, r.control_total) for r in rows if r.period == "week"}
    for name, measure in CONTROL_MEASURES.items():
        alone = getattr(reports, name)(spark, sf0001)
        total = alone.agg(F.count("*"), F.coalesce(F.sum(F.expr(measure)), F.lit(0))).first()
        assert week[name] == tuple(total), name


def test_empty_rerun_clears_the_period(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    df = spark.createDataFrame([(1, 10)], "shop_id bigint, n bigint")
    write_report(df, path, "week", dt.date(2026, 3, 20))
    write_report(df, path, "day", dt.date(2026, 3, 20))
    write_report(df.where("n > 10"), path, "week", dt.date(2026, 3, 20))
    assert [r.period for r in spark.read.parquet(path).collect()] == ["day"]
