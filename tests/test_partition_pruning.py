"""Period scans read only the day partitions of their window."""

from __future__ import annotations

import contextlib
import io
import os

from marketlens.jobs.history import scan_period
from marketlens.sources.tables import Extracts


def test_scan_period_prunes_day_partitions(spark, sf0001, scratch_dir):
    root = os.path.join(scratch_dir, "by-day")
    Extracts(spark, sf0001).trade_order_lines.write.partitionBy("dt").parquet(os.path.join(root, "trade_order_lines.parquet"))
    df = scan_period(spark, root)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert plan.count("PartitionFilters: [isnotnull(dt") == 3
    flat = scan_period(spark, sf0001)
    assert df.exceptAll(flat.select(df.columns)).count() == 0 and flat.select(df.columns).exceptAll(df).count() == 0
