"""Dashboards over published summaries equal dashboards built from the extracts, and prune days."""

from __future__ import annotations

import contextlib
import io
import os

from marketlens.jobs.model import DASHBOARD_RANGE, SummaryModel
from marketlens.jobs.warehouse import StoredSummaries, publish
from marketlens.plans import dashboards as B


def test_stored_summaries_give_the_same_dashboards(spark, sf001, scratch_dir):
    wh = os.path.join(scratch_dir, "warehouse")
    publish(spark, sf001, wh)
    live = SummaryModel(spark, sf001)
    stored = StoredSummaries(spark, wh)
    start, end = DASHBOARD_RANGE
    pairs = [
        (B.overview(stored.deal_summary, stored.visit_summary, stored.refund_summary, stored.trajectory, start, end),
         B.overview(live.deal_summary, live.visit_summary, live.refund_summary, live.trajectory, start, end)),
        (B.trade_summary(stored.deal_summary, stored.refund_summary, stored.freight_summary, start, end),
         B.trade_summary(live.deal_summary, live.refund_summary, live.freight_summary, start, end)),
        (B.product_funnel(stored.item_history, stored.click_fact, stored.sku_summary, start, end),
         B.product_funnel(live.item_history, live.click_fact, live.sku_summary, start, end)),
    ]
    for a, b in pairs:
        assert a.exceptAll(b.select(a.columns)).count() == 0
        assert b.select(a.columns).exceptAll(a).count() == 0
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        B.trade_board(stored.deal_summary, start, end).explain()
    assert "PartitionFilters: [isnotnull(day" in out.getvalue()


def test_report_periods_replace_their_rows(spark, sf0001, scratch_dir):
    import datetime as dt

    from marketlens.jobs import reports as RJ
    from marketlens.jobs.warehouse import PERIOD_REPORTS, publish_reports

    out = os.path.join(scratch_dir, "reports")
    day = dt.date(2026, 3, 20)
    publish_reports(spark, sf0001, out, day, "week")
    publish_reports(spark, sf0001, out, day, "week")
    publish_reports(spark, sf0001, out, day, "month")
    stored = spark.read.parquet(os.path.join(out, "top_customers"))
    week = stored.where("period = 'week'").drop("period", "period_label")
    direct = RJ.top_customers(spark, sf0001, window=(dt.date(2026, 3, 13), day))
    assert week.exceptAll(direct.select(week.columns)).count() == 0
    assert direct.select(week.columns).exceptAll(week).count() == 0
    labels = {(r.period, r.period_label) for r in stored.select("period", "period_label").distinct().collect()}
    assert labels == {("week", day), ("month", dt.date(2026, 3, 1))}
    assert len(os.listdir(out)) == len(PERIOD_REPORTS) + 1
