"""Limiting order lines to the window at the scan changes no windowed report."""

from __future__ import annotations

from marketlens.jobs import reports as J
from marketlens.jobs.model import REPORT_WINDOW, Model
from marketlens.plans import reports as R


def test_windowed_scan_matches_full_scan(spark, sf001):
    full = Model(spark, sf001)
    w = REPORT_WINDOW
    pairs = [
        (J.top_customers(spark, sf001), R.top_customers(full.lines_v1, *w)),
        (J.product_overview(spark, sf001), R.product_overview(full.items, full.lines_v1, *w)),
        (J.purchase_report(spark, sf001), R.purchase_report(full.lines_v1, *w)),
        (J.deal_report(spark, sf001), R.deal_report(full.lines_v1, full.ship_v1, *R.period_window(w[1], "week")[:2])),
    ]
    for narrowed, whole in pairs:
        assert narrowed.exceptAll(whole).count() == 0
        assert whole.exceptAll(narrowed).count() == 0
