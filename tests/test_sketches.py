"""Estimated distinct counts: accuracy bound and merge equals one pass."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.jobs.model import DASHBOARD_RANGE, SummaryModel
from marketlens.operators.sketches import DEFAULT_LG_K, merged_estimate
from marketlens.plans import dashboards as B


def test_visitor_estimate_within_bound_and_merge_equals_one_pass(spark, sf001):
    m = SummaryModel(spark, sf001)
    start, end = DASHBOARD_RANGE
    clicks = m.click_fact.where(F.col("day").between(F.lit(start), F.lit(end)))
    est = B.approx_range_visitors(B.visitor_sketches(m.click_fact), start, end)
    exact = clicks.groupBy("shop_id").agg(F.count_distinct("visitor").alias("exact"), F.count(F.lit(1)).alias("pv_exact"))
    j = est.join(exact, "shop_id", "full").collect()
    for r in j:
        assert r.pv == r.pv_exact
        bound = 2 if r.exact < 40 else 0.05 * r.exact
        assert abs(r.visitors_estimate - r.exact) <= bound
    one_pass = merged_estimate(
        clicks.groupBy("shop_id").agg(F.hll_sketch_agg("visitor", DEFAULT_LG_K).alias("sketch")), ["shop_id"]
    )
    merged = {r.shop_id: r.visitors_estimate for r in est.collect()}
    for r in one_pass.collect():
        assert merged[r.shop_id] == r.estimate


def test_buyer_estimate_within_bound(spark, sf001):
    m = SummaryModel(spark, sf001)
    start, end = dt.date(2026, 3, 5), dt.date(2026, 3, 25)
    est = B.approx_range_buyers(B.buyer_sketches(m.deal_summary), start, end)
    d = m.deal_summary.where(
        (F.col("paid") == 2) & F.col("buyer_id").isNotNull() & F.col("day").between(F.lit(start), F.lit(end))
    )
    exact = d.groupBy("shop_id", "tag").agg(F.count_distinct("buyer_id").alias("exact"), F.sum("paid_amount").alias("pa"))
    for r in est.join(exact, ["shop_id", "tag"], "full").collect():
        bound = 2 if r.exact < 40 else 0.05 * r.exact
        assert abs(r.buyers_estimate - r.exact) <= bound
        assert r.paid_amount == r.pa


def test_merge_equals_one_pass_at_large_counts(spark):
    # Made-up visitors: 300,000 ids spread over ten days, many seen on several days.
    rows = spark.range(600_000).select(
        F.lit(1).alias("shop_id"),
        (F.col("id") % 10).alias("day"),
        (F.col("id") % 300_000).cast("string").alias("visitor"),
    )
    daily = rows.groupBy("shop_id", "day").agg(F.hll_sketch_agg("visitor", DEFAULT_LG_K).alias("sketch"))
    merged = merged_estimate(daily, ["shop_id"]).collect()[0].estimate
    one = merged_estimate(
        rows.groupBy("shop_id").agg(F.hll_sketch_agg("visitor", DEFAULT_LG_K).alias("sketch")), ["shop_id"]
    ).collect()[0].estimate
    assert merged == one
    assert abs(merged - 300_000) <= 0.05 * 300_000
