"""Dashboards read only rows that can reach their days, with the results of a full read."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.jobs import dashboards as J
from marketlens.jobs.model import RangeSummaries, SummaryModel
from marketlens.sources.tables import Extracts

SHORT = (dt.date(2026, 3, 9), dt.date(2026, 3, 12))
BOARDS = [
    "overview", "trade_summary", "refund_share", "product_sales_refunds", "new_vs_returning", "trade_board",
    "refund_sku_board", "product_funnel", "purchases_by", "group_buy_board", "customer_overview", "customer_mix",
    "refund_board", "product_trend", "stock_flow_board",
]


class WholeRead(SummaryModel):
    """The same summaries from every extract row."""

    def __init__(self, spark, root, start, end):
        super().__init__(spark, root)

    @property
    def shipped_lines(self):
        return self.bill_lines


@pytest.fixture()
def whole_plan_text(spark):
    """Plans name every pushed filter instead of the first few."""
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize("board", BOARDS)
def test_board_equals_a_full_read(spark, sf001, monkeypatch, board):
    ranged = getattr(J, board)(spark, sf001, rng=SHORT)
    monkeypatch.setattr(J, "RangeSummaries", WholeRead)
    whole = getattr(J, board)(spark, sf001, rng=SHORT)
    rows = ranged.collect()
    assert rows
    assert sorted(map(repr, rows)) == sorted(map(repr, whole.collect()))


@pytest.mark.parametrize("board", ["overview", "trade_board"])
def test_every_order_table_scan_is_limited_by_creation_time(spark, sf001, whole_plan_text, board):
    plan = getattr(J, board)(spark, sf001, rng=SHORT)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "create_time" in line]
    assert scans
    for scan in scans:
        pushed = scan.split("PushedFilters:")[1]
        assert "GreaterThanOrEqual(create_time" in pushed or "LessThan(create_time" in pushed, scan


def test_an_order_keeps_lines_added_after_the_range(spark, tmp_path, sf0001):
    """Made-up times: one order's lines are moved ten days past the end of the range."""
    x = Extracts(spark, sf0001)
    root = str(tmp_path / "late")
    order = x.trade_orders.where("parent_order_id <> 0 and to_date(create_time) = date'2026-03-10'").join(
        x.trade_order_lines.select("order_id"), "order_id", "left_semi"
    ).agg(F.min("order_id")).first()[0]
    late = F.col("create_time") + F.expr("interval 10 days")
    for name in ("trade_orders", "refund_requests"):
        x.read(name).write.parquet(f"{root}/{name}.parquet")
    x.trade_order_lines.withColumn(
        "create_time", F.when(F.col("order_id") == order, late).otherwise(F.col("create_time"))
    ).withColumn("dt", F.greatest("dt", F.to_date("create_time"))).write.parquet(f"{root}/trade_order_lines.parquet")
    got = RangeSummaries(spark, root, *SHORT).order_fact.where(F.col("order_id") == order)
    assert got.where("line_id is not null").count() > 0
