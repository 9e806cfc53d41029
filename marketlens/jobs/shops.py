"""Shop jobs over deliveries, stock, members and followers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.model import DASHBOARD_RANGE, REPORT_WINDOW, Model
from marketlens.plans import baskets, refund_flow
from marketlens.plans import shops as S
from marketlens.plans import stock_ledger as ledger
from marketlens.session import scratch_path
from marketlens.sources.sinks import overwrite_partitions


def province_sales(spark: SparkSession, root: str, window=REPORT_WINDOW) -> DataFrame:
    """Settled buyers, order total and share per shop, channel and delivery province."""
    m = Model(spark, root)
    return S.province_sales(m.orders, m.x.order_deliveries, *window)


def pickup_report(spark: SparkSession, root: str, window=REPORT_WINDOW) -> DataFrame:
    """Pickup points, lines, amount and income of collected orders per shop."""
    m = Model(spark, root, lines_created=window)
    return S.pickup_report(m.lines_v1, m.ship_v1, m.x.order_deliveries, *window)


def stock_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Remaining stock quantity and value per shop by SKU code, warehouse and brand."""
    return S.stock_value_report(Model(spark, root).x.stock_lots)


def member_snapshot(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Every member of every shop with grade, first creation time and direction of the latest change."""
    return S.member_snapshot(Model(spark, root).x.shop_members, day)


def membership_summary(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Members, followers and client stores per shop and day."""
    m = Model(spark, root)
    return S.membership_summary(m.x.shop_members, m.x.shop_links, m.click_fact, *rng)


def refund_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    """How long refund requests stay in each status, and in all, per shop."""
    return refund_flow.refund_bottlenecks(Model(spark, root).x.refund_requests)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of items in the same paid order, with confidence and lift, per shop."""
    m = Model(spark, root)
    return baskets.bought_together(m.orders, m.lines)


def stock_ledger(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Quantity in, out and left per day, by SKU and warehouse, stored by day in ``table`` (default: a scratch folder)."""
    x = Model(spark, root).x
    table = table or scratch_path(spark, "stock-ledger")
    rows = ledger.stock_ledger(x.stock_lots, x.outbound_bills, x.outbound_bill_lines)
    overwrite_partitions(rows, table, ["day"])
    return spark.read.schema(rows.schema).parquet(table).select(*rows.columns)
