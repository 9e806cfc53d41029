"""Nightly shop report jobs over a reporting window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.model import REPORT_DAY, REPORT_WINDOW, Model
from marketlens.plans import reports as R


def deal_report(spark: SparkSession, root: str, day=REPORT_DAY, period: str = "week") -> DataFrame:
    """Settled and ordered sales for retail, wholesale and all, for the period ending on ``day``."""
    start, end, _ = R.period_window(day, period)
    m = Model(spark, root, lines_created=(start, end))
    return R.deal_report(m.lines_v1, m.ship_v1, start, end)


def refund_reasons(spark: SparkSession, root: str, window=REPORT_WINDOW) -> DataFrame:
    """Refund requests, successes and amounts per shop and reason, with shares of the shop."""
    return R.refund_reasons(Model(spark, root).refund_fact, *window)


def refund_skus(spark: SparkSession, root: str, window=REPORT_WINDOW) -> DataFrame:
    """Refunds per shop and SKU beside paid sales: refund rate and reason spread."""
    m = Model(spark, root, lines_created=window)
    return R.refund_skus(m.refund_fact, m.lines_v1, *window)


def customer_report(spark: SparkSession, root: str, window=REPORT_WINDOW) -> DataFrame:
    """Paying buyers split into new and returning, with settled amounts and spend per buyer."""
    return R.customer_report(Model(spark, root).lines_v1, *window)


def top_customers(spark: SparkSession, root: str, window=REPORT_WINDOW, n: int = 10) -> DataFrame:
    """Each shop's biggest buyers by settled amount, per channel and overall."""
    return R.top_customers(Model(spark, root, lines_created=window).lines_v1, *window, n=n)


def product_overview(spark: SparkSession, root: str, window=REPORT_WINDOW) -> DataFrame:
    """Per shop: listed items, SKUs sold, buyers, orders and quantities."""
    m = Model(spark, root, lines_created=window)
    return R.product_overview(m.items, m.lines_v1, *window)


def top_products_by_sales(spark: SparkSession, root: str, window=REPORT_WINDOW, n: int = 10) -> DataFrame:
    """Each shop's best-selling product names with share of the shop's settled amount."""
    return R.top_products_by_sales(Model(spark, root, lines_created=window).lines_v1, *window, n=n)


def top_products_by_profit(spark: SparkSession, root: str, window=REPORT_WINDOW, n: int = 10) -> DataFrame:
    """Each shop's most profitable product names with share of the shop's profit."""
    return R.top_products_by_profit(Model(spark, root, lines_created=window).lines_v1, *window, n=n)


def purchase_report(spark: SparkSession, root: str, window=REPORT_WINDOW) -> DataFrame:
    """Purchases per buying shop by SKU, supplier and leaf category."""
    return R.purchase_report(Model(spark, root, lines_created=window).lines_v1, *window)


def sku_units(spark: SparkSession, root: str) -> DataFrame:
    """Ordered quantity per shop and SKU over all days, paid or not."""
    return R.sku_units(Model(spark, root).lines)


def newest_items(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each shop's newest items from its current catalogue."""
    return R.newest_items(Model(spark, root).items, n=n)


def sku_traffic(spark: SparkSession, root: str, window=REPORT_WINDOW) -> DataFrame:
    """Per shop and SKU, by source and overall: PV, UV, dwell per UV and exit rate."""
    return R.sku_traffic(Model(spark, root).click_fact, *window)


def sku_report(spark: SparkSession, root: str, window=REPORT_WINDOW) -> DataFrame:
    """Per shop and SKU, by order source and overall: paid sales beside traffic."""
    m = Model(spark, root, lines_created=window)
    return R.sku_report(m.lines_v1, R.sku_traffic(m.click_fact, *window), *window)


def traffic_report(spark: SparkSession, root: str, window=REPORT_WINDOW, pc_orders: bool = True) -> DataFrame:
    """Per shop, by source and overall: views, visitors, bounce, dwell and buyer conversion."""
    m = Model(spark, root, lines_created=window)
    return R.traffic_report(m.click_fact, m.lines_v1, *window, pc_orders=pc_orders)


def visitor_last_event(spark: SparkSession, root: str) -> DataFrame:
    """The latest click of each visitor on each SKU of each shop."""
    return R.visitor_last_event(Model(spark, root).click_fact)


def refund_report(spark: SparkSession, root: str, window=REPORT_WINDOW) -> DataFrame:
    """Refund handling minutes, refunded amount, successes and refund rate per shop and channel."""
    m = Model(spark, root)
    return R.refund_report(m.refund_fact, m.refunds, m.lines_v1, m.ship_v1, *window)


def stock_flow_report(spark: SparkSession, root: str, window=REPORT_WINDOW) -> DataFrame:
    """Quantity shipped out and returned in per shop, by SKU and by warehouse."""
    m = Model(spark, root, lines_created=window)
    return R.stock_flow_report(m.ship_v1, m.bills, *window)
