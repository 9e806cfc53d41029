"""Detail-layer jobs: wide facts, dimensions and the click fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.model import Model
from marketlens.plans import clicks as C
from marketlens.plans import facts as FX


def order_fact(spark: SparkSession, root: str) -> DataFrame:
    """Each current child-order line with order, channel, buyer and refund state; line-less orders kept."""
    return Model(spark, root).order_fact.select(*FX.ORDER_FACT_COLUMNS)


def shipment_fact(spark: SparkSession, root: str) -> DataFrame:
    """Shipped lines of current non-retail child orders with shipment quantity, price and line cost."""
    return Model(spark, root).shipment_fact


def refund_fact(spark: SparkSession, root: str) -> DataFrame:
    """Each refund line with its current request state, reason and the order's channel."""
    return Model(spark, root).refund_fact


def order_lines_v1(spark: SparkSession, root: str) -> DataFrame:
    """First-generation line fact: list-price amount, profit, settled flag and channel per line."""
    return Model(spark, root).lines_v1.select(*FX.ORDER_LINES_V1_COLUMNS)


def shipment_lines_v1(spark: SparkSession, root: str) -> DataFrame:
    """Every current shipment line with its bill's shop, type and return flag."""
    return Model(spark, root).ship_v1


def item_dim(spark: SparkSession, root: str) -> DataFrame:
    """Current item dimension with leaf category name and listing time."""
    m = Model(spark, root)
    return FX.item_dim(m.items, m.x.goods_categories)


def sku_dim(spark: SparkSession, root: str) -> DataFrame:
    """Every SKU ever ordered with its item, category, latest picture, list price and cost."""
    m = Model(spark, root)
    return FX.sku_dim(m.x.trade_order_lines, m.items, m.x.goods_categories)


def category_paths(spark: SparkSession, root: str) -> DataFrame:
    """Leaf categories with their middle and top categories and the joined path."""
    return Model(spark, root).category_paths


def click_fact(spark: SparkSession, root: str) -> DataFrame:
    """Clean click fact from raw tracking lines, with visitor, page source and type, province and city."""
    return Model(spark, root).click_fact


def geolocate_ips(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct visitor IP text in the tracking log with its range location."""
    m = Model(spark, root)
    return C.geolocate_ips(m.x.click_log, m.x.ip_ranges)
