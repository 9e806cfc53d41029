"""Platform report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.model import Model
from marketlens.plans import platform as P


def product_catalog_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every current item with its category path, status and settled sales."""
    m = Model(spark, root)
    return P.product_catalog_sales(m.items, m.category_paths, m.lines_v1)


def sku_payment_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU: orders, amounts, paid orders and paying buyers per order."""
    return P.sku_payment_funnel(Model(spark, root).lines_v1)


def platform_totals(spark: SparkSession, root: str) -> DataFrame:
    """One-row platform totals."""
    return P.platform_totals(Model(spark, root).lines_v1)


def orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Current child orders per status with its label."""
    return P.orders_by_status(Model(spark, root).orders)


def payments_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Paid child orders per hour of payment."""
    return P.payments_by_hour(Model(spark, root).orders)


def payments_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Each order source's share of paid child orders."""
    return P.payments_by_source(Model(spark, root).orders)


def orders_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """Paid child orders per shop and industry."""
    m = Model(spark, root)
    return P.orders_by_industry(m.orders, m.x.shop_profiles)


def shop_refund_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Settled revenue, pending and refunded amounts per shop with refunds."""
    m = Model(spark, root)
    return P.shop_refund_exposure(m.refunds, m.lines_v1)


def top_shops(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The shops with the highest settled revenue."""
    return P.top_shops(Model(spark, root).lines_v1, n=n)


def shop_census(spark: SparkSession, root: str) -> DataFrame:
    """One-row census of shops."""
    return P.shop_census(Model(spark, root).x.shop_profiles)


def shops_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Shop-item rows and shops per top category."""
    m = Model(spark, root)
    return P.shops_by_category(m.items, m.category_paths, m.x.shop_profiles)


def shops_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """Shops per industry."""
    return P.shops_by_industry(Model(spark, root).x.shop_profiles)


def shops_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Shops per province."""
    return P.shops_by_province(Model(spark, root).x.shop_profiles)


def shop_assortment(spark: SparkSession, root: str) -> DataFrame:
    """Per shop: items, listed items and paid SKUs."""
    m = Model(spark, root)
    return P.shop_assortment(m.items, m.lines_v1)


def platform_assortment(spark: SparkSession, root: str) -> DataFrame:
    """One-row platform assortment."""
    m = Model(spark, root)
    return P.platform_assortment(m.items, m.lines_v1)


def items_by_category_level(spark: SparkSession, root: str) -> DataFrame:
    """Distinct current items per category at each level."""
    m = Model(spark, root)
    return P.items_by_category_level(m.items, m.category_paths)


def category_census(spark: SparkSession, root: str) -> DataFrame:
    """Number of categories at each level."""
    return P.category_census(Model(spark, root).x.goods_categories)


def shop_category_census(spark: SparkSession, root: str) -> DataFrame:
    """Per shop: distinct top and middle categories and leaf item rows."""
    m = Model(spark, root)
    return P.shop_category_census(m.items, m.category_paths)
