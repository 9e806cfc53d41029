"""Date-range dashboard jobs over the daily summaries of their days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import seconds_between

from marketlens.jobs.model import DASHBOARD_RANGE, RangeSummaries
from marketlens.plans import dashboards as B


def overview(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Amount, lines, buyers, income, traffic, new buyers and refunds per shop."""
    m = RangeSummaries(spark, root, *rng)
    return B.overview(m.deal_summary, m.visit_summary, m.refund_summary, m.trajectory, *rng)


def trade_summary(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Daily trade trend per shop with refunds and freight."""
    m = RangeSummaries(spark, root, *rng)
    return B.trade_summary(m.deal_summary, m.refund_summary, m.freight_summary, *rng)


def refund_share(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Refunded amount and its share of the requested amount per shop."""
    return B.refund_share(RangeSummaries(spark, root, *rng).refund_summary, *rng)


def product_sales_refunds(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Settled quantity, paid and refunded amount per shop and SKU."""
    m = RangeSummaries(spark, root, *rng)
    return B.product_sales_refunds(m.sku_summary, m.refund_summary, *rng)


def income_mix(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Wholesale and retail income per shop with shares of all income."""
    return B.income_mix(RangeSummaries(spark, root, *rng).deal_summary, *rng)


def new_vs_returning(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """New and returning paying buyers per shop."""
    m = RangeSummaries(spark, root, *rng)
    return B.new_vs_returning(m.deal_summary, m.trajectory, *rng)


def top_buyers(spark: SparkSession, root: str, rng=DASHBOARD_RANGE, n: int = 10) -> DataFrame:
    """Each shop's biggest buyers per channel view."""
    return B.top_buyers(RangeSummaries(spark, root, *rng).deal_summary, *rng, n=n)


def trade_funnel(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Daily trade funnel per shop."""
    m = RangeSummaries(spark, root, *rng)
    return B.trade_funnel(m.deal_summary, m.visit_summary, *rng)


def traffic_trend(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Daily traffic trend per shop with conversion."""
    m = RangeSummaries(spark, root, *rng)
    return B.traffic_trend(m.click_fact, m.deal_summary, *rng)


def wholesale_summary(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Wholesale sales and refunds per shop."""
    m = RangeSummaries(spark, root, *rng)
    return B.wholesale_summary(m.deal_summary, m.refund_summary, *rng)


def retail_summary(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Retail sales, refunds and H5 traffic per shop."""
    m = RangeSummaries(spark, root, *rng)
    return B.retail_summary(m.deal_summary, m.refund_summary, m.visit_summary, *rng)


def sku_detail(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Per shop and SKU: traffic and settled sales."""
    m = RangeSummaries(spark, root, *rng)
    return B.sku_detail(m.sku_summary, m.deal_summary, m.visit_summary, *rng)


def sku_sales_trend(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Per shop, SKU and day: paid amount, visitors and settled buyers per visitor."""
    m = RangeSummaries(spark, root, *rng)
    return B.sku_sales_trend(m.sku_summary, m.deal_summary, m.visit_summary, *rng)


def trade_board(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Per shop, view and day: buyers, orders, amounts."""
    return B.trade_board(RangeSummaries(spark, root, *rng).deal_summary, *rng)


def refund_reason_board(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Per shop, view, day and reason: refunds and shares of the day."""
    return B.refund_reason_board(RangeSummaries(spark, root, *rng).refund_summary, *rng)


def refund_sku_board(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Per shop, view, day and SKU: refunds beside ordered amount."""
    m = RangeSummaries(spark, root, *rng)
    return B.refund_sku_board(m.refund_summary, m.sku_summary, *rng)


def product_funnel(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Daily product funnel per shop."""
    m = RangeSummaries(spark, root, *rng)
    return B.product_funnel(m.item_history, m.click_fact, m.sku_summary, *rng)


def top_products(spark: SparkSession, root: str, rng=DASHBOARD_RANGE, n: int = 10) -> DataFrame:
    """Each shop's top paid (day, SKU) rows."""
    return B.top_products(RangeSummaries(spark, root, *rng).deal_summary, *rng, n=n)


def purchases_by(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Wholesale purchases per buying shop by SKU and supplier."""
    return B.purchases_by(RangeSummaries(spark, root, *rng).deal_summary, *rng)


def group_buy_board(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Per group-leader shop and day: group-buy sales and refunds."""
    m = RangeSummaries(spark, root, *rng)
    return B.group_buy_board(m.deal_summary, m.refund_summary, *rng)


def approx_range_visitors(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Estimated distinct visitors per shop over a range, from daily sketches."""
    return B.approx_range_visitors(B.visitor_sketches(RangeSummaries(spark, root, *rng).click_fact), *rng)


def approx_range_buyers(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Estimated distinct paying buyers per shop and view over a range, from daily sketches."""
    return B.approx_range_buyers(B.buyer_sketches(RangeSummaries(spark, root, *rng).deal_summary), *rng)


def customer_overview(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Ordering, settled, new and returning buyers with shares and paid amount per buyer, per shop and view."""
    return B.customer_overview(RangeSummaries(spark, root, None, rng[1]).deal_summary, *rng)


def customer_mix(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Settled buyers and amount of new against returning buyers, per shop and view."""
    return B.customer_mix(RangeSummaries(spark, root, None, rng[1]).deal_summary, *rng)


def traffic_board(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Daily H5 dwell, views and ordering buyers per visitor, per shop."""
    m = RangeSummaries(spark, root, *rng)
    return B.traffic_board(m.visit_summary, m.deal_summary, *rng)


def sku_traffic_trend(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Daily visitors, exits and product-page dwell per visitor, per shop and SKU."""
    return B.sku_traffic_trend(RangeSummaries(spark, root, *rng).click_fact, *rng)


def sku_source_mix(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Views and visitors per traffic source beside each SKU's paid sales."""
    m = RangeSummaries(spark, root, *rng)
    return B.sku_source_mix(m.visit_summary, m.sku_summary, *rng)


def refund_board(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Daily settled lines, handling minutes, refunds and refund rate per shop and view."""
    m = RangeSummaries(spark, root, *rng)
    req = m.refunds.select(
        F.col("id").alias("refund_id"),
        (seconds_between(F.coalesce(F.col("modify_time"), F.col("create_time")), F.col("create_time")) / 60.0).alias(
            "minutes"
        ),
    )
    ok = m.refund_fact.where(F.col("refund_status") == 6).select(
        "refund_id", "shop_id", "group_leader_shop_id", "channel", F.col("refund_day").alias("day")
    ).distinct()
    views = F.array(
        F.struct(F.lit("ALL").alias("tag"), F.col("shop_id").alias("shop")),
        F.when(F.col("channel").isin("TC", "TB"), F.struct(F.col("channel").alias("tag"), F.col("shop_id").alias("shop"))),
        F.when(F.col("channel") == "TG", F.struct(F.lit("TG").alias("tag"), F.col("group_leader_shop_id").alias("shop"))),
    )
    handling = ok.join(req, "refund_id", "left").select(
        F.explode(F.filter(views, lambda v: v.isNotNull())).alias("_v"), "day", "minutes"
    ).select(F.col("_v.shop").alias("shop_id"), F.col("_v.tag").alias("tag"), "day", "minutes")
    return B.refund_board(m.deal_summary, m.refund_summary, handling, *rng)


def product_trend(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Daily listed items, paid SKUs and buyers, quantities and net amount per shop."""
    m = RangeSummaries(spark, root, *rng)
    return B.product_trend(
        m.item_history, m.click_fact, m.sku_summary, m.deal_summary, m.refund_summary, m.freight_summary, *rng
    )


def stock_flow_board(spark: SparkSession, root: str, rng=DASHBOARD_RANGE) -> DataFrame:
    """Daily quantity shipped out and returned in per shop, by item name and warehouse name."""
    m = RangeSummaries(spark, root, *rng)
    return B.stock_flow_board(m.shipped_lines, m.bills, *rng)
