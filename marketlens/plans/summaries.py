"""Daily summaries that the date-range dashboards read.

Summaries keep buyer, visitor and order ids in their grain, so any range of
days can still count distinct buyers and visitors exactly.  Channel views
(ALL, TC, TG, TB) are produced by tagging rows with ``explode`` and one
``groupBy``, instead of one scan per view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import blank, channel_v2, money, seconds_between, to_money_sum, to_qty_sum

DEAL_GRAIN = ["day", "tag", "shop_id", "buyer_id", "sku_id", "order_id", "paid", "is_settled", "po_flag"]
BUYER_GRAIN = [column for column in DEAL_GRAIN if column not in ("sku_id", "order_id")]


def _first_line_of_order(df: DataFrame) -> DataFrame:
    """Flag the row with the lowest line id of each order (for once-per-order amounts)."""
    first = F.min("line_id").over(Window.partitionBy("order_id"))
    return df.withColumn("_is_first", F.col("line_id") == first)


def sales_rows(
    order_fact: DataFrame,
    shipment_fact: DataFrame,
    group_buy_under_leader: bool = True,
    commission_needs_payment: bool = True,
) -> DataFrame:
    """Order and shipment rows tagged with every channel view they count in.

    ALL and TC rows stay under the selling shop; TG rows go to the group
    leader's shop (or stay with the seller) and earn the order's commission
    once; TB rows are shipment lines under the shipping shop, settled unless
    the bill is a return.
    """
    o = _first_line_of_order(order_fact.where(F.col("line_id").isNotNull()))
    settled = F.coalesce((F.col("paid") == 2) & (F.col("refund_flag") == 0), F.lit(False))
    commission = F.when(F.col("_is_first"), F.col("group_purchase_commission"))
    if commission_needs_payment:
        commission = F.when(F.col("paid") == 2, commission)
    tg_shop = F.col("group_leader_shop_id") if group_buy_under_leader else F.col("shop_id")
    view = F.array(
        F.struct(F.lit("ALL").alias("tag"), F.col("shop_id").alias("shop"), F.col("income").alias("inc")),
        F.when(
            F.col("channel") == "TC",
            F.struct(F.lit("TC").alias("tag"), F.col("shop_id").alias("shop"), F.col("income").alias("inc")),
        ),
        F.when(
            F.col("channel") == "TG",
            F.struct(F.lit("TG").alias("tag"), tg_shop.alias("shop"), commission.cast("decimal(18,2)").alias("inc")),
        ),
    )
    orders = o.select(
        F.col("order_day").alias("day"), "buyer_id", "sku_id", "order_id", "paid",
        settled.alias("is_settled"), "po_flag", "line_id",
        F.col("num").cast("decimal(24,8)").alias("qty"), "amount", F.col("payment_price").alias("price"),
        F.explode(F.filter(view, lambda v: v.isNotNull())).alias("_v"),
    ).select(
        "day", F.col("_v.tag").alias("tag"), F.col("_v.shop").alias("shop_id"), "buyer_id", "sku_id",
        "order_id", "paid", "is_settled", "po_flag", "qty", "amount", F.col("_v.inc").alias("income"), "price",
    )
    ships = shipment_fact.select(
        F.col("ship_day").alias("day"), F.lit("TB").alias("tag"), "shop_id",
        F.col("buyer_shop_id").alias("buyer_id"), "sku_id", "order_id",
        F.lit(2).alias("paid"),
        F.coalesce(~F.col("bill_type").isin(9, 10), F.lit(True)).alias("is_settled"),
        F.lit(None).cast("string").alias("po_flag"),
        F.col("qty").cast("decimal(24,8)").alias("qty"),
        "amount",
        money((F.col("price") - F.col("cost_price")) * F.col("qty")).alias("income"),
        "price",
    )
    return orders.unionByName(ships)


def _sales_measures():
    st = F.col("is_settled")
    return [
        F.count(F.lit(1)).alias("lines"),
        to_qty_sum(F.col("qty")).alias("qty"),
        to_qty_sum(F.when(st, F.col("qty"))).alias("settled_qty"),
        to_money_sum(F.when(F.col("paid") == 2, F.col("amount"))).alias("paid_amount"),
        to_money_sum(F.col("amount")).alias("amount"),
        to_money_sum(F.col("income")).alias("income"),
    ]


def deal_summary(order_fact: DataFrame, shipment_fact: DataFrame) -> DataFrame:
    """Daily deal summary per view, shop, buyer, SKU and order."""
    rows = sales_rows(order_fact, shipment_fact)
    return rows.groupBy(*DEAL_GRAIN).agg(*_sales_measures())


def buyer_deals(deal: DataFrame) -> DataFrame:
    """The deal summary added up over each buyer's orders and SKUs of a day.

    It has few of the summary's rows and serves every dashboard that tells
    buyers apart, but neither orders nor SKUs.
    """
    return deal.groupBy(*BUYER_GRAIN).agg(
        F.sum("lines").alias("lines"),
        *[to_money_sum(F.col(amount)).alias(amount) for amount in ("paid_amount", "amount", "income")],
    )


def sku_summary(order_fact: DataFrame, shipment_fact: DataFrame) -> DataFrame:
    """Daily sales per view, shop and SKU; group buys stay with the selling shop."""
    rows = sales_rows(order_fact, shipment_fact, group_buy_under_leader=False, commission_needs_payment=False)
    return rows.groupBy("day", "tag", "shop_id", "sku_id").agg(
        *_sales_measures(), F.max("price").cast("decimal(12,2)").alias("max_payment_price")
    )


def order_summary(order_fact: DataFrame) -> DataFrame:
    """One row per retail order with total and settled quantity, amount and income."""
    rows = order_fact.where(F.col("channel") == "TC")
    settled = (F.col("paid") == 2) & (F.col("refund_flag") == 0)
    has_line = F.col("line_id").isNotNull()
    return rows.groupBy("order_id").agg(
        F.first("shop_id").alias("shop_id"),
        F.first("buyer_id").alias("buyer_id"),
        F.first("paid").alias("paid"),
        F.first("refund_flag").alias("refund_flag"),
        F.first("order_day").alias("order_day"),
        F.count(F.when(has_line, 1)).alias("lines"),
        to_qty_sum(F.col("num")).alias("qty"),
        to_money_sum(F.col("amount")).alias("amount"),
        to_money_sum(F.col("income")).alias("income"),
        to_qty_sum(F.when(settled, F.col("num"))).alias("settled_qty"),
        to_money_sum(F.when(settled, F.col("amount"))).alias("settled_amount"),
        F.count(F.when(settled & has_line, 1)).alias("settled_lines"),
    )


def freight_summary(order_fact: DataFrame) -> DataFrame:
    """Ordered and settled freight per day, view, shop and SKU, each order's freight once."""
    o = _first_line_of_order(order_fact.where(F.col("line_id").isNotNull()))
    freight = F.when(F.col("_is_first"), F.coalesce(F.col("freight_money"), F.lit(0))).otherwise(F.lit(0))
    settled = F.coalesce((F.col("paid") == 2) & (F.col("refund_flag") == 0), F.lit(False))
    rows = o.select(
        "order_day", "shop_id", "sku_id", freight.cast("decimal(18,2)").alias("freight"),
        settled.alias("_settled"),
        F.explode(F.filter(F.array(F.lit("ALL"), F.col("channel")), lambda t: t.isNotNull())).alias("tag"),
    )
    return rows.groupBy("order_day", "tag", "shop_id", "sku_id").agg(
        to_money_sum(F.col("freight")).alias("freight"),
        to_money_sum(F.when(F.col("_settled"), F.col("freight"))).alias("settled_freight"),
    )


def refund_summary(refund_fact: DataFrame) -> DataFrame:
    """Refunds per day, view, shop, reason and SKU; TG goes to the group leader's shop."""
    view = F.array(
        F.struct(F.lit("ALL").alias("tag"), F.col("shop_id").alias("shop")),
        F.when(F.col("channel").isin("TC", "TB"), F.struct(F.col("channel").alias("tag"), F.col("shop_id").alias("shop"))),
        F.when(F.col("channel") == "TG", F.struct(F.lit("TG").alias("tag"), F.col("group_leader_shop_id").alias("shop"))),
    )
    rows = refund_fact.withColumn("_v", F.explode(F.filter(view, lambda v: v.isNotNull())))
    ok = F.col("refund_status") == 6
    return rows.groupBy(
        "refund_day", F.col("_v.tag").alias("tag"), F.col("_v.shop").alias("shop_id"), "refund_reason", "sku_id"
    ).agg(
        F.count_distinct("refund_id").alias("requests"),
        F.count_distinct(F.when(ok, F.col("refund_id"))).alias("successes"),
        to_money_sum(F.col("refund_amount")).alias("requested_amount"),
        to_money_sum(F.when(ok, F.col("refund_amount"))).alias("refunded_amount"),
    )


def listed_items(items: DataFrame) -> DataFrame:
    """Each shop's current and listed items."""
    return items.groupBy("shop_id").agg(
        F.count_distinct("item_id").alias("items"),
        F.count_distinct(F.when(F.col("status") == 4, F.col("item_id"))).alias("listed_items"),
    )


VISIT_GRAIN = ["day", "shop_id", "login_token", "ip", "user_id", "sku_id", "source"]


def visit_summary(click_fact: DataFrame) -> DataFrame:
    """Daily visits per shop, visitor identity, SKU and source.

    ``sku_login_visitors`` counts the logged-in visitors of the SKU's
    product page that day and is repeated on each of the SKU's rows.
    """
    visits = click_fact.groupBy(*VISIT_GRAIN).agg(
        F.count(F.lit(1)).alias("pv"),
        seconds_between(F.max("time_in"), F.min("time_in")).alias("dwell_seconds"),
    ).withColumn("one_view", F.when(F.col("pv") == 1, 1).otherwise(0))
    logged = (
        click_fact.where((F.col("page_type") == "goods") & ~blank(F.col("login_token")))
        .groupBy("day", "shop_id", "sku_id")
        .agg(F.count_distinct("login_token").alias("sku_login_visitors"))
    )
    out = visits.join(logged, ["day", "shop_id", "sku_id"], "left")
    return out.select(
        *VISIT_GRAIN, "pv", F.coalesce(F.col("dwell_seconds"), F.lit(0.0)).alias("dwell_seconds"), "one_view",
        F.coalesce(F.col("sku_login_visitors"), F.lit(0)).cast("bigint").alias("sku_login_visitors"),
    )


# ---------------------------------------------------------------- buyer trajectory


def _order_days(orders: DataFrame) -> DataFrame:
    """Per (shop, buyer, order day): the day's representative order (paid first, then lowest id)."""
    o = orders.where(F.col("buyer_id").isNotNull()).select(
        "shop_id", "buyer_id", F.to_date("create_time").alias("day"),
        channel_v2(F.col("order_type")).alias("channel"), "paid", "order_id",
    )
    rank = F.struct(F.when(F.col("paid") == 2, 0).otherwise(1), F.col("order_id"))
    return o.groupBy("shop_id", "buyer_id", "day").agg(
        F.min_by(F.struct("channel", "paid"), rank).alias("_rep")
    )


def buyer_trajectory(orders: DataFrame) -> DataFrame:
    """First, previous and latest order day per shop and buyer, all days at once.

    Equals applying :func:`advance_trajectory` day by day.  Orders are first
    reduced to one row per buyer and day (with map-side partial
    aggregation), so a bulk buyer costs at most one row per day.
    """
    days = _order_days(orders)
    w = Window.partitionBy("shop_id", "buyer_id")
    days = days.withColumn("_final", F.max("day").over(w))
    return days.groupBy("shop_id", "buyer_id").agg(
        F.min("day").alias("first_day"),
        F.max(F.when(F.col("day") < F.col("_final"), F.col("day"))).alias("last_day"),
        F.max("day").alias("final_day"),
        F.min_by(F.col("_rep"), F.col("day")).alias("_first"),
    ).select(
        "shop_id", "buyer_id", "first_day", "last_day", "final_day",
        F.col("_first.channel").alias("first_channel"), F.col("_first.paid").alias("first_paid"),
    )


def advance_trajectory(previous: DataFrame | None, orders_of_day: DataFrame, day) -> DataFrame:
    """Yesterday's snapshot plus one day's orders gives today's snapshot.

    A buyer with orders on ``day`` gets final day ``day`` and last day the
    previous final day; the first day and first attributes are kept once
    set.  Buyers without orders that day carry over unchanged.
    """
    today = _order_days(orders_of_day.where(F.to_date("create_time") == F.lit(day).cast("date"))).select(
        "shop_id", "buyer_id", F.col("day").alias("t_day"), F.col("_rep").alias("t_rep")
    )
    if previous is None:
        return today.select(
            "shop_id", "buyer_id", F.col("t_day").alias("first_day"), F.lit(None).cast("date").alias("last_day"),
            F.col("t_day").alias("final_day"), F.col("t_rep.channel").alias("first_channel"),
            F.col("t_rep.paid").alias("first_paid"),
        )
    j = previous.join(today, ["shop_id", "buyer_id"], "full")
    seen = F.col("t_day").isNotNull()
    return j.select(
        "shop_id", "buyer_id",
        F.coalesce(F.col("first_day"), F.col("t_day")).alias("first_day"),
        F.when(seen, F.col("final_day")).otherwise(F.col("last_day")).alias("last_day"),
        F.when(seen, F.col("t_day")).otherwise(F.col("final_day")).alias("final_day"),
        F.when(F.col("first_day").isNull(), F.col("t_rep.channel")).otherwise(F.col("first_channel")).alias("first_channel"),
        F.when(F.col("first_day").isNull(), F.col("t_rep.paid")).otherwise(F.col("first_paid")).alias("first_paid"),
    )


def active_buyers(trajectory: DataFrame, day) -> DataFrame:
    """Trajectory rows whose latest order falls on ``day``."""
    return trajectory.where(F.col("final_day") == F.lit(day).cast("date")).select(
        "shop_id", "buyer_id", "first_day", "last_day", "final_day"
    )


def refund_duration(refund_versions: DataFrame) -> DataFrame:
    """Minutes from a refund request's first to its last processing step each day.

    Each distinct version of a request (its change time) is a processing
    step.  A day with one step gives 0 minutes.
    """
    rows = refund_versions.select(
        F.col("id").alias("refund_id"), "shop_id",
        F.coalesce(F.col("modify_time"), F.col("create_time")).alias("_t"),
    )
    rows = rows.withColumn("day", F.to_date("_t"))
    agg = rows.groupBy("refund_id", "day").agg(
        F.max("shop_id").alias("shop_id"),
        F.count_distinct("_t").alias("steps"),
        F.min("_t").alias("first_step"),
        F.max("_t").alias("last_step"),
    )
    return agg.withColumn(
        "minutes", F.round(seconds_between(F.col("last_step"), F.col("first_step")) / 60.0, 2)
    )
