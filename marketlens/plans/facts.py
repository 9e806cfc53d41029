"""Wide facts and dimensions built from the daily extracts.

All facts start from the current version of every row (latest change time,
later extract day on a tie), so an order with several versions, shipments
or refunds never multiplies lines.  Joins are on entity ids; Catalyst picks
broadcast or sort-merge from the sizes it sees, and the joins keyed on
``order_id`` share one shuffle where they are adjacent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import channel_v1, channel_v2, money, po_flag
from marketlens.operators.versions import current_version, distinct_by

from marketlens.sources.tables import Extracts

# ---------------------------------------------------------------- current rows


def current_orders(x: Extracts, child_only: bool = True) -> DataFrame:
    """Current order headers; child orders only by default (only they carry lines)."""
    orders = x.trade_orders
    if child_only:
        orders = orders.where(F.col("parent_order_id") != 0)
    return current_version(orders, "order_id")


def current_lines(x: Extracts) -> DataFrame:
    return current_version(x.trade_order_lines, "id")


def current_refunds(x: Extracts) -> DataFrame:
    return current_version(x.refund_requests, "id")


def refund_lines(x: Extracts) -> DataFrame:
    """Refund lines are created once; rows equal in id are copies."""
    return distinct_by(x.refund_request_lines, ["id"])


def current_bills(x: Extracts) -> DataFrame:
    return current_version(x.outbound_bills, "id")


def bill_lines(x: Extracts) -> DataFrame:
    """Shipment lines are created once; rows equal in id are copies."""
    return distinct_by(x.outbound_bill_lines, ["id"])


def current_items(x: Extracts) -> DataFrame:
    return current_version(x.goods_items, "item_id", modified="update_time")


# ---------------------------------------------------------------- first generation


def order_lines_v1(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each current line with its order header (null header columns when none).

    Amounts are at list price; profit subtracts cost (null cost as 0);
    ``settled`` is paid and not refunded by the order's own flag.
    """
    o = orders.select(
        "order_id", "buyer_id", "buyer_shop_id", "order_type", "paid", "refund", "order_source",
        F.lit(True).alias("_has_order"),
    )
    list_amount = money(F.coalesce(F.col("num"), F.lit(0)) * F.coalesce(F.col("item_original_price"), F.lit(0)))
    joined = lines.join(o, "order_id", "left")
    out = joined.select(
        F.col("id").alias("line_id"),
        "order_id",
        "shop_id",
        "buyer_id",
        "buyer_shop_id",
        "sku_id",
        "item_id",
        "cid",
        "item_name",
        "num",
        "order_source",
        list_amount.alias("list_amount"),
        F.col("cost_price"),
        channel_v1(F.col("order_type")).alias("channel"),
        po_flag(F.col("order_type")).alias("po_type"),
        "paid",
        "refund",
        F.coalesce((F.col("paid") == 2) & (F.col("refund") == 0), F.lit(False)).alias("settled"),
        F.to_date("create_time").alias("order_day"),
        F.coalesce(F.col("_has_order"), F.lit(False)).alias("has_order"),
    )
    profit = money(F.col("list_amount") - F.coalesce(F.col("cost_price"), F.lit(0)) * F.coalesce(F.col("num"), F.lit(0)))
    return out.withColumn("profit", profit)


ORDER_LINES_V1_COLUMNS = [
    "line_id", "order_id", "shop_id", "buyer_id", "sku_id", "item_name", "num", "list_amount",
    "profit", "channel", "po_type", "paid", "refund", "settled", "order_day",
]


def shipment_lines_v1(bills: DataFrame, lines: DataFrame) -> DataFrame:
    """Every shipment line with its bill's shop, type and return flag (returns included)."""
    b = bills.select(
        F.col("id").alias("bill_id"), F.col("shop_id"), F.col("type").alias("bill_type"),
        F.col("status").alias("bill_status"),
    )
    j = lines.join(b, lines["outbound_bill_id"] == b["bill_id"], "left")
    return j.select(
        F.col("id").alias("line_id"),
        F.col("outbound_bill_id").alias("bill_id"),
        "order_id",
        "order_detail_id",
        "shop_id",
        "bill_type",
        "bill_status",
        F.coalesce(F.col("bill_type").isin(9, 10), F.lit(False)).alias("is_return"),
        "sku_id",
        "order_num",
        "real_outbound_num",
        "price",
        F.to_date(lines["create_time"]).alias("ship_day"),
    )


# ---------------------------------------------------------------- second generation


def refund_flags(refunds: DataFrame) -> DataFrame:
    """Per order: 6 when some current refund request of it succeeded, else absent."""
    return (
        refunds.where(F.col("refund_status") == 6)
        .select("order_id")
        .distinct()
        .withColumn("_refunded", F.lit(6))
    )


def order_fact_wide(orders: DataFrame, lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Child orders left-joined to their current lines, with channel, buyer and refund state.

    Besides the published columns it keeps what the summaries need:
    group leader, commission, freight, list and cost price, creation time.
    """
    o = orders.select(
        "order_id", "shop_id", "order_type", "paid", "order_source", "buyer_id", "buyer_shop_id",
        "group_leader_shop_id", "group_purchase_commission", "freight_money",
        F.col("create_time").alias("order_create_time"),
    )
    ln = lines.select(
        F.col("id").alias("line_id"), "order_id", "sku_id", "item_id", "item_name", "num",
        "payment_price", "item_original_price", "cost_price", "cid",
    )
    flags = refund_flags(refunds)
    j = o.join(ln, "order_id", "left").join(flags, "order_id", "left")
    return j.select(
        "order_id",
        "line_id",
        "shop_id",
        F.coalesce(F.col("buyer_id"), F.col("buyer_shop_id")).alias("buyer_id"),
        channel_v2(F.col("order_type")).alias("channel"),
        po_flag(F.col("order_type")).alias("po_flag"),
        "paid",
        F.coalesce(F.col("_refunded"), F.lit(0)).alias("refund_flag"),
        "order_source",
        "sku_id",
        "item_id",
        "item_name",
        "num",
        "payment_price",
        money(F.col("num") * F.col("payment_price")).alias("amount"),
        money((F.col("item_original_price") - F.col("cost_price")) * F.col("num")).alias("income"),
        F.to_date("order_create_time").alias("order_day"),
        "order_type",
        "group_leader_shop_id",
        "group_purchase_commission",
        "freight_money",
        "item_original_price",
        "cost_price",
        "cid",
    )


ORDER_FACT_COLUMNS = [
    "order_id", "line_id", "shop_id", "buyer_id", "channel", "po_flag", "paid", "refund_flag",
    "order_source", "sku_id", "item_id", "item_name", "num", "payment_price", "amount", "income",
    "order_day",
]


def shipment_fact(bills: DataFrame, lines: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Shipped lines of current non-retail child orders.

    Quantity and price come from the shipment, cost from the order line the
    shipment line names (``order_detail_id``).
    """
    b = bills.select(
        F.col("id").alias("bill_id"), F.col("order_id").alias("bill_order_id"), "shop_id", "buyer_shop_id",
        F.col("type").alias("bill_type"), F.col("create_time").alias("bill_create_time"),
    )
    o = orders.where(F.col("order_type").isNotNull() & (F.col("order_type") != 1)).select(
        F.col("order_id").alias("bill_order_id")
    )
    cost = order_lines.select(F.col("id").alias("order_detail_id"), "cost_price")
    ln = lines.select(
        F.col("id").alias("line_id"), F.col("outbound_bill_id").alias("bill_id"), "order_id",
        "order_detail_id", "sku_id", F.col("real_outbound_num").alias("qty"), "price",
    )
    j = (
        ln.join(b, "bill_id", "inner")
        .join(o, "bill_order_id", "left_semi")
        .join(cost, "order_detail_id", "left")
    )
    return j.select(
        "line_id", "bill_id", "order_id", "order_detail_id", "shop_id", "buyer_shop_id", "bill_type",
        "sku_id", "qty", "price", "cost_price",
        money(F.col("qty") * F.col("price")).alias("amount"),
        F.to_date("bill_create_time").alias("ship_day"),
    )


def refund_fact(refunds: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each refund line with its current request and the order's channel."""
    r = refunds.select(
        F.col("id").alias("refund_id"), "order_id", "shop_id", "refund_status", "refund_reason",
        F.col("type").alias("request_type"), "group_leader_shop_id",
        F.col("create_time").alias("request_create_time"),
    )
    o = orders.select("order_id", channel_v2(F.col("order_type")).alias("channel"))
    ln = lines.select(F.col("id").alias("line_id"), "refund_id", "sku_id", "refund_num", "refund_price")
    j = ln.join(r, "refund_id", "inner").join(o, "order_id", "left")
    return j.select(
        "line_id", "refund_id", "order_id", "shop_id", "refund_status", "refund_reason", "request_type",
        "group_leader_shop_id", "sku_id", "refund_num", "refund_price",
        money(F.col("refund_num") * F.col("refund_price")).alias("refund_amount"),
        "channel",
        po_flag(F.col("request_type"), codes=(2, 4)).alias("po_flag"),
        F.to_date("request_create_time").alias("refund_day"),
    )


# ---------------------------------------------------------------- dimensions


def category_paths(categories: DataFrame) -> DataFrame:
    """Leaf categories with their middle and top category; a broken path keeps the leaf."""
    leaf = categories.where(F.col("level") == 3).select(
        F.col("cid").alias("leaf_cid"), F.col("name").alias("leaf_name"), F.col("parent_cid").alias("_mid")
    )
    mid = categories.select(
        F.col("cid").alias("mid_cid"), F.col("name").alias("mid_name"), F.col("parent_cid").alias("_top")
    )
    top = categories.select(F.col("cid").alias("top_cid"), F.col("name").alias("top_name"))
    j = leaf.join(mid, leaf["_mid"] == mid["mid_cid"], "left").join(top, F.col("_top") == top["top_cid"], "left")
    path = F.when(
        F.col("mid_cid").isNotNull() & F.col("top_cid").isNotNull(),
        F.concat_ws("/", "leaf_name", "mid_name", "top_name"),
    )
    return j.select("leaf_cid", "leaf_name", "mid_cid", "mid_name", "top_cid", "top_name", path.alias("path"))


def item_dim(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Current shop items with leaf category name, listed flag and listing time."""
    cat = categories.select("cid", F.col("name").alias("category_name"))
    listed = F.col("status") == 4
    return items.join(cat, "cid", "left").select(
        "item_id", "shop_id", "item_name", "cid", "category_name", "status",
        F.coalesce(listed, F.lit(False)).alias("listed"),
        F.when(listed, F.col("shelve_time")).alias("listing_time"),
        "create_time",
    )


def sku_dim(lines: DataFrame, items: DataFrame, categories: DataFrame) -> DataFrame:
    """Every SKU ever ordered, from all versions of the order lines.

    The item comes from the SKU's newest line version; picture, list price and
    cost each come from the newest version that has one.  Name, category and
    status are the current item's; for an unknown item, name and category are
    those of the line and the status is null.
    """
    age = F.struct(
        F.coalesce("modify_time", "create_time").alias("changed"), "id", "dt",
        F.col("modify_time").isNotNull().alias("modified"),
    )

    def newest(column: str):
        return F.max_by(column, F.when(F.col(column).isNotNull(), age))

    skus = lines.where(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(
        F.max_by(F.struct("item_id", "item_name", "cid"), age).alias("line"),
        newest("sku_pic_url").alias("picture_url"),
        newest("item_original_price").alias("list_price"),
        newest("cost_price").alias("cost_price"),
    ).withColumn("item_id", F.col("line.item_id"))
    known = items.select("item_id", F.struct("item_name", "cid", "status").alias("item"))
    found = F.col("item").isNotNull()
    named = skus.join(known, "item_id", "left").select(
        "sku_id", "item_id",
        F.when(found, F.col("item.item_name")).otherwise(F.col("line.item_name")).alias("item_name"),
        F.when(found, F.col("item.cid")).otherwise(F.col("line.cid")).alias("cid"),
        F.col("item.status").alias("status"), "picture_url", "list_price", "cost_price",
    )
    names = categories.groupBy("cid").agg(F.max("name").alias("category_name"))
    return named.join(names, "cid", "left").select(
        "sku_id", "item_id", "item_name", "cid", "category_name", "status", "picture_url", "list_price", "cost_price"
    )
