"""Platform-wide reports: catalogue, payments, shops and categories.

Order measures here cover every day (no date filter); the category tree,
shop profiles and item catalogue are small dimensions joined by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import ratio_rounded, safe_ratio, status_label, to_money_sum, to_qty_sum
from marketlens.operators.align import align_on_keys
from marketlens.operators.ranking import top_n_per_group


def product_catalog_sales(items: DataFrame, paths: DataFrame, lines_v1: DataFrame) -> DataFrame:
    """Every current item with its category path, status and settled sales (0 when unsold)."""
    sold = lines_v1.where(F.col("settled")).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("settled_lines"),
        to_qty_sum(F.col("num")).alias("settled_qty"),
        to_money_sum(F.col("list_amount")).alias("settled_amount"),
        F.count_distinct("buyer_id").alias("_buyers"),
    )
    p = paths.select(F.col("leaf_cid").alias("cid"), F.col("path").alias("category_path"))
    j = items.join(p, "cid", "left").join(sold, "item_id", "left")
    return j.select(
        "item_id", "shop_id", "item_name", "status", "category_path",
        F.coalesce(F.col("settled_lines"), F.lit(0)).cast("bigint").alias("settled_lines"),
        F.coalesce(F.col("settled_qty"), F.lit(0)).cast("decimal(38,8)").alias("settled_qty"),
        F.coalesce(F.col("settled_amount"), F.lit(0)).cast("decimal(38,2)").alias("settled_amount"),
        ratio_rounded(F.col("settled_amount"), F.col("_buyers"), 2).alias("spend_per_buyer"),
    )


def sku_payment_funnel(lines_v1: DataFrame) -> DataFrame:
    """Per SKU: orders, amount, paid orders and amount, paying buyers per order."""
    rows = lines_v1.where(F.col("sku_id").isNotNull() & F.col("has_order"))
    paid = F.col("paid") == 2
    agg = rows.groupBy("sku_id").agg(
        F.count_distinct("order_id").alias("orders"),
        to_money_sum(F.col("list_amount")).alias("amount"),
        F.count_distinct(F.when(paid, F.col("order_id"))).alias("paid_orders"),
        to_money_sum(F.when(paid, F.col("list_amount"))).alias("paid_amount"),
        F.count_distinct(F.when(paid, F.col("buyer_id"))).alias("_buyers"),
    )
    return agg.select(
        "sku_id", "orders", "amount", "paid_orders", "paid_amount",
        safe_ratio(F.col("_buyers"), F.col("orders")).alias("paying_buyers_per_order"),
    )


def platform_totals(lines_v1: DataFrame) -> DataFrame:
    """One row: orders, amount, paid orders and spend per paying buyer."""
    rows = lines_v1.where(F.col("has_order"))
    paid = F.col("paid") == 2
    agg = rows.agg(
        F.count_distinct("order_id").alias("orders"),
        to_money_sum(F.col("list_amount")).alias("amount"),
        F.count_distinct(F.when(paid, F.col("order_id"))).alias("paid_orders"),
        to_money_sum(F.when(paid, F.col("list_amount"))).alias("_paid_amount"),
        F.count_distinct(F.when(paid, F.col("buyer_id"))).alias("_buyers"),
    )
    return agg.select(
        "orders", "amount", "paid_orders", safe_ratio(F.col("_paid_amount"), F.col("_buyers")).alias("spend_per_buyer")
    )


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Current child orders per status with the status label."""
    return orders.groupBy("status").agg(F.count_distinct("order_id").alias("orders")).select(
        "status", status_label(F.col("status")).alias("status_name"), "orders"
    )


def payments_by_hour(orders: DataFrame) -> DataFrame:
    """Distinct paid child orders per hour of payment."""
    o = orders.where((F.col("paid") == 2) & F.col("payment_time").isNotNull())
    return o.groupBy(F.hour("payment_time").alias("pay_hour")).agg(F.count_distinct("order_id").alias("paid_orders"))


def payments_by_source(orders: DataFrame) -> DataFrame:
    """Each order source's share of paid child orders.

    An order has one source, so the total is the sum over the few source
    rows (a window over the already-aggregated rows).
    """
    o = orders.where(F.col("paid") == 2)
    per = o.groupBy("order_source").agg(F.count_distinct("order_id").alias("paid_orders"))
    total = F.sum("paid_orders").over(Window.partitionBy())
    return per.select("order_source", "paid_orders", ratio_rounded(F.col("paid_orders"), total, 4).alias("share"))


def orders_by_industry(orders: DataFrame, shops: DataFrame) -> DataFrame:
    """Paid child orders per shop with the shop's name and industry."""
    per = orders.where(F.col("paid") == 2).groupBy("shop_id").agg(F.count_distinct("order_id").alias("paid_orders"))
    s = shops.select("shop_id", "shop_name", "industry_name")
    return per.join(s, "shop_id", "left").select("shop_id", "shop_name", "industry_name", "paid_orders")


def shop_refund_exposure(refunds: DataFrame, lines_v1: DataFrame) -> DataFrame:
    """For shops with refunds: settled revenue, pending and refunded amounts, successes per paid order."""
    st = F.col("refund_status")
    r = refunds.groupBy("shop_id").agg(
        to_money_sum(F.when(st.between(1, 4), F.col("refund_total_money"))).alias("pending_amount"),
        to_money_sum(F.when(st == 6, F.col("refund_total_money"))).alias("refunded_amount"),
        F.count_distinct(F.when(st == 6, F.col("id"))).alias("successes"),
    )
    s = lines_v1.groupBy("shop_id").agg(
        to_money_sum(F.when(F.col("settled"), F.col("list_amount"))).alias("settled_revenue"),
        F.count_distinct(F.when(F.col("paid") == 2, F.col("order_id"))).alias("_paid_orders"),
    )
    j = r.join(s, "shop_id", "left")
    return j.select(
        "shop_id", F.coalesce(F.col("settled_revenue"), F.lit(0)).cast("decimal(38,2)").alias("settled_revenue"),
        "pending_amount", "refunded_amount", "successes",
        ratio_rounded(F.col("successes"), F.col("_paid_orders"), 4).alias("success_per_paid_order"),
    )


def top_shops(lines_v1: DataFrame, n: int | None = 10) -> DataFrame:
    """The shops with the highest settled revenue."""
    per = lines_v1.where(F.col("settled")).groupBy("shop_id").agg(to_money_sum(F.col("list_amount")).alias("revenue"))
    ranked = top_n_per_group(per, [], [F.col("revenue").desc(), F.col("shop_id").asc()], n)
    return ranked.select("rank", "shop_id", "revenue")


def shop_census(shops: DataFrame) -> DataFrame:
    """One row: shops in all, open, closed, and by type code 1, 2 and 3."""
    return shops.agg(
        F.count(F.lit(1)).alias("shops"),
        F.count_if(F.col("operation_status") == 1).alias("open_shops"),
        F.count_if(F.col("operation_status") == 2).alias("closed_shops"),
        F.count_if(F.col("shop_type") == "1").alias("type_1"),
        F.count_if(F.col("shop_type") == "2").alias("type_2"),
        F.count_if(F.col("shop_type") == "3").alias("type_3"),
    )


def _items_with_paths(items: DataFrame, paths: DataFrame) -> DataFrame:
    return items.join(paths, items["cid"] == paths["leaf_cid"], "left")


def shops_by_category(items: DataFrame, paths: DataFrame, shops: DataFrame) -> DataFrame:
    """Shop-item rows and distinct shops per top category, for items of known shops."""
    known = items.join(shops.select("shop_id"), "shop_id", "left_semi")
    j = _items_with_paths(known, paths)
    return j.groupBy("top_cid").agg(
        F.max("top_name").alias("top_name"),
        F.count(F.lit(1)).alias("shop_item_rows"),
        F.count_distinct("shop_id").alias("shops"),
    )


def shops_by_industry(shops: DataFrame) -> DataFrame:
    """Shops per industry id and name."""
    return shops.groupBy("plat_industry_rel_id", "industry_name").agg(F.count(F.lit(1)).alias("shops"))


def shops_by_province(shops: DataFrame) -> DataFrame:
    """Shops per province."""
    return shops.groupBy("province_name").agg(F.count(F.lit(1)).alias("shops"))


def shop_assortment(items: DataFrame, lines_v1: DataFrame) -> DataFrame:
    """Per shop: current items, listed items and distinct SKUs with a paid line."""
    i = items.groupBy("shop_id").agg(
        F.count_distinct("item_id").alias("items"),
        F.count_distinct(F.when(F.col("status") == 4, F.col("item_id"))).alias("listed_items"),
    )
    s = lines_v1.where(F.col("paid") == 2).groupBy("shop_id").agg(F.count_distinct("sku_id").alias("paid_skus"))
    return align_on_keys([i, s], ["shop_id"], fill={"items": 0, "listed_items": 0, "paid_skus": 0})


def platform_assortment(items: DataFrame, lines_v1: DataFrame) -> DataFrame:
    """One row: current items, listed items and distinct paid SKUs of the platform."""
    i = items.select("item_id", "status", F.lit(None).cast("bigint").alias("sku_id"))
    s = lines_v1.where(F.col("paid") == 2).select(
        F.lit(None).cast("bigint").alias("item_id"), F.lit(None).cast("int").alias("status"), "sku_id"
    )
    return i.unionByName(s).agg(
        F.count_distinct("item_id").alias("items"),
        F.count_distinct(F.when(F.col("status") == 4, F.col("item_id"))).alias("listed_items"),
        F.count_distinct("sku_id").alias("paid_skus"),
    )


def items_by_category_level(items: DataFrame, paths: DataFrame) -> DataFrame:
    """Distinct current items per category at levels 1, 2 and 3."""
    j = _items_with_paths(items, paths)
    levels = F.array(
        F.struct(F.lit(3).alias("level"), F.col("leaf_cid").alias("cid")),
        F.struct(F.lit(2).alias("level"), F.col("mid_cid").alias("cid")),
        F.struct(F.lit(1).alias("level"), F.col("top_cid").alias("cid")),
    )
    t = j.withColumn("_l", F.explode(F.filter(levels, lambda x: x["cid"].isNotNull())))
    return t.groupBy(F.col("_l.level").alias("level"), F.col("_l.cid").alias("cid")).agg(
        F.count_distinct("item_id").alias("items")
    )


def category_census(categories: DataFrame) -> DataFrame:
    """One row: number of categories at each level."""
    return categories.agg(
        *[F.count_distinct(F.when(F.col("level") == lv, F.col("cid"))).alias(f"level_{lv}") for lv in (1, 2, 3)]
    )


def shop_category_census(items: DataFrame, paths: DataFrame) -> DataFrame:
    """Per shop: distinct top and middle categories and the item rows at a known leaf."""
    j = _items_with_paths(items, paths)
    return j.groupBy("shop_id").agg(
        F.count_distinct("top_cid").alias("top_categories"),
        F.count_distinct("mid_cid").alias("mid_categories"),
        F.count(F.col("leaf_cid")).alias("leaf_rows"),
    )
