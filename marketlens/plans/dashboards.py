"""Date-range dashboards read from the daily summaries.

Every dashboard serves all shops in one job.  Each side (sales, traffic,
refunds, freight) is aggregated first and the sides are then aligned on the
merged key, so a shop or day present on any side appears exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import blank, safe_ratio, seconds_between, to_money_sum, to_qty_sum, visitor_of
from marketlens.operators.align import align_on_keys
from marketlens.operators.ranking import top_n_per_group
from marketlens.operators.sketches import daily_sketches, merged_estimate
from marketlens.plans.reports import visitor_level


def _rng(df: DataFrame, col: str, start, end) -> DataFrame:
    return df.where(F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def _visitor() -> F.Column:
    return visitor_of(F.col("login_token"), F.col("ip"))


def overview(deal: DataFrame, visits: DataFrame, refunds: DataFrame, trajectory: DataFrame, start, end) -> DataFrame:
    """Amount, lines, paying and new paying buyers, income, traffic and refunds per shop."""
    d = _rng(deal.where(F.col("tag") == "ALL"), "day", start, end)
    t = trajectory.select("shop_id", "buyer_id", "first_day")
    paying = d.where((F.col("paid") == 2) & F.col("buyer_id").isNotNull()).select("shop_id", "buyer_id").distinct()
    new = (
        paying.join(_rng(t, "first_day", start, end), ["shop_id", "buyer_id"], "left_semi")
        .groupBy("shop_id").agg(F.count(F.lit(1)).alias("new_buyers"))
    )
    sales = d.groupBy("shop_id").agg(
        to_money_sum(F.col("amount")).alias("amount"),
        F.sum("lines").alias("lines"),
        F.count_distinct(F.when(F.col("paid") == 2, F.col("buyer_id"))).alias("buyers"),
        to_money_sum(F.col("income")).alias("income"),
    )
    traffic = _rng(visits, "day", start, end).groupBy("shop_id").agg(
        F.count_distinct(_visitor()).alias("uv"), F.sum("pv").alias("pv")
    )
    ref = _rng(refunds.where(F.col("tag") == "ALL"), "refund_day", start, end).groupBy("shop_id").agg(
        to_money_sum(F.col("refunded_amount")).alias("refunded_amount")
    )
    out = align_on_keys(
        [sales, traffic, new, ref], ["shop_id"],
        fill={"amount": 0, "lines": 0, "buyers": 0, "income": 0, "uv": 0, "pv": 0, "new_buyers": 0, "refunded_amount": 0},
    )
    return out.select(
        "shop_id", "amount", F.col("lines").cast("bigint").alias("lines"), "buyers", "income",
        F.col("uv").cast("bigint").alias("uv"), F.col("pv").cast("bigint").alias("pv"),
        F.col("new_buyers").cast("bigint").alias("new_buyers"), "refunded_amount",
    )


def trade_summary(deal: DataFrame, refunds: DataFrame, freight: DataFrame, start, end) -> DataFrame:
    """Daily amount, income, lines, paid amount per buyer, refunds and freight per shop."""
    d = _rng(deal.where(F.col("tag") == "ALL"), "day", start, end).groupBy("shop_id", "day").agg(
        to_money_sum(F.col("amount")).alias("amount"),
        to_money_sum(F.col("income")).alias("income"),
        F.sum("lines").alias("lines"),
        safe_ratio(F.sum("paid_amount"), F.count_distinct("buyer_id")).alias("paid_per_buyer"),
    )
    r = _rng(refunds.where(F.col("tag") == "ALL"), "refund_day", start, end).groupBy(
        "shop_id", F.col("refund_day").alias("day")
    ).agg(to_money_sum(F.col("refunded_amount")).alias("refunded_amount"))
    f = _rng(freight.where(F.col("tag") == "ALL"), "order_day", start, end).groupBy(
        "shop_id", F.col("order_day").alias("day")
    ).agg(to_money_sum(F.col("freight")).alias("freight"))
    out = align_on_keys(
        [d, r, f], ["shop_id", "day"],
        fill={"amount": 0, "income": 0, "lines": 0, "paid_per_buyer": 0.0, "refunded_amount": 0, "freight": 0},
    )
    return out.select(
        "shop_id", "day", "amount", "income", F.col("lines").cast("bigint").alias("lines"),
        "paid_per_buyer", "refunded_amount", "freight",
    )


def refund_share(refunds: DataFrame, start, end) -> DataFrame:
    """Refunded amount and its share of the requested amount per shop."""
    r = _rng(refunds.where(F.col("tag") == "ALL"), "refund_day", start, end).groupBy("shop_id").agg(
        to_money_sum(F.col("refunded_amount")).alias("refunded_amount"),
        to_money_sum(F.col("requested_amount")).alias("requested_amount"),
    )
    return r.withColumn("share", safe_ratio(F.col("refunded_amount"), F.col("requested_amount")))


def product_sales_refunds(skus: DataFrame, refunds: DataFrame, start, end) -> DataFrame:
    """Settled quantity, paid amount and refunded amount per shop and SKU."""
    s = _rng(skus.where(F.col("tag") == "ALL"), "day", start, end).groupBy("shop_id", "sku_id").agg(
        to_qty_sum(F.col("settled_qty")).alias("settled_qty"), to_money_sum(F.col("paid_amount")).alias("paid_amount")
    )
    r = _rng(refunds.where(F.col("tag") == "ALL"), "refund_day", start, end).groupBy("shop_id", "sku_id").agg(
        to_money_sum(F.col("refunded_amount")).alias("refunded_amount")
    )
    return align_on_keys([s, r], ["shop_id", "sku_id"], fill={"settled_qty": 0, "paid_amount": 0, "refunded_amount": 0})


def income_mix(deal: DataFrame, start, end) -> DataFrame:
    """Wholesale and retail income per shop, each as a share of all income."""
    d = _rng(deal, "day", start, end)
    agg = d.groupBy("shop_id").agg(
        to_money_sum(F.when(F.col("tag") == "ALL", F.col("income"))).alias("_all"),
        to_money_sum(F.when(F.col("tag") == "TB", F.col("income"))).alias("TB"),
        to_money_sum(F.when(F.col("tag") == "TC", F.col("income"))).alias("TC"),
    )
    long = agg.select("shop_id", "_all", F.expr("stack(2, 'TB', TB, 'TC', TC) as (channel, income)"))
    return long.select("shop_id", "channel", "income", safe_ratio(F.col("income"), F.col("_all")).alias("share"))


def new_vs_returning(deal: DataFrame, trajectory: DataFrame, start, end) -> DataFrame:
    """Distinct paying buyers per shop without (new) and with (returning) a previous order day."""
    ev = _rng(deal.where((F.col("tag") == "ALL") & (F.col("paid") == 2) & F.col("buyer_id").isNotNull()), "day", start, end)
    ev = ev.select("shop_id", "buyer_id", "day").distinct().join(
        trajectory.select("shop_id", "buyer_id", "first_day"), ["shop_id", "buyer_id"], "left"
    )
    is_new = F.coalesce(F.col("day") == F.col("first_day"), F.lit(False))
    agg = ev.groupBy("shop_id").agg(
        F.count_distinct(F.when(is_new, F.col("buyer_id"))).alias("new"),
        F.count_distinct(F.when(~is_new, F.col("buyer_id"))).alias("returning"),
    )
    return agg.select("shop_id", F.expr("stack(2, 'new', new, 'returning', returning) as (kind, buyers)"))


def top_buyers(deal: DataFrame, start, end, n: int | None = 10) -> DataFrame:
    """Each shop's biggest buyers per view; the ALL view ranks purchases only."""
    d = _rng(deal.where(F.col("buyer_id").isNotNull()), "day", start, end).where(
        (F.col("tag") != "ALL") | (F.col("po_flag") == "PO")
    )
    agg = d.groupBy("shop_id", "tag", "buyer_id").agg(
        to_money_sum(F.col("amount")).alias("amount"), to_money_sum(F.col("income")).alias("income")
    )
    ranked = top_n_per_group(agg, ["shop_id", "tag"], [F.col("amount").desc(), F.col("buyer_id").asc()], n)
    return ranked.select("shop_id", "tag", "rank", "buyer_id", "amount", "income")


def _deal_day_measures(d: DataFrame, keys: list[str], *more: F.Column) -> DataFrame:
    st = F.col("is_settled")
    return d.groupBy(*keys).agg(
        F.count_distinct("buyer_id").alias("ordering_buyers"),
        F.sum("lines").alias("order_rows"),
        to_money_sum(F.col("amount")).alias("amount"),
        F.count_distinct(F.when(st, F.col("buyer_id"))).alias("settled_buyers"),
        F.sum(F.when(st, F.col("lines")).otherwise(0)).alias("settled_lines"),
        to_money_sum(F.col("paid_amount")).alias("paid_amount"),
        *more,
    )


def trade_funnel(deal: DataFrame, visits: DataFrame, start, end) -> DataFrame:
    """Daily visitors, ordering and settled buyers, rows, amounts per shop."""
    d = _deal_day_measures(_rng(deal.where(F.col("tag") == "ALL"), "day", start, end), ["shop_id", "day"])
    v = _rng(visits, "day", start, end).groupBy("shop_id", "day").agg(F.count_distinct(_visitor()).alias("visitors"))
    out = align_on_keys(
        [d, v], ["shop_id", "day"],
        fill={"visitors": 0, "ordering_buyers": 0, "order_rows": 0, "amount": 0, "settled_buyers": 0,
              "settled_lines": 0, "paid_amount": 0},
    )
    return out.select(
        "shop_id", "day", "visitors", "ordering_buyers", F.col("order_rows").cast("bigint").alias("order_rows"),
        "amount", "settled_buyers", F.col("settled_lines").cast("bigint").alias("settled_lines"), "paid_amount",
        safe_ratio(F.col("paid_amount"), F.col("ordering_buyers")).alias("paid_per_buyer"),
    )


def traffic_trend(click_fact: DataFrame, deal: DataFrame, start, end) -> DataFrame:
    """Daily views, visitors, users, dwell, exits and conversion per shop."""
    c = _rng(click_fact, "day", start, end)
    goods = F.col("page_type") == "goods"
    per_visitor = c.groupBy("shop_id", "day", "visitor").agg(
        F.count(F.lit(1)).alias("views"),
        seconds_between(F.max("time_in"), F.min("time_in")).alias("dwell"),
        (F.max(F.when(goods, F.col("time_in"))) == F.max("time_in")).alias("exit_goods"),
    )
    v = per_visitor.groupBy("shop_id", "day").agg(
        F.sum("views").alias("pv"),
        F.count(F.lit(1)).alias("uv"),
        F.sum(F.coalesce(F.col("dwell"), F.lit(0.0))).alias("_dwell"),
        F.sum(F.coalesce(F.col("exit_goods"), F.lit(False)).cast("long")).alias("_exits"),
    )
    users = c.where(~blank(F.col("user_id"))).groupBy("shop_id", "day").agg(F.count_distinct("user_id").alias("users"))
    buyers = _rng(deal.where((F.col("tag") == "ALL") & F.col("is_settled")), "day", start, end).groupBy("shop_id", "day").agg(
        F.count_distinct("buyer_id").alias("settled_buyers")
    )
    j = v.join(users, ["shop_id", "day"], "left").join(buyers, ["shop_id", "day"], "left")
    sb = F.coalesce(F.col("settled_buyers"), F.lit(0)).cast("bigint")
    return j.select(
        "shop_id", "day", "pv", "uv", F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
        safe_ratio(F.col("_dwell"), F.col("uv")).alias("dwell_per_uv"),
        safe_ratio(F.col("pv"), F.col("uv")).alias("pv_per_uv"),
        safe_ratio(F.col("_exits"), F.col("uv")).alias("exits_per_uv"),
        sb.alias("settled_buyers"),
        safe_ratio(sb, F.col("uv")).alias("conversion"),
    )


def _channel_board(deal: DataFrame, refunds: DataFrame, tag: str, start, end):
    d = _rng(deal.where(F.col("tag") == tag), "day", start, end).groupBy("shop_id").agg(
        to_money_sum(F.col("amount")).alias("amount"),
        to_money_sum(F.col("income")).alias("income"),
        F.sum("lines").alias("lines"),
        F.count_distinct("buyer_id").alias("buyers"),
        F.count_distinct(F.when(F.col("is_settled"), F.col("buyer_id"))).alias("settled_buyers"),
    )
    r = _rng(refunds.where(F.col("tag") == tag), "refund_day", start, end).groupBy("shop_id").agg(
        to_money_sum(F.col("refunded_amount")).alias("refunded_amount"),
        F.sum("successes").alias("refunds"),
    )
    return d, r


def wholesale_summary(deal: DataFrame, refunds: DataFrame, start, end) -> DataFrame:
    """Wholesale amount, income, lines, buyers, refunded amount and refunds per shop."""
    d, r = _channel_board(deal, refunds, "TB", start, end)
    out = align_on_keys(
        [d.drop("settled_buyers"), r], ["shop_id"],
        fill={"amount": 0, "income": 0, "lines": 0, "buyers": 0, "refunded_amount": 0, "refunds": 0},
    )
    return out.select(
        "shop_id", "amount", "income", F.col("lines").cast("bigint").alias("lines"), "buyers", "refunded_amount",
        F.col("refunds").cast("bigint").alias("refunds"),
    )


def retail_summary(deal: DataFrame, refunds: DataFrame, visits: DataFrame, start, end) -> DataFrame:
    """Retail amount, income, lines, buyers, refunds and H5 traffic per shop."""
    d, r = _channel_board(deal, refunds, "TC", start, end)
    v = _rng(visits.where(F.col("source") == "H5"), "day", start, end).groupBy("shop_id").agg(
        F.sum("pv").alias("h5_pv"), F.count_distinct(_visitor()).alias("h5_uv")
    )
    out = align_on_keys(
        [d, r, v], ["shop_id"],
        fill={"amount": 0, "income": 0, "lines": 0, "buyers": 0, "settled_buyers": 0, "refunded_amount": 0,
              "refunds": 0, "h5_pv": 0, "h5_uv": 0},
    )
    return out.select(
        "shop_id", "amount", "income", F.col("lines").cast("bigint").alias("lines"), "buyers", "settled_buyers",
        "refunded_amount", F.col("refunds").cast("bigint").alias("refunds"),
        F.col("h5_pv").cast("bigint").alias("h5_pv"), F.col("h5_uv").cast("bigint").alias("h5_uv"),
        safe_ratio(F.col("settled_buyers"), F.col("h5_uv")).alias("settled_per_uv"),
    )


def sku_detail(skus: DataFrame, deal: DataFrame, visits: DataFrame, start, end) -> DataFrame:
    """Per shop and SKU with sales: traffic, settled quantity and buyers, paid amount and lines."""
    s = _rng(skus.where((F.col("tag") == "ALL") & F.col("sku_id").isNotNull()), "day", start, end).groupBy(
        "shop_id", "sku_id"
    ).agg(
        to_qty_sum(F.col("settled_qty")).alias("settled_qty"),
        to_money_sum(F.col("paid_amount")).alias("paid_amount"),
        F.sum("lines").alias("lines"),
    )
    b = _rng(deal.where((F.col("tag") == "ALL") & F.col("is_settled")), "day", start, end).groupBy("shop_id", "sku_id").agg(
        F.count_distinct("buyer_id").alias("settled_buyers")
    )
    v = _rng(visits.where(F.col("sku_id").isNotNull()), "day", start, end).groupBy("shop_id", "sku_id").agg(
        F.sum("pv").alias("pv"), F.count_distinct(_visitor()).alias("uv")
    )
    j = s.join(b, ["shop_id", "sku_id"], "left").join(v, ["shop_id", "sku_id"], "left")
    sb = F.coalesce(F.col("settled_buyers"), F.lit(0)).cast("bigint")
    uv = F.coalesce(F.col("uv"), F.lit(0)).cast("bigint")
    return j.select(
        "shop_id", "sku_id", F.coalesce(F.col("pv"), F.lit(0)).cast("bigint").alias("pv"), uv.alias("uv"),
        "settled_qty", sb.alias("settled_buyers"), "paid_amount", F.col("lines").cast("bigint").alias("lines"),
        safe_ratio(sb, uv).alias("buyers_per_uv"),
    )


def sku_sales_trend(skus: DataFrame, deal: DataFrame, visits: DataFrame, start, end) -> DataFrame:
    """Per shop, SKU and day: paid amount, visitors and settled buyers per visitor."""
    keys = ["shop_id", "sku_id", "day"]
    s = _rng(skus.where((F.col("tag") == "ALL") & F.col("sku_id").isNotNull()), "day", start, end).groupBy(*keys).agg(
        to_money_sum(F.col("paid_amount")).alias("paid_amount")
    )
    v = _rng(visits.where(F.col("sku_id").isNotNull()), "day", start, end).groupBy(*keys).agg(
        F.count_distinct(_visitor()).alias("uv")
    )
    b = _rng(deal.where((F.col("tag") == "ALL") & F.col("is_settled") & F.col("sku_id").isNotNull()), "day", start, end).groupBy(*keys).agg(
        F.count_distinct("buyer_id").alias("settled_buyers")
    )
    base = align_on_keys([s, v], keys, fill={"paid_amount": 0, "uv": 0})
    j = base.join(b, keys, "left")
    sb = F.coalesce(F.col("settled_buyers"), F.lit(0)).cast("bigint")
    return j.select(
        *keys, "paid_amount", F.col("uv").cast("bigint").alias("uv"), sb.alias("settled_buyers"),
        safe_ratio(sb, F.col("uv")).alias("buyers_per_uv"),
    )


def trade_board(deal: DataFrame, start, end) -> DataFrame:
    """Per shop, view and day: buyers, orders, amounts and paid amount per settled buyer."""
    orders = F.count_distinct("order_id").alias("orders")
    m = _deal_day_measures(_rng(deal, "day", start, end), ["shop_id", "tag", "day"], orders)
    return m.select(
        "shop_id", "tag", "day", F.col("ordering_buyers").alias("buyers"), "orders", "amount", "settled_buyers",
        F.col("settled_lines").cast("bigint").alias("settled_lines"), "paid_amount",
        safe_ratio(F.col("paid_amount"), F.col("settled_buyers")).alias("paid_per_settled_buyer"),
    )


def refund_reason_board(refunds: DataFrame, start, end) -> DataFrame:
    """Per shop, view, day and reason: requests, successes, amounts and shares of the day."""
    r = _rng(refunds, "refund_day", start, end).groupBy("shop_id", "tag", "refund_day", "refund_reason").agg(
        F.sum("requests").alias("requests"), F.sum("successes").alias("successes"),
        to_money_sum(F.col("refunded_amount")).alias("refunded_amount"),
    )
    w = Window.partitionBy("shop_id", "tag", "refund_day")
    return r.select(
        "shop_id", "tag", "refund_day", "refund_reason", "requests", "successes", "refunded_amount",
        safe_ratio(F.col("requests"), F.sum("requests").over(w)).alias("request_share"),
        safe_ratio(F.col("refunded_amount"), F.sum("refunded_amount").over(w)).alias("amount_share"),
    )


def refund_sku_board(refunds: DataFrame, skus: DataFrame, start, end) -> DataFrame:
    """Per shop, view, day and SKU: refunds beside ordered amount, refund rate and reasons per success."""
    keys = ["shop_id", "tag", "refund_day", "sku_id"]
    r = _rng(refunds, "refund_day", start, end).groupBy(*keys).agg(
        F.sum("requests").alias("requests"), F.sum("successes").alias("successes"),
        to_money_sum(F.col("refunded_amount")).alias("refunded_amount"),
        F.count_distinct(F.when(F.col("successes") > 0, F.col("refund_reason"))).alias("reasons"),
    )
    s = _rng(skus, "day", start, end).groupBy("shop_id", "tag", F.col("day").alias("refund_day"), "sku_id").agg(
        to_money_sum(F.col("amount")).alias("ordered_amount")
    )
    a, b = r.alias("a"), s.alias("b")
    cond = None
    for k in keys:
        c = F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
        cond = c if cond is None else cond & c
    j = a.join(b, cond, "left")
    oa = F.coalesce(F.col("ordered_amount"), F.lit(0)).cast("decimal(38,2)")
    return j.select(
        *[F.col(f"a.{k}").alias(k) for k in keys], F.col("requests").cast("bigint").alias("requests"),
        F.col("successes").cast("bigint").alias("successes"), "refunded_amount", oa.alias("ordered_amount"),
        safe_ratio(F.col("refunded_amount"), oa).alias("refund_rate"),
        safe_ratio(F.col("reasons"), F.col("successes")).alias("reasons_per_success"),
    )


def listed_items_by_day(item_versions: DataFrame, start, end) -> DataFrame:
    """Items listed (status 4) per shop and day, from the versioned item history.

    Each listed version is expanded into the days of the range it covers, so
    the cost is bounded by versions times range length, with no range join.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    v = item_versions.where((F.col("status") == 4) & (F.col("valid_from") <= hi) & (F.col("valid_to") >= lo))
    days = v.select(
        "shop_id", "item_id",
        F.explode(F.sequence(F.greatest(F.col("valid_from"), lo), F.least(F.col("valid_to"), hi))).alias("day"),
    )
    return days.groupBy("shop_id", "day").agg(F.count_distinct("item_id").alias("listed_items"))


def product_funnel(item_versions: DataFrame, click_fact: DataFrame, skus: DataFrame, start, end) -> DataFrame:
    """Daily listed items, visited and paid SKUs, product-page traffic and quantities per shop."""
    c = _rng(click_fact, "day", start, end)
    goods = F.col("page_type") == "goods"
    clicks = c.groupBy("shop_id", "day").agg(
        F.count_distinct("sku_id").alias("visited_skus"),
        F.count(F.when(goods, 1)).alias("product_pv"),
        F.count_distinct(F.when(goods, F.col("visitor"))).alias("product_uv"),
    )
    s = _rng(skus.where(F.col("tag") == "ALL"), "day", start, end).groupBy("shop_id", "day").agg(
        F.count_distinct(F.when(F.col("paid_amount") > 0, F.col("sku_id"))).alias("paid_skus"),
        to_qty_sum(F.col("qty")).alias("ordered_qty"),
        to_qty_sum(F.col("settled_qty")).alias("settled_qty"),
    )
    base = align_on_keys(
        [clicks, s], ["shop_id", "day"],
        fill={"visited_skus": 0, "product_pv": 0, "product_uv": 0, "paid_skus": 0, "ordered_qty": 0, "settled_qty": 0},
    )
    j = base.join(listed_items_by_day(item_versions, start, end), ["shop_id", "day"], "left")
    return j.select(
        "shop_id", "day", F.coalesce(F.col("listed_items"), F.lit(0)).cast("bigint").alias("listed_items"),
        "visited_skus", "paid_skus", "product_pv", "product_uv", "ordered_qty", "settled_qty",
    )


def top_products(deal: DataFrame, start, end, n: int | None = 10) -> DataFrame:
    """Each shop's top paid (day, SKU) rows by amount, with buyers and share of the day."""
    d = _rng(deal.where(F.col("tag") == "ALL"), "day", start, end)
    day_total = d.groupBy("shop_id", "day").agg(F.sum("amount").alias("_day_total"))
    paid = F.col("paid") == 2
    per = d.where(F.col("sku_id").isNotNull()).groupBy("shop_id", "day", "sku_id").agg(
        to_money_sum(F.when(paid, F.col("amount"))).alias("amount"),
        F.count_distinct(F.when(paid, F.col("buyer_id"))).alias("buyers"),
    ).where(F.col("amount") > 0)
    j = per.join(day_total, ["shop_id", "day"], "left").withColumn(
        "share", safe_ratio(F.col("amount"), F.col("_day_total"))
    )
    ranked = top_n_per_group(
        j, ["shop_id"], [F.col("amount").desc(), F.col("day").asc(), F.col("sku_id").asc()], n
    )
    return ranked.select("shop_id", "rank", "day", "sku_id", "amount", "buyers", "share")


def purchases_by(deal: DataFrame, start, end) -> DataFrame:
    """The shop as buyer of wholesale purchases: settled quantity and amount by SKU and by supplier."""
    d = _rng(deal.where((F.col("tag") == "TB") & F.col("is_settled") & F.col("buyer_id").isNotNull()), "day", start, end)
    kinds = F.array(
        F.struct(F.lit("sku").alias("kind"), F.col("sku_id").alias("dim_id")),
        F.struct(F.lit("supplier").alias("kind"), F.col("shop_id").alias("dim_id")),
    )
    t = d.withColumn("_k", F.explode(kinds))
    return t.groupBy(
        F.col("buyer_id").alias("buyer_shop_id"), "day", F.col("_k.kind").alias("kind"), F.col("_k.dim_id").alias("dim_id")
    ).agg(to_qty_sum(F.col("qty")).alias("settled_qty"), to_money_sum(F.col("amount")).alias("settled_amount"))


def group_buy_board(deal: DataFrame, refunds: DataFrame, start, end) -> DataFrame:
    """Per group-leader shop and day: group-buy amount, commission, lines, buyers and refunds."""
    d = _rng(deal.where(F.col("tag") == "TG"), "day", start, end).groupBy("shop_id", "day").agg(
        to_money_sum(F.col("amount")).alias("amount"),
        to_money_sum(F.col("income")).alias("commission"),
        F.sum("lines").alias("lines"),
        F.count_distinct("buyer_id").alias("buyers"),
    )
    r = _rng(refunds.where(F.col("tag") == "TG"), "refund_day", start, end).groupBy(
        "shop_id", F.col("refund_day").alias("day")
    ).agg(to_money_sum(F.col("refunded_amount")).alias("refunded_amount"))
    out = align_on_keys(
        [d, r], ["shop_id", "day"], fill={"amount": 0, "commission": 0, "lines": 0, "buyers": 0, "refunded_amount": 0}
    )
    return out.select("shop_id", "day", "amount", "commission", F.col("lines").cast("bigint").alias("lines"), "buyers", "refunded_amount")


# ---------------------------------------------------------------- estimated distinct counts


def visitor_sketches(click_fact: DataFrame) -> DataFrame:
    """Per shop and day: a sketch of distinct visitors and the exact page views."""
    return daily_sketches(click_fact, ["shop_id", "day"], F.col("visitor"), extra=[F.count(F.lit(1)).alias("pv")])


def approx_range_visitors(sketches: DataFrame, start, end) -> DataFrame:
    """Estimated distinct visitors per shop over a range, merged from daily sketches."""
    s = _rng(sketches, "day", start, end)
    return merged_estimate(s, ["shop_id"], extra=[F.sum("pv").cast("bigint").alias("pv")]).select(
        "shop_id", F.col("estimate").alias("visitors_estimate"), "pv"
    )


def buyer_sketches(deal: DataFrame) -> DataFrame:
    """Per shop, view and day: a sketch of distinct paying buyers and the exact paid amount."""
    d = deal.where((F.col("paid") == 2) & F.col("buyer_id").isNotNull())
    return daily_sketches(d, ["shop_id", "tag", "day"], F.col("buyer_id"), extra=[F.sum("paid_amount").alias("paid_amount")])


def approx_range_buyers(sketches: DataFrame, start, end) -> DataFrame:
    """Estimated distinct paying buyers per shop and view over a range."""
    s = _rng(sketches, "day", start, end)
    return merged_estimate(s, ["shop_id", "tag"], extra=[to_money_sum(F.col("paid_amount")).alias("paid_amount")]).select(
        "shop_id", "tag", F.col("estimate").alias("buyers_estimate"), "paid_amount"
    )


# ---------------------------------------------------------------- customers, traffic, refunds, products, stock


def _paying_kinds(deal: DataFrame, start, end) -> DataFrame:
    """Deal rows of the range with a buyer, marked new when the buyer's first day in that shop and view is in the range."""
    known = deal.where(F.col("buyer_id").isNotNull())
    d = _rng(known, "day", start, end)
    first = known.groupBy("shop_id", "tag", "buyer_id").agg(F.min("day").alias("first_day"))
    j = d.join(first, ["shop_id", "tag", "buyer_id"], "left")
    is_new = F.coalesce(F.col("first_day").between(F.lit(start).cast("date"), F.lit(end).cast("date")), F.lit(False))
    return j.withColumn("is_new", is_new)


def customer_overview(deal: DataFrame, start, end) -> DataFrame:
    """Per shop and view: ordering, settled, new and returning buyers, shares and paid amount per buyer.

    A buyer is new when the first order day in the shop and view falls in the range.
    """
    d = _paying_kinds(deal, start, end)
    agg = d.groupBy("shop_id", "tag").agg(
        F.count_distinct("buyer_id").alias("ordering_buyers"),
        F.count_distinct(F.when(F.col("is_settled"), F.col("buyer_id"))).alias("settled_buyers"),
        F.count_distinct(F.when(F.col("is_new"), F.col("buyer_id"))).alias("new_buyers"),
        F.count_distinct(F.when(~F.col("is_new"), F.col("buyer_id"))).alias("returning_buyers"),
        to_money_sum(F.col("paid_amount")).alias("paid_amount"),
    )
    return agg.select(
        "shop_id", "tag", "ordering_buyers", "settled_buyers", "new_buyers", "returning_buyers",
        safe_ratio(F.col("new_buyers"), F.col("ordering_buyers")).alias("new_share"),
        safe_ratio(F.col("returning_buyers"), F.col("ordering_buyers")).alias("returning_share"),
        "paid_amount",
        safe_ratio(F.col("paid_amount"), F.col("ordering_buyers")).alias("paid_per_ordering_buyer"),
    )


def customer_mix(deal: DataFrame, start, end) -> DataFrame:
    """Per shop and view: settled buyers and settled amount of new against returning buyers."""
    d = _paying_kinds(deal, start, end).where(F.col("is_settled"))
    kind = F.when(F.col("is_new"), F.lit("new")).otherwise(F.lit("returning"))
    return d.groupBy("shop_id", "tag", kind.alias("kind")).agg(
        F.count_distinct("buyer_id").alias("settled_buyers"),
        to_money_sum(F.col("amount")).alias("settled_amount"),
    )


def traffic_board(visits: DataFrame, deal: DataFrame, start, end, source: str = "H5") -> DataFrame:
    """Per shop and day for one traffic source: dwell, views and ordering buyers per visitor."""
    v = _rng(visits.where(F.col("source") == source), "day", start, end)
    per_visitor = v.groupBy("shop_id", "day", _visitor().alias("visitor")).agg(
        F.sum("pv").alias("pv"), F.sum("dwell_seconds").alias("dwell")
    )
    t = per_visitor.groupBy("shop_id", "day").agg(
        F.sum("pv").alias("pv"), F.count(F.lit(1)).alias("uv"), F.sum("dwell").alias("_dwell")
    )
    b = _rng(deal.where(F.col("tag") == "ALL"), "day", start, end).groupBy("shop_id", "day").agg(
        F.count_distinct("buyer_id").alias("ordering_buyers")
    )
    j = t.join(b, ["shop_id", "day"], "left")
    ob = F.coalesce(F.col("ordering_buyers"), F.lit(0)).cast("bigint")
    return j.select(
        "shop_id", "day", F.col("pv").cast("bigint").alias("pv"), "uv",
        safe_ratio(F.col("_dwell"), F.col("uv")).alias("dwell_per_uv"),
        safe_ratio(F.col("pv"), F.col("uv")).alias("pv_per_uv"),
        ob.alias("ordering_buyers"), safe_ratio(ob, F.col("uv")).alias("ordering_buyers_per_uv"),
    )


def sku_traffic_trend(click_fact: DataFrame, start, end) -> DataFrame:
    """Per shop, SKU and day: visitors, exits per visitor and product-page dwell per visitor."""
    c = _rng(click_fact.where(F.col("sku_id").isNotNull()), "day", start, end)
    v = visitor_level(c, ["shop_id", "sku_id", "day"])
    agg = v.groupBy("shop_id", "sku_id", "day").agg(
        F.count(F.lit(1)).alias("uv"),
        F.sum(F.col("exit_goods").cast("long")).alias("_exits"),
        F.sum("goods_dwell").alias("_dwell"),
    )
    return agg.select(
        "shop_id", "sku_id", "day", "uv",
        safe_ratio(F.col("_exits"), F.col("uv")).alias("exits_per_uv"),
        safe_ratio(F.col("_dwell"), F.col("uv")).alias("dwell_per_uv"),
    )


def sku_source_mix(visits: DataFrame, skus: DataFrame, start, end) -> DataFrame:
    """Per shop, SKU and traffic source: views and visitors beside the SKU's overall paid sales."""
    v = _rng(visits.where(F.col("sku_id").isNotNull()), "day", start, end).groupBy("shop_id", "sku_id", "source").agg(
        F.sum("pv").alias("pv"), F.count_distinct(_visitor()).alias("uv")
    )
    s = _rng(skus.where((F.col("tag") == "ALL") & F.col("sku_id").isNotNull()), "day", start, end).groupBy(
        "shop_id", "sku_id"
    ).agg(to_money_sum(F.col("paid_amount")).alias("sku_paid_amount"), to_qty_sum(F.col("settled_qty")).alias("sku_settled_qty"))
    j = v.join(s, ["shop_id", "sku_id"], "left")
    return j.select(
        "shop_id", "sku_id", "source", F.col("pv").cast("bigint").alias("pv"), "uv",
        F.coalesce(F.col("sku_paid_amount"), F.lit(0)).cast("decimal(38,2)").alias("sku_paid_amount"),
        F.coalesce(F.col("sku_settled_qty"), F.lit(0)).cast("decimal(38,8)").alias("sku_settled_qty"),
    )


def refund_board(deal: DataFrame, refunds: DataFrame, handling: DataFrame, start, end) -> DataFrame:
    """Per shop, view and day: settled lines, mean handling minutes, refunded amount, successes and rate.

    ``handling`` holds one row per successful request with its view, shop,
    refund day and handling minutes, so the mean is weighted by requests.
    """
    keys = ["shop_id", "tag", "day"]
    d = _rng(deal.where(F.col("is_settled")), "day", start, end).groupBy(*keys).agg(
        F.sum("lines").alias("settled_lines")
    )
    r = _rng(refunds, "refund_day", start, end).groupBy("shop_id", "tag", F.col("refund_day").alias("day")).agg(
        to_money_sum(F.col("refunded_amount")).alias("refunded_amount"), F.sum("successes").alias("successes")
    )
    h = _rng(handling, "day", start, end).groupBy(*keys).agg(F.avg("minutes").alias("mean_minutes"))
    out = align_on_keys([d, r], keys, fill={"settled_lines": 0, "refunded_amount": 0, "successes": 0})
    j = out.join(h, keys, "left")
    return j.select(
        *keys, F.col("settled_lines").cast("bigint").alias("settled_lines"),
        F.coalesce(F.col("mean_minutes"), F.lit(0.0)).alias("mean_minutes"), "refunded_amount",
        F.col("successes").cast("bigint").alias("successes"),
        safe_ratio(F.col("successes"), F.col("settled_lines")).alias("refund_rate"),
    )


def product_trend(
    item_versions: DataFrame, click_fact: DataFrame, skus: DataFrame, deal: DataFrame, refunds: DataFrame,
    freight: DataFrame, start, end,
) -> DataFrame:
    """Per shop and day: listed items, paid SKUs and buyers, lines, quantities, net amount and buyers per product-page user.

    Net amount is paid amount minus refunded amount plus freight.
    """
    keys = ["shop_id", "day"]
    s = _rng(skus.where(F.col("tag") == "ALL"), "day", start, end).groupBy(*keys).agg(
        F.count_distinct(F.when(F.col("paid_amount") > 0, F.col("sku_id"))).alias("paid_skus"),
        F.sum("lines").alias("lines"),
        to_qty_sum(F.col("qty")).alias("ordered_qty"),
        to_qty_sum(F.col("settled_qty")).alias("settled_qty"),
        to_money_sum(F.col("paid_amount")).alias("_paid"),
    )
    b = _rng(deal.where((F.col("tag") == "ALL") & (F.col("paid") == 2)), "day", start, end).groupBy(*keys).agg(
        F.count_distinct("buyer_id").alias("paying_buyers")
    )
    r = _rng(refunds.where(F.col("tag") == "ALL"), "refund_day", start, end).groupBy(
        "shop_id", F.col("refund_day").alias("day")
    ).agg(to_money_sum(F.col("refunded_amount")).alias("_refunded"))
    f = _rng(freight.where(F.col("tag") == "ALL"), "order_day", start, end).groupBy(
        "shop_id", F.col("order_day").alias("day")
    ).agg(to_money_sum(F.col("freight")).alias("_freight"))
    u = _rng(click_fact.where((F.col("page_type") == "goods") & ~blank(F.col("user_id"))), "day", start, end).groupBy(
        *keys
    ).agg(F.count_distinct("user_id").alias("_page_users"))
    base = align_on_keys(
        [s, b, r, f], keys,
        fill={"paid_skus": 0, "lines": 0, "ordered_qty": 0, "settled_qty": 0, "_paid": 0, "paying_buyers": 0,
              "_refunded": 0, "_freight": 0},
    )
    j = base.join(listed_items_by_day(item_versions, start, end), keys, "left").join(u, keys, "left")
    return j.select(
        *keys, F.coalesce(F.col("listed_items"), F.lit(0)).cast("bigint").alias("listed_items"), "paid_skus",
        "paying_buyers", F.col("lines").cast("bigint").alias("lines"), "ordered_qty", "settled_qty",
        (F.col("_paid") - F.col("_refunded") + F.col("_freight")).cast("decimal(38,2)").alias("net_amount"),
        safe_ratio(F.col("paying_buyers"), F.coalesce(F.col("_page_users"), F.lit(0))).alias("buyers_per_page_user"),
    )


def stock_flow_board(ship_lines: DataFrame, bills: DataFrame, start, end) -> DataFrame:
    """Per shop and day: quantity shipped out and returned in, by item name and by warehouse name.

    ``ship_lines`` are shipment lines (one row per line id), ``bills`` the
    current bills; cancelled bills (status 3) are not stock movements.
    """
    b = bills.select(
        F.col("id").alias("outbound_bill_id"), "shop_id", "warehouse_name",
        F.col("type").alias("_type"), F.col("status").alias("_status"),
    )
    lines = ship_lines.select(
        "outbound_bill_id", "item_name", "real_outbound_num", F.to_date("create_time").alias("day")
    )
    rows = _rng(lines, "day", start, end).join(b, "outbound_bill_id", "inner").where(F.col("_status") != 3)
    kinds = F.array(
        F.struct(F.lit("item").alias("dim"), F.col("item_name").alias("name")),
        F.struct(F.lit("warehouse").alias("dim"), F.col("warehouse_name").alias("name")),
    )
    ret = F.col("_type").isin(9, 10)
    qty = F.coalesce(F.col("real_outbound_num"), F.lit(0))
    t = rows.withColumn("_k", F.explode(kinds))
    return t.groupBy("shop_id", "day", F.col("_k.dim").alias("dim"), F.col("_k.name").alias("name")).agg(
        to_qty_sum(F.when(ret, qty)).alias("in_qty"), to_qty_sum(F.when(~ret, qty)).alias("out_qty")
    )
