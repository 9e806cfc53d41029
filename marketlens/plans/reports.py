"""Shop reports for a reporting window.

Every report covers all shops in one job: rows are tagged with the views
they belong to (a channel and ``all``) by ``explode``, so one scan and one
``groupBy`` serve every view instead of one pass per channel.  Distinct
counts are exact; ratios divide in decimal and round half up.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import blank, ratio_rounded, safe_ratio, seconds_between, to_money_sum, to_qty_sum
from marketlens.operators.align import align_on_keys
from marketlens.operators.ranking import top_n_per_group

ALL = "all"


def in_window(col: str, start, end):
    return F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def with_tags(df: DataFrame, tag_expr, name: str = "tag", all_label: str = ALL) -> DataFrame:
    """Duplicate each row under its own tag and under the overall tag."""
    return df.withColumn(name, F.explode(F.array(tag_expr, F.lit(all_label))))


def period_window(day: _dt.date, period: str, week_days: int = 8) -> tuple[_dt.date, _dt.date, _dt.date]:
    """(start, end, label) of a reporting period ending on ``day``.

    ``week`` is the eight days ``day-7 .. day`` as the reports have always
    defined it; ``month`` runs from the first of the month and is labelled
    with that first day.
    """
    if period == "day":
        return day, day, day
    if period == "week":
        return day - _dt.timedelta(days=week_days - 1), day, day
    if period == "month":
        first = day.replace(day=1)
        return first, day, first
    raise ValueError(f"unknown period {period!r}")


# ---------------------------------------------------------------- deals


def deal_rows(lines_v1: DataFrame, ship_v1: DataFrame, start, end, keep: tuple[str, ...] = ()) -> DataFrame:
    """Retail order lines (TC) and wholesale shipment lines (TB) of the window, with ``keep`` columns of the order line.

    TB rows are non-return shipment lines of the window whose order line is
    a sales line; their "income" is the order line's cost times the shipped
    quantity, as the wholesale report defines it.
    """
    sales = lines_v1.where(F.col("po_type").isNull() & in_window("order_day", start, end))
    tc = sales.where(F.col("channel") == "TC").select(
        "shop_id", F.lit("TC").alias("channel"), "buyer_id", "settled",
        F.col("num").cast("decimal(38,8)").alias("qty"), F.col("list_amount").alias("amount"),
        F.col("profit").alias("income"), *keep,
    )
    s = sales.select(
        F.col("line_id").alias("order_detail_id"), F.col("buyer_id"), "settled", "cost_price", *keep
    )
    tb = (
        ship_v1.where(~F.col("is_return") & in_window("ship_day", start, end))
        .join(s, "order_detail_id", "inner")
        .select(
            "shop_id", F.lit("TB").alias("channel"), "buyer_id", "settled",
            F.col("real_outbound_num").cast("decimal(38,8)").alias("qty"),
            (F.col("real_outbound_num") * F.col("price")).alias("amount"),
            (F.col("cost_price") * F.col("real_outbound_num")).alias("income"), *keep,
        )
    )
    return tc.unionByName(tb)


def deal_report(lines_v1: DataFrame, ship_v1: DataFrame, start, end) -> DataFrame:
    """Settled and ordered measures for retail (TC), wholesale (TB) and all."""
    # Wholesale amounts are exact products (4 decimals); totals round to cents once.
    rows = with_tags(deal_rows(lines_v1, ship_v1, start, end), F.col("channel"))
    st = F.col("settled")
    agg = rows.groupBy("shop_id", "tag").agg(
        to_money_sum(F.when(st, F.col("amount"))).alias("settled_amount"),
        F.count(F.when(st, 1)).alias("settled_lines"),
        to_qty_sum(F.when(st, F.col("qty"))).alias("settled_qty"),
        F.count_distinct(F.when(st, F.col("buyer_id"))).alias("settled_buyers"),
        to_money_sum(F.col("amount")).alias("ordered_amount"),
        F.count(F.lit(1)).alias("ordered_lines"),
        F.count_distinct(F.col("buyer_id")).alias("ordered_buyers"),
        to_money_sum(F.col("income")).alias("income"),
    )
    shops = rows.select("shop_id").distinct().withColumn("tag", F.explode(F.array(*[F.lit(t) for t in ("TC", "TB", ALL)])))
    out = align_on_keys(
        [shops, agg], ["shop_id", "tag"],
        fill={"settled_amount": 0, "settled_lines": 0, "settled_qty": 0, "settled_buyers": 0,
              "ordered_amount": 0, "ordered_lines": 0, "ordered_buyers": 0, "income": 0},
    )
    return out.withColumnRenamed("tag", "channel").select(
        "shop_id", "channel", "settled_amount", "settled_lines", "settled_qty", "settled_buyers",
        "ordered_amount", "ordered_lines", "ordered_buyers", "income",
    )


# ---------------------------------------------------------------- refunds


def _refund_tagged(refund_fact: DataFrame, start, end) -> DataFrame:
    rows = refund_fact.where(in_window("refund_day", start, end))
    return with_tags(rows, F.when(F.col("channel") == "TC", F.lit("TC")).otherwise(F.lit("TB")))


def refund_reasons(refund_fact: DataFrame, start, end) -> DataFrame:
    """Per shop, view and reason: requests, successes, refunded amount and their shares."""
    rows = _refund_tagged(refund_fact, start, end)
    ok = F.col("refund_status") == 6
    agg = rows.groupBy("shop_id", "tag", "refund_reason").agg(
        F.count_distinct("refund_id").alias("requests"),
        F.count_distinct(F.when(ok, F.col("refund_id"))).alias("successes"),
        to_money_sum(F.when(ok, F.col("refund_amount"))).alias("refunded_amount"),
        to_money_sum(F.col("refund_amount")).alias("_requested"),
    )
    w = Window.partitionBy("shop_id", "tag")
    return agg.select(
        "shop_id", "tag", "refund_reason", "requests", "successes", "refunded_amount",
        ratio_rounded(F.col("successes"), F.sum("requests").over(w), 2).alias("success_share"),
        ratio_rounded(F.col("refunded_amount"), F.sum("_requested").over(w), 2).alias("amount_share"),
    )


def refund_skus(refund_fact: DataFrame, lines_v1: DataFrame, start, end) -> DataFrame:
    """Per shop, view and SKU with refunds: requests, successes, amounts, rate and reason spread."""
    ok = F.col("refund_status") == 6
    ref = _refund_tagged(refund_fact, start, end).groupBy("shop_id", "tag", "sku_id").agg(
        F.count_distinct("refund_id").alias("requests"),
        F.count_distinct(F.when(ok, F.col("refund_id"))).alias("successes"),
        to_money_sum(F.when(ok, F.col("refund_amount"))).alias("refunded_amount"),
        F.count_distinct("refund_reason").alias("_reasons"),
    )
    sales = lines_v1.where(
        F.col("po_type").isNull() & (F.col("paid") == 2) & in_window("order_day", start, end)
    )
    paid = with_tags(sales, F.col("channel")).groupBy("shop_id", "tag", "sku_id").agg(
        to_money_sum(F.col("list_amount")).alias("paid_amount"),
        F.count(F.lit(1)).alias("paid_lines"),
    )
    j = ref.alias("r").join(
        paid.alias("p"),
        (F.col("r.shop_id") == F.col("p.shop_id")) & (F.col("r.tag") == F.col("p.tag"))
        & F.col("r.sku_id").eqNullSafe(F.col("p.sku_id")),
        "left",
    )
    return j.select(
        "r.shop_id", "r.tag", "r.sku_id", "requests", "successes", "refunded_amount",
        F.coalesce(F.col("paid_amount"), F.lit(0)).cast("decimal(38,2)").alias("paid_amount"),
        F.coalesce(F.col("paid_lines"), F.lit(0)).cast("bigint").alias("paid_lines"),
        ratio_rounded(F.col("successes"), F.col("paid_lines"), 4).alias("refund_rate"),
        ratio_rounded(F.col("_reasons"), F.col("requests"), 4).alias("reason_spread"),
    )


# ---------------------------------------------------------------- customers


def customer_report(lines_v1: DataFrame, start, end) -> DataFrame:
    """Paying buyers per view, split into new (first order day in the window) and returning."""
    first = (
        lines_v1.where(F.col("buyer_id").isNotNull() & (F.col("order_day") <= F.lit(end).cast("date")))
        .groupBy("shop_id", "buyer_id")
        .agg(F.min("order_day").alias("_first_day"))
    )
    rows = lines_v1.where(
        F.col("po_type").isNull() & (F.col("paid") == 2) & in_window("order_day", start, end)
        & F.col("buyer_id").isNotNull()
    ).join(first, ["shop_id", "buyer_id"], "left")
    is_new = F.col("_first_day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    rows = with_tags(rows.withColumn("_new", F.coalesce(is_new, F.lit(False))), F.col("channel"))
    st = F.col("settled")
    agg = rows.groupBy("shop_id", "tag").agg(
        F.count_distinct("buyer_id").alias("buyers"),
        F.count_distinct(F.when(F.col("_new"), F.col("buyer_id"))).alias("new_buyers"),
        F.count_distinct(F.when(~F.col("_new"), F.col("buyer_id"))).alias("returning_buyers"),
        to_money_sum(F.when(st & F.col("_new"), F.col("list_amount"))).alias("new_settled_amount"),
        to_money_sum(F.when(st & ~F.col("_new"), F.col("list_amount"))).alias("other_settled_amount"),
        to_money_sum(F.when(st, F.col("list_amount"))).alias("_settled_amount"),
        F.count_distinct(F.when(st, F.col("buyer_id"))).alias("_settled_buyers"),
    )
    return agg.select(
        "shop_id", "tag", "buyers", "new_buyers", "returning_buyers",
        ratio_rounded(F.col("new_buyers"), F.col("buyers"), 4).alias("new_share"),
        ratio_rounded(F.col("returning_buyers"), F.col("buyers"), 4).alias("returning_share"),
        "new_settled_amount", "other_settled_amount",
        ratio_rounded(F.col("_settled_amount"), F.col("_settled_buyers"), 4).alias("spend_per_buyer"),
    )


def top_customers(lines_v1: DataFrame, start, end, n: int | None = 10) -> DataFrame:
    """Each shop's biggest buyers by settled amount, per channel and overall."""
    rows = lines_v1.where(
        F.col("settled") & F.col("po_type").isNull() & in_window("order_day", start, end)
        & F.col("buyer_id").isNotNull()
    )
    agg = with_tags(rows, F.col("channel")).groupBy("shop_id", "tag", "buyer_id").agg(
        to_money_sum(F.col("list_amount")).alias("amount"),
        to_money_sum(F.col("profit")).alias("profit"),
    )
    ranked = top_n_per_group(agg, ["shop_id", "tag"], [F.col("amount").desc(), F.col("buyer_id").asc()], n)
    return ranked.select("shop_id", "tag", "rank", "buyer_id", "amount", "profit")


# ---------------------------------------------------------------- products


def product_overview(items: DataFrame, lines_v1: DataFrame, start, end) -> DataFrame:
    """Per shop with items: listed items and the window's paid and settled sales."""
    inv = items.groupBy("shop_id").agg(
        F.count_distinct(F.when(F.col("status") == 4, F.col("item_id"))).alias("listed_items")
    )
    sales = lines_v1.where(F.col("po_type").isNull() & in_window("order_day", start, end))
    paid = F.col("paid") == 2
    st = F.col("settled")
    agg = sales.groupBy("shop_id").agg(
        F.count_distinct(F.when(paid, F.col("sku_id"))).alias("paid_skus"),
        F.count_distinct(F.when(paid, F.col("buyer_id"))).alias("buyers"),
        F.count_distinct(F.when(paid, F.col("order_id"))).alias("orders"),
        to_qty_sum(F.when(paid, F.col("num"))).alias("qty"),
        to_qty_sum(F.when(st, F.col("num"))).alias("settled_qty"),
        to_money_sum(F.when(st, F.col("list_amount"))).alias("settled_amount"),
    )
    out = inv.join(agg, "shop_id", "left")
    zero = {"paid_skus": 0, "buyers": 0, "orders": 0, "qty": 0, "settled_qty": 0, "settled_amount": 0}
    types = dict(out.dtypes)
    return out.select(
        "shop_id", "listed_items",
        *[F.coalesce(F.col(c), F.lit(v)).cast(types[c]).alias(c) for c, v in zero.items()],
    )


def _top_names(lines_v1: DataFrame, start, end, measure: str, out_name: str, n: int | None) -> DataFrame:
    rows = lines_v1.where(F.col("settled") & F.col("po_type").isNull() & in_window("order_day", start, end))
    agg = rows.groupBy("shop_id", "item_name").agg(
        to_money_sum(F.col(measure)).alias(out_name),
        F.count_distinct("buyer_id").alias("buyers"),
    )
    total = F.sum(out_name).over(Window.partitionBy("shop_id"))
    agg = agg.withColumn("share", ratio_rounded(F.col(out_name), total, 4))
    ranked = top_n_per_group(
        agg, ["shop_id"], [F.col(out_name).desc(), F.col("item_name").asc_nulls_last()], n
    )
    return ranked.select("shop_id", "rank", "item_name", out_name, "buyers", "share")


def top_products_by_sales(lines_v1: DataFrame, start, end, n: int | None = 10) -> DataFrame:
    """Each shop's best-selling product names by settled list amount, with share of the shop."""
    return _top_names(lines_v1, start, end, "list_amount", "amount", n)


def top_products_by_profit(lines_v1: DataFrame, start, end, n: int | None = 10) -> DataFrame:
    """Each shop's most profitable product names, with share of the shop's profit."""
    return _top_names(lines_v1, start, end, "profit", "profit", n)


def purchase_report(lines_v1: DataFrame, start, end) -> DataFrame:
    """Purchases per buying shop by SKU (1), supplier (2) and leaf category (3), in one pass."""
    rows = lines_v1.where(
        (F.col("po_type") == "PO") & in_window("order_day", start, end) & F.col("buyer_shop_id").isNotNull()
    )
    kinds = F.array(
        F.struct(F.lit(1).alias("kind"), F.col("sku_id").alias("dim_id")),
        F.when(F.col("sku_id").isNotNull(), F.struct(F.lit(2).alias("kind"), F.col("shop_id").alias("dim_id"))),
        F.struct(F.lit(3).alias("kind"), F.col("cid").alias("dim_id")),
    )
    tagged = rows.withColumn("_k", F.explode(F.filter(kinds, lambda k: k.isNotNull())))
    return tagged.groupBy(
        "buyer_shop_id", F.col("_k.kind").alias("kind"), F.col("_k.dim_id").alias("dim_id")
    ).agg(
        to_qty_sum(F.col("num")).alias("qty"),
        to_money_sum(F.col("list_amount")).alias("amount"),
    )


def sku_units(lines: DataFrame) -> DataFrame:
    """Ordered quantity and line count per shop and SKU over every current line."""
    return lines.groupBy("shop_id", "sku_id").agg(
        to_qty_sum(F.col("num")).alias("qty"), F.count(F.lit(1)).alias("lines")
    )


def newest_items(items: DataFrame, n: int | None = 10) -> DataFrame:
    """Each shop's newest current items."""
    ranked = top_n_per_group(items, ["shop_id"], [F.col("create_time").desc(), F.col("item_id").desc()], n)
    return ranked.select("shop_id", "rank", "item_id", "item_name", "status", "create_time")


# ---------------------------------------------------------------- traffic


def visitor_level(clicks: DataFrame, keys: list[str]) -> DataFrame:
    """Per visitor within ``keys``: views, dwell and whether the last click is a product page."""
    goods = F.col("page_type") == "goods"
    return clicks.groupBy(*keys, "visitor").agg(
        F.count(F.lit(1)).alias("views"),
        F.min("time_in").alias("_first"),
        F.max("time_in").alias("_last"),
        F.min(F.when(goods, F.col("time_in"))).alias("_gfirst"),
        F.max(F.when(goods, F.col("time_in"))).alias("_glast"),
    ).withColumns(
        {
            "dwell": F.coalesce(seconds_between(F.col("_last"), F.col("_first")), F.lit(0.0)),
            "goods_dwell": F.coalesce(seconds_between(F.col("_glast"), F.col("_gfirst")), F.lit(0.0)),
            "exit_goods": F.coalesce(F.col("_glast") == F.col("_last"), F.lit(False)),
        }
    )


def sku_traffic(click_fact: DataFrame, start, end) -> DataFrame:
    """Per shop, SKU and source (and all): PV, UV, product-page dwell per UV and exit rate."""
    rows = click_fact.where(F.col("sku_id").isNotNull() & in_window("day", start, end))
    rows = with_tags(rows, F.col("source"), name="src")
    v = visitor_level(rows, ["shop_id", "sku_id", "src"])
    agg = v.groupBy("shop_id", "sku_id", "src").agg(
        F.sum("views").alias("pv"),
        F.count(F.lit(1)).alias("uv"),
        F.sum("goods_dwell").alias("_dwell"),
        F.sum(F.col("exit_goods").cast("long")).alias("_exits"),
    )
    return agg.select(
        "shop_id", "sku_id", F.col("src").alias("source"), "pv", "uv",
        safe_ratio(F.col("_dwell"), F.col("uv")).alias("dwell_per_uv"),
        safe_ratio(F.col("_exits"), F.col("uv")).alias("exit_rate"),
    )


def sku_report(lines_v1: DataFrame, traffic: DataFrame, start, end) -> DataFrame:
    """Per shop, SKU and order source (and all): paid sales beside traffic."""
    sales = lines_v1.where(F.col("po_type").isNull() & in_window("order_day", start, end))
    sales = with_tags(sales, F.col("order_source"), name="source")
    paid = F.col("paid") == 2
    agg = sales.groupBy("shop_id", "sku_id", "source").agg(
        to_qty_sum(F.when(paid, F.col("num"))).alias("paid_qty"),
        to_money_sum(F.when(paid, F.col("list_amount"))).alias("paid_amount"),
        F.count_distinct(F.when(paid, F.col("buyer_id"))).alias("paid_buyers"),
        F.count_distinct("buyer_id").alias("ordering_buyers"),
    )
    t = traffic.select("shop_id", "sku_id", "source", "pv", "uv")
    j = agg.join(t, ["shop_id", "sku_id", "source"], "left").fillna(0, subset=["pv", "uv"])
    return j.select(
        "shop_id", "sku_id", "source", "paid_qty", "paid_amount", "paid_buyers", "ordering_buyers",
        F.col("pv").cast("bigint").alias("pv"), F.col("uv").cast("bigint").alias("uv"),
        safe_ratio(F.col("paid_amount"), F.col("uv")).alias("amount_per_uv"),
        safe_ratio(F.col("paid_buyers"), F.col("uv")).alias("paying_buyers_per_uv"),
    )


def traffic_report(click_fact: DataFrame, lines_v1: DataFrame, start, end, pc_orders: bool = True) -> DataFrame:
    """Per shop and source (and all): PV, UV, users, bounce, dwell, PV per UV and buyer conversion.

    Without ``pc_orders``, buyers of orders placed on a PC don't count as converted.
    """
    if not pc_orders:
        lines_v1 = lines_v1.where(~F.col("order_source").eqNullSafe("PC"))
    rows = with_tags(click_fact.where(in_window("day", start, end)), F.col("source"), name="source_tag")
    v = visitor_level(rows, ["shop_id", "source_tag"])
    per_visitor = v.groupBy("shop_id", "source_tag").agg(
        F.sum("views").alias("pv"),
        F.count(F.lit(1)).alias("uv"),
        F.sum(F.when(F.col("views") == 1, 1).otherwise(0)).alias("_one"),
        F.sum("dwell").alias("_dwell"),
    )
    users = rows.where(~blank(F.col("user_id"))).groupBy("shop_id", "source_tag").agg(
        F.count_distinct("user_id").alias("new_user")
    )
    buyers = with_tags(
        lines_v1.where(F.col("settled") & F.col("po_type").isNull() & in_window("order_day", start, end)),
        F.col("order_source"), name="source_tag",
    ).groupBy("shop_id", "source_tag").agg(F.count_distinct("buyer_id").alias("_buyers"))
    j = per_visitor.join(users, ["shop_id", "source_tag"], "left").join(buyers, ["shop_id", "source_tag"], "left")
    return j.select(
        "shop_id", F.col("source_tag").alias("source"), "pv", "uv",
        F.coalesce(F.col("new_user"), F.lit(0)).cast("bigint").alias("new_user"),
        safe_ratio(F.col("_one"), F.col("uv")).alias("bounce_rate"),
        safe_ratio(F.col("_dwell"), F.col("uv")).alias("dwell_per_uv"),
        safe_ratio(F.col("pv"), F.col("uv")).alias("pv_per_uv"),
        safe_ratio(F.coalesce(F.col("_buyers"), F.lit(0)), F.col("uv")).alias("buyer_conversion"),
    )


def visitor_last_event(click_fact: DataFrame) -> DataFrame:
    """The latest click of each visitor on each SKU, smallest event on a time tie."""
    rows = click_fact.where(F.col("sku_id").isNotNull())
    order_key = F.struct(
        F.coalesce(-F.unix_micros("time_in"), F.lit(2**63 - 1)).alias("t"), F.col("event").alias("e")
    )
    agg = rows.groupBy("shop_id", "visitor", "sku_id").agg(
        F.min_by(F.struct("time_in", "event", "page_type"), order_key).alias("_last"),
        F.count(F.lit(1)).alias("clicks"),
    )
    return agg.select(
        "shop_id", "visitor", "sku_id",
        F.col("_last.time_in").alias("last_time"),
        F.col("_last.event").alias("last_event"),
        F.col("_last.page_type").alias("last_page_type"),
        "clicks",
    )


# ---------------------------------------------------------------- refund handling and stock flow


def refund_report(
    refund_fact: DataFrame, refunds: DataFrame, lines_v1: DataFrame, ship_v1: DataFrame, start, end
) -> DataFrame:
    """Per shop and view: mean handling minutes, refunded amount, successes and refund rate.

    Handling time of a successful request runs from its creation to its
    current version's change time; unsuccessful requests count as 0 in the
    mean, which is floored to whole minutes.  Wholesale (TB) refunds count
    only when the order has a return shipment, and their rate divides by the
    paid sales lines that were shipped.
    """
    times = refunds.select(
        F.col("id").alias("refund_id"),
        seconds_between(F.coalesce(F.col("modify_time"), F.col("create_time")), F.col("create_time")).alias("_secs"),
    )
    returned = ship_v1.where(F.col("is_return")).select("order_id").distinct().withColumn("_returned", F.lit(True))
    rows = (
        refund_fact.where(in_window("refund_day", start, end))
        .select("refund_id", "order_id", "shop_id", "refund_status", "refund_amount", "channel")
    )
    rows = rows.join(times, "refund_id", "left").join(returned, "order_id", "left")
    tag = F.when(F.col("channel") == "TC", F.lit("TC")).otherwise(F.lit("TB"))
    rows = rows.withColumn("_tag", tag).where((F.col("_tag") == "TC") | F.col("_returned").isNotNull())
    per_request = rows.groupBy("shop_id", "_tag", "refund_id").agg(
        F.max(F.col("refund_status") == 6).alias("_ok"),
        F.max("_secs").alias("_secs"),
        to_money_sum(F.col("refund_amount")).alias("_amount"),
    )
    tagged = with_tags(per_request, F.col("_tag"))
    ok = F.col("_ok")
    agg = tagged.groupBy("shop_id", "tag").agg(
        F.floor(F.avg(F.when(ok, F.col("_secs") / 60.0).otherwise(0.0))).cast("bigint").alias("mean_minutes"),
        to_money_sum(F.when(ok, F.col("_amount"))).alias("refunded_amount"),
        F.count_distinct(F.when(ok, F.col("refund_id"))).alias("successes"),
    )
    shipped = ship_v1.where(~F.col("is_return")).select(F.col("order_detail_id").alias("line_id")).distinct()
    sales = lines_v1.where(F.col("po_type").isNull() & (F.col("paid") == 2) & in_window("order_day", start, end))
    sales = sales.join(shipped.withColumn("_shipped", F.lit(True)), "line_id", "left").where(
        (F.col("channel") == "TC") | F.col("_shipped").isNotNull()
    )
    paid = with_tags(sales, F.col("channel")).groupBy("shop_id", "tag").agg(F.count(F.lit(1)).alias("paid_lines"))
    j = agg.join(paid, ["shop_id", "tag"], "left")
    pl = F.coalesce(F.col("paid_lines"), F.lit(0)).cast("bigint")
    return j.select(
        "shop_id", "tag", "mean_minutes", "refunded_amount", "successes", pl.alias("paid_lines"),
        ratio_rounded(F.col("successes"), pl, 4).alias("refund_rate"),
    )


def stock_flow_report(ship_v1: DataFrame, bills: DataFrame, start, end) -> DataFrame:
    """Quantity out (shipments) and back in (return bills) per shop, by SKU (1) and warehouse (2).

    Bills that are cancelled (status 3) are not valid stock movements.  The
    warehouse is the current bill's warehouse code.
    """
    wh = bills.select(F.col("id").alias("bill_id"), "warehouse_code")
    rows = (
        ship_v1.where(in_window("ship_day", start, end) & (F.col("bill_status") != 3))
        .join(wh, "bill_id", "left")
    )
    kinds = F.array(
        F.struct(F.lit(1).alias("kind"), F.col("sku_id").cast("string").alias("dim_id")),
        F.struct(F.lit(2).alias("kind"), F.col("warehouse_code").alias("dim_id")),
    )
    qty = F.coalesce(F.col("real_outbound_num"), F.lit(0))
    t = rows.withColumn("_k", F.explode(kinds))
    return t.groupBy("shop_id", F.col("_k.kind").alias("kind"), F.col("_k.dim_id").alias("dim_id")).agg(
        to_qty_sum(F.when(F.col("is_return"), qty)).alias("in_qty"),
        to_qty_sum(F.when(~F.col("is_return"), qty)).alias("out_qty"),
    )
