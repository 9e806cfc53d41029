"""Deliveries, stock, members and followers of shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import change_time, ratio_rounded, to_money_sum
from marketlens.operators.versions import latest_per_key
from marketlens.plans.reports import ALL, deal_rows, in_window, with_tags

ADDRESS, PICKUP = 1, 2
FOLLOWER, CLIENT_STORE = 1, 2
MEMBER = ["shop_id", "vip_name", "user_id"]


def current_delivery(deliveries: DataFrame, kind: int) -> DataFrame:
    """Each order's latest record of one kind; an order that changed its mind counts at the last place."""
    newest = [change_time().desc_nulls_last(), F.col("id").desc(), F.col("dt").desc()]
    return latest_per_key(deliveries.where(F.col("kind") == kind), ["order_id"], newest)


def province_sales(orders: DataFrame, deliveries: DataFrame, start, end) -> DataFrame:
    """Settled buyers, order total and share per shop, channel and province.

    Orders without an address count under a null province.  Every share is of
    the shop's total over all channels.
    """
    places = current_delivery(deliveries, ADDRESS).select("order_id", "province_name")
    settled = orders.withColumn("order_day", F.to_date("create_time")).where(
        (F.col("paid") == 2) & (F.col("refund") == 0) & in_window("order_day", start, end)
    )
    channel = F.when(F.col("order_type") == 1, "TC").otherwise("TB")
    sums = with_tags(settled.join(places, "order_id", "left"), channel, "channel").groupBy(
        "shop_id", "channel", "province_name"
    ).agg(
        F.count_distinct(F.coalesce("buyer_id", "buyer_shop_id")).alias("buyers"),
        to_money_sum(F.col("total_money")).alias("order_total"),
    )
    # One row per province and channel is left of each shop.
    whole = F.sum(F.when(F.col("channel") == ALL, F.col("order_total"))).over(Window.partitionBy("shop_id"))
    return sums.withColumn("share", ratio_rounded(F.col("order_total"), whole, 4))


def pickup_report(lines_v1: DataFrame, ship_v1: DataFrame, deliveries: DataFrame, start, end) -> DataFrame:
    """Pickup points used, lines, amount and income of collected orders, retail plus wholesale.

    Amount and income are those of the deal report, so wholesale income is the cost of what was shipped.
    """
    picks = current_delivery(deliveries, PICKUP).select("order_id", "pick_id")
    rows = deal_rows(lines_v1.join(picks, "order_id"), ship_v1, start, end, keep=("pick_id",))
    return rows.groupBy("shop_id").agg(
        F.count_distinct("pick_id").alias("pickup_points"),
        F.count("*").alias("lines"),
        to_money_sum(F.col("amount")).alias("amount"),
        to_money_sum(F.col("income")).alias("income"),
    )


def stock_value_report(lots: DataFrame) -> DataFrame:
    """Remaining quantity and value per shop, by SKU code, warehouse and brand.

    ``lots`` holds every version of a lot; the latest counts.  A lot without a
    received or a used quantity has nothing left.  Blank codes count as null.
    """
    newest = [change_time("update_time").desc_nulls_last(), F.col("dt").desc()]
    left = F.coalesce(F.col("inbound_num") - F.col("used_num"), F.lit(0))

    def view(name: str, code: str, label: str):
        text = F.rtrim(F.col(code).cast("string"))
        return F.struct(F.lit(name).alias("dimension"), F.when(text != "", text).alias("code"), F.col(label).alias("name"))

    views = F.array(
        view("sku", "sku_code", "item_name"), view("warehouse", "warehouse_code", "warehouse_name"),
        view("brand", "brand_id", "brand_name"),
    )
    rows = latest_per_key(lots, ["id"], newest).select(
        "shop_id", left.alias("left"), (left * F.coalesce("price", F.lit(0))).alias("value"), F.inline(views)
    )
    return rows.groupBy("shop_id", "dimension", "code").agg(
        F.max("name").alias("name"),
        F.sum("left").cast("decimal(38,4)").alias("remaining_qty"),
        to_money_sum(F.col("value")).alias("remaining_value"),
    )


def member_days(members: DataFrame) -> DataFrame:
    """Each member's state on every extract day that names the member, with the grade's direction.

    A member is a shop, programme and user, whatever the number of ids.
    ``upgraded`` and ``downgraded`` compare with the member's day before in
    the extracts and are 0 on the first one.
    """
    newest = [change_time().desc_nulls_last(), F.col("id").desc()]
    daily = latest_per_key(members, [*MEMBER, "dt"], newest)
    past = Window.partitionBy(*MEMBER).orderBy("dt")
    before = F.lag("user_grade_code").over(past)
    return daily.select(
        *MEMBER, "dt", "user_grade_code", "grade_name", "vip_status",
        F.min("create_time").over(past).alias("create_time"),
        F.when(F.col("user_grade_code") > before, 1).otherwise(0).alias("upgraded"),
        F.when(F.col("user_grade_code") < before, 1).otherwise(0).alias("downgraded"),
    )


def member_snapshot(members: DataFrame, day=None) -> DataFrame:
    """Every member as of ``day`` (default: the last extract), with the flags of the latest change."""
    known = members if day is None else members.where(F.col("dt") <= F.lit(day).cast("date"))
    return latest_per_key(member_days(known), MEMBER, [F.col("dt").desc()]).withColumnRenamed("dt", "changed_day")


def membership_summary(members: DataFrame, links: DataFrame, clicks: DataFrame, start, end) -> DataFrame:
    """Members, followers and client stores per shop and day: totals and what is new.

    Each counts from the day it was created, once however often it was
    recorded; a follower without a user counts by the link.  ``visiting_members``
    are users with a click in the shop that day who are members by then.
    Days are those of the range, for every shop that has any of them.
    """
    days = member_days(members)
    joined = days.groupBy(*MEMBER).agg(F.to_date(F.min("create_time")).alias("day"))
    who = F.when(F.col("kind") == CLIENT_STORE, F.col("store_shop_id")).otherwise(F.coalesce("user_id", -F.col("id")))
    linked = links.groupBy("shop_id", "kind", who.alias("who")).agg(F.to_date(F.min("create_time")).alias("day"))
    since = joined.groupBy("shop_id", F.col("user_id").cast("string").alias("user_id")).agg(F.min("day").alias("since"))
    visits = clicks.where(in_window("day", start, end)).select("shop_id", "user_id", "day").distinct()
    visiting = visits.join(since, ["shop_id", "user_id"]).where("day >= since")

    measures = ["new_members", "upgraded_members", "visiting_members", "new_followers", "new_client_stores"]

    def counted(df: DataFrame, measure: str) -> DataFrame:
        ones = [F.lit(int(m == measure)).cast("bigint").alias(m) for m in measures]
        return df.select("shop_id", "day", *ones)

    events = (
        counted(joined, "new_members")
        .unionByName(counted(days.where("upgraded = 1").withColumnRenamed("dt", "day"), "upgraded_members"))
        .unionByName(counted(visiting, "visiting_members"))
        .unionByName(counted(linked.where(F.col("kind") == FOLLOWER), "new_followers"))
        .unionByName(counted(linked.where(F.col("kind") == CLIENT_STORE), "new_client_stores"))
    )
    sums = events.groupBy("shop_id", "day").agg(*[F.sum(m).alias(m) for m in measures])
    calendar = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day")
    every_day = counted(sums.select("shop_id").distinct().select("shop_id", calendar), "")
    per_day = sums.unionByName(every_day).groupBy("shop_id", "day").agg(*[F.sum(m).alias(m) for m in measures])
    so_far = Window.partitionBy("shop_id").orderBy("day")
    totals = {f"total_{m}": F.sum(f"new_{m}").over(so_far) for m in ("members", "followers", "client_stores")}
    return per_day.withColumns(totals).where(in_window("day", start, end)).select("shop_id", "day", *totals, *measures)
