"""Deliveries, stock and members on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.plans import shops as S
from marketlens.sources.tables import SCHEMAS


def day(n: int) -> dt.date:
    return dt.date(2026, 3, n)


def at(n: int) -> dt.datetime:
    return dt.datetime(2026, 3, n, 12, tzinfo=dt.timezone.utc)


def table(spark, name, *rows):
    columns = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name])


def test_province_of_the_latest_address(spark):
    order = dict(shop_id=1, order_type=1, paid=2, refund=0, create_time=at(2), dt=day(2))
    orders = table(
        spark, "trade_orders",
        order | dict(order_id=1, buyer_id=7, total_money=Decimal(30)),
        order | dict(order_id=2, buyer_id=8, total_money=Decimal(10), order_type=2),
        order | dict(order_id=3, buyer_id=9, total_money=Decimal(99), paid=1),
    )
    places = table(
        spark, "order_deliveries",
        dict(id=1, order_id=1, kind=1, province_name="A", create_time=at(2), dt=day(2)),
        dict(id=1, order_id=1, kind=1, province_name="B", create_time=at(2), modify_time=at(3), dt=day(3)),
    )
    got = {(r.channel, r.province_name): (r.buyers, r.order_total, r.share) for r in S.province_sales(orders, places, day(1), day(5)).collect()}
    assert got == {
        ("all", "B"): (1, 30, 0.75), ("TC", "B"): (1, 30, 0.75), ("all", None): (1, 10, 0.25), ("TB", None): (1, 10, 0.25),
    }


def test_stock_left_of_the_latest_version(spark):
    lot = dict(id=1, shop_id=1, sku_code="S ", warehouse_code=" ", inbound_num=Decimal(10), price=Decimal(2), create_time=at(1), dt=day(1))
    lots = table(
        spark, "stock_lots",
        lot | dict(used_num=Decimal(1)), lot | dict(used_num=Decimal(4), update_time=at(2), dt=day(2)),
        lot | dict(id=2, used_num=None, sku_code="S"),
    )
    got = {(r.dimension, r.code): (r.remaining_qty, r.remaining_value) for r in S.stock_value_report(lots).collect()}
    assert got == {("sku", "S"): (6, 12), ("warehouse", None): (6, 12), ("brand", None): (6, 12)}


def members(spark):
    one = dict(shop_id=1, vip_name="club", user_id=5, create_time=at(1), dt=day(1), user_grade_code=2)
    return table(
        spark, "shop_members",
        one | dict(id=1), one | dict(id=1, user_grade_code=3, modify_time=at(2), dt=day(2)),
        one | dict(id=9, user_grade_code=1, create_time=at(4), dt=day(4)),
        one | dict(id=2, user_id=6, create_time=at(3), dt=day(3)),
    )


def test_member_keeps_first_creation_and_latest_direction(spark):
    got = {r.user_id: r for r in S.member_snapshot(members(spark)).collect()}
    assert len(got) == 2
    assert (got[5].upgraded, got[5].downgraded, got[5].user_grade_code, got[5].changed_day) == (0, 1, 1, day(4))
    assert got[5].create_time == S.member_snapshot(members(spark), day(1)).first().create_time
    assert (got[6].upgraded, got[6].downgraded) == (0, 0)
    assert {r.user_id: r.upgraded for r in S.member_snapshot(members(spark), day(2)).collect()} == {5: 1}


def test_membership_totals_carry_over_days(spark):
    links = table(
        spark, "shop_links",
        dict(id=1, shop_id=1, kind=1, create_time=at(2), dt=day(2)),
        dict(id=2, shop_id=1, kind=2, store_shop_id=8, create_time=at(2), dt=day(2)),
        dict(id=3, shop_id=1, kind=2, store_shop_id=8, create_time=at(3), dt=day(3)),
    )
    clicks = spark.createDataFrame([(1, "6", day(2)), (1, "6", day(3)), (1, "6", day(3))], "shop_id bigint, user_id string, day date")
    rows = S.membership_summary(members(spark), links, clicks, day(2), day(4)).orderBy("day").collect()
    assert [r.total_members for r in rows] == [1, 2, 2]
    assert [r.new_members for r in rows] == [0, 1, 0]
    assert [r.upgraded_members for r in rows] == [1, 0, 0]
    assert [r.visiting_members for r in rows] == [0, 1, 0]
    assert [r.total_followers for r in rows] == [1, 1, 1]
    assert [r.total_client_stores for r in rows] == [1, 1, 1]
