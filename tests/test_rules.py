"""Business rules on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from marketlens.functions.columns import ip_number, split_region
from marketlens.operators.versions import current_version
from marketlens.plans import clicks as C
from marketlens.plans import reports as R
from marketlens.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 10, 8, 0, 0)


def test_current_version_prefers_change_time_then_later_extract(spark):
    rows = [
        (1, T0, None, dt.date(2026, 3, 10), "a"),
        (1, T0, T0 + dt.timedelta(hours=1), dt.date(2026, 3, 10), "b"),
        (1, T0, T0 + dt.timedelta(hours=1), dt.date(2026, 3, 12), "c"),  # late copy of the change
        (1, T0, T0 + dt.timedelta(hours=1), dt.date(2026, 3, 12), "c"),  # exact repeat
        (2, T0, None, dt.date(2026, 3, 10), "x"),
    ]
    df = spark.createDataFrame(rows, "k bigint, create_time timestamp, modify_time timestamp, dt date, v string")
    got = {r.k: r.v for r in current_version(df, "k").collect()}
    assert got == {1: "c", 2: "x"}


def test_region_split_examples(spark):
    df = spark.createDataFrame(
        [("河南省郑州市",), ("北京市海淀区",), ("北京市",), ("unknown",), ("河南省",), ("局域网",)], "loc string"
    )
    prov, city = split_region(F.col("loc"))
    got = {r.loc: (r.p, r.c) for r in df.select("loc", prov.alias("p"), city.alias("c")).collect()}
    assert got == {
        "河南省郑州市": ("河南省", "郑州市"),
        "北京市海淀区": ("北京市", "海淀区"),
        "北京市": ("北京", ""),
        "unknown": ("unknown", ""),
        "河南省": ("河南省", ""),
        "局域网": ("局域网", ""),
    }


def test_ip_number_rejects_malformed(spark):
    df = spark.createDataFrame([("1.2.3.4",), ("256.1.1.1",), ("1.2.3",), ("",), (" 1.2.3.4",), ("255.255.255.255",)], "ip string")
    got = {r.ip: r.n for r in df.select("ip", ip_number(F.col("ip")).alias("n")).collect()}
    assert got == {"1.2.3.4": 16909060, "256.1.1.1": None, "1.2.3": None, "": None, " 1.2.3.4": None,
                   "255.255.255.255": 4294967295}


def _log(spark, lines):
    rows = [(line, T0 + dt.timedelta(seconds=i), "c0") for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["click_log"])


def test_click_fact_cleaning(spark):
    # Made-up collector lines for the test, one per odd case.
    good = '{"timeIn":"1773144000000","shopId":"7","ip":"1.2.3.4","loginToken":"","skuId":"55","itemId":"","event":"page_H5_goods","userId":"u1"}'
    lines = [
        "2026-03-10 INFO [collector-0] track:" + good,
        "2026-03-10 INFO [collector-0] track:" + good,  # resent line
        "2026-03-10 INFO [collector-0] heartbeat",  # no marker
        '2026-03-10 INFO [collector-0] track:{"timeIn":1773144000000,"shopId":"7"',  # truncated JSON
        "2026-03-10 INFO [collector-0] track:" + good.replace("page_H5_goods", "null"),  # event text null
        "2026-03-10 INFO [collector-0] track:" + good.replace('"shopId":"7"', '"shopId":" "'),  # blank shop
        "2026-03-10 INFO [collector-0] track:" + good.replace('"ip":"1.2.3.4"', '"ip":""'),  # no visitor
        "2026-03-10 INFO [collector-0] track:" + good.replace('"loginToken":""', '"loginToken":"tk9"') + " track:tail",
    ]
    ranges = spark.createDataFrame([(16909056, 16909311, "河南省郑州市")], SCHEMAS["ip_ranges"])
    rows = C.click_fact(_log(spark, lines), ranges).orderBy("visitor").collect()
    assert len(rows) == 2
    anon, token = rows
    assert anon.visitor == "1.2.3.4" and anon.login_token == "" and anon.sku_id == 55 and anon.item_id is None
    assert token.visitor == "tk9"
    assert anon.source == "H5" and anon.page_type == "goods" and anon.province == "河南省" and anon.city == "郑州市"
    assert anon.day == dt.date(2026, 3, 10)


def test_top_names_ties_keep_ten_rows(spark):
    lines = spark.createDataFrame(
        [(1, f"n{i:02d}", Decimal("10.00"), 100 + i % 3, True, None, dt.date(2026, 3, 15)) for i in range(12)],
        "shop_id bigint, item_name string, list_amount decimal(18,2), buyer_id bigint, settled boolean,"
        " po_type string, order_day date",
    )
    out = R.top_products_by_sales(lines, dt.date(2026, 3, 13), dt.date(2026, 3, 20)).orderBy("rank").collect()
    assert len(out) == 10
    assert [r.item_name for r in out] == [f"n{i:02d}" for i in range(10)]
    assert all(r.share == 0.0833 for r in out)


def test_refund_reason_shares(spark):
    rows = [
        (1, "A", 10, 6, Decimal("10.00"), "TC"),
        (1, "A", 11, 3, Decimal("10.00"), "TC"),
        (1, "B", 12, 6, Decimal("20.00"), "TC"),
    ]
    fact = spark.createDataFrame(
        [(s, r, i, st, a, ch, dt.date(2026, 3, 15)) for s, r, i, st, a, ch in rows],
        "shop_id bigint, refund_reason string, refund_id bigint, refund_status int, refund_amount decimal(18,2),"
        " channel string, refund_day date",
    )
    out = {
        (r.tag, r.refund_reason): r
        for r in R.refund_reasons(fact, dt.date(2026, 3, 13), dt.date(2026, 3, 20)).collect()
    }
    a = out[("TC", "A")]
    assert (a.success_share, a.amount_share) == (0.33, 0.25)
    assert out[("all", "B")].refunded_amount == Decimal("20.00")


def test_traffic_example(spark):
    clicks = spark.createDataFrame(
        [
            (1, "tk", "tk", "1.1.1.1", "u", None, "H5", "goods", T0, dt.date(2026, 3, 15)),
            (1, "tk", "tk", "1.1.1.1", "u", None, "H5", "goods", T0 + dt.timedelta(seconds=30), dt.date(2026, 3, 15)),
            (1, "9.9.9.9", "", "9.9.9.9", "", None, "H5", "home", T0, dt.date(2026, 3, 15)),
        ],
        "shop_id bigint, visitor string, login_token string, ip string, user_id string, sku_id bigint,"
        " source string, page_type string, time_in timestamp, day date",
    )
    lines = spark.createDataFrame(
        [], "shop_id bigint, buyer_id bigint, settled boolean, po_type string, order_day date, order_source string"
    )
    r = {x.source: x for x in R.traffic_report(clicks, lines, dt.date(2026, 3, 13), dt.date(2026, 3, 20)).collect()}
    assert (r["all"].pv, r["all"].uv, r["all"].dwell_per_uv, r["all"].bounce_rate) == (3, 2, 15.0, 0.5)


def test_range_lookup_without_broadcast_gives_the_same_rows(spark, sf001):
    from marketlens.operators.rangejoin import lookup_range
    from marketlens.sources.tables import Extracts

    x = Extracts(spark, sf001)
    ips = C.parsed_payloads(x.click_log).select("ip").distinct()
    key = ip_number(F.col("ip"))
    small = lookup_range(ips, key, x.ip_ranges, "ip_start", "ip_end", ["location"])
    big = lookup_range(ips, key, x.ip_ranges, "ip_start", "ip_end", ["location"], broadcast_max_rows=0)
    assert small.exceptAll(big).count() == 0 and big.exceptAll(small).count() == 0


def test_the_click_shuffle_carries_only_what_tells_lines_apart(spark):
    # Made-up tracking lines: one sent twice, one that differs in its title only, one without times and ids.
    payload = '{"timeIn": "1773500000000", "shopId": "5", "ip": "1.2.3.4", "event": "page_H5_goods", "skuId": "7", "title": "%s"}'
    lines = [f"track:{payload % 'a'}"] * 2 + [f"track:{payload % 'b'}", 'track:{"shopId": "5", "loginToken": "t", "event": "home"}']
    ranges = spark.createDataFrame([(0, 2**32 - 1, "Guangdong Shenzhen")], "ip_start bigint, ip_end bigint, location string")
    log = _log(spark, lines)
    clicks = C.distinct_clicks(C.clean_clicks(C.parsed_payloads(log)), ranges)
    rows = clicks.select("visitor", "source", "page_type", F.col("day").cast("string"), "line_hash").collect()
    day = "2026-03-14"
    assert sorted(map(repr, rows)) == sorted(
        repr(Row(visitor=v, source=s, page_type=p, day=d, line_hash=hashlib.sha256(line.encode()).hexdigest()))
        for v, s, p, d, line in [
            ("1.2.3.4", "H5", "goods", day, lines[0]), ("1.2.3.4", "H5", "goods", day, lines[2]),
            ("t", None, None, None, lines[3]),
        ]
    )
    plan = C.click_fact(log, ranges)._jdf.queryExecution().executedPlan().toString()
    keys = re.search(r"hashpartitioning\((.*?line_hash.*?)\)", plan).group(1)
    assert not set(re.findall(r"(\w+)#", keys)) & {"visitor", "source", "page_type", "day"}
