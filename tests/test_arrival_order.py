"""Feeds give the same rows in whatever order files and lines arrive."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marketlens.plans.beacons import beacon_fields, decode_beacons
from marketlens.plans.dashboards import customer_mix
from marketlens.sources.sinks import overwrite_partitions
from marketlens.streaming import changes, clicks


def test_event_catalogue_ignores_the_order_of_batches(spark):
    def line(hour, title, extra):  # made-up log lines
        return (f'x INFO [collector-1] track:{{"event":"page_H5_goods","title":{title},"userId":"1"{extra}}}', dt.datetime(2026, 3, 1, hour))

    early, late = [
        clicks.catalog_entries(spark.createDataFrame([row], "line string, received_at timestamp"))
        for row in (line(1, "null", ""), line(5, '"Later"', ',"ip":"1.1.1.1"'))
    ]
    rows = [clicks.event_field_catalog(clicks.merge_catalog(a, b)).first() for a, b in ((early, late), (late, early))]
    assert rows[0] == rows[1]
    assert rows[0].title is None and rows[0].fields == ["event", "ip", "title", "userId"]


def test_repeated_beacon_key_keeps_its_first_value(spark):
    row = spark.sql("SELECT 'a=1&b=x%20y&a=2&c&d=e=f' AS beacon").select(beacon_fields(F.col("beacon")).alias("f")).first()
    assert row.f == {"a": "1", "b": "x y", "c": None, "d": "e=f"}


def test_new_buyers_are_told_within_each_view(spark):
    day = dt.date
    rows = [
        (shop, tag, buyer, when, True, 10)
        for shop, tag in ((1, "TC"), (2, "TB"), (3, "TG"))
        for buyer, days in ((5, [day(2026, 2, 1), day(2026, 3, 10)]), (6, [day(2026, 3, 11)]))
        for when in days
    ]
    deal = spark.createDataFrame(rows, "shop_id long, tag string, buyer_id long, day date, is_settled boolean, amount long")
    found = {(r.shop_id, r.kind): r.settled_buyers for r in customer_mix(deal, "2026-03-05", "2026-03-25").collect()}
    assert found == {(shop, kind): 1 for shop in (1, 2, 3) for kind in ("new", "returning")}


def test_a_large_day_is_written_by_several_tasks(spark, scratch_dir):
    rows = spark.range(400_000).select(F.lit("2026-03-01").alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    try:
        for _ in range(2):
            overwrite_partitions(rows, f"{scratch_dir}/t", ["day"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = [f for f in os.listdir(f"{scratch_dir}/t/day=2026-03-01") if f.endswith(".parquet")]
    assert len(files) > 1 and spark.read.parquet(f"{scratch_dir}/t").count() == 400_000


def test_each_beacon_is_decoded_once(spark):
    beacons = spark.sql("SELECT concat('shopId=1&event=page_H5_goods&ip=1.1.1.1&n=', id) AS beacon FROM range(3)")  # made-up beacons
    clicks = decode_beacons(beacons)
    plan = clicks._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("UrlCodec.decode") == 2  # once for keys, once for values
    assert {r.fields["n"] for r in clicks.collect()} == {"0", "1", "2"}
