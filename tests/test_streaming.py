"""Streams equal their batch twins, across a restart; stateful rules on hand-built events."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import threading

import pandas as pd
import pytest
from pyspark.sql import functions as F
from marketlens.plans.facts import current_items
from marketlens.sources.tables import SCHEMAS, Extracts
from marketlens.streaming import changes as CH
from marketlens.streaming import clicks as CS


def _arrive(log, where, src):
    """Append a part of the change log to the folder that the stream reads."""
    log.where(where).coalesce(1).write.mode("append").parquet(src)


def _same(got, expected):
    got = got.select(expected.columns)
    return got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_no_shuffle_of_clicks_carries_whole_lines(spark, sf0001, capsys):
    x = Extracts(spark, sf0001)
    CS.click_stream(x.click_log, current_items(x), x.ip_ranges).explain("formatted")
    shuffled = re.findall(r"\) Exchange\s*\nInput [^\n]*", capsys.readouterr().out)
    assert shuffled and not any(re.search(r"\bline#", columns) for columns in shuffled)


def test_normalize_counts_replays_once(spark, sf001):
    log = spark.read.schema(SCHEMAS["binlog_entries"]).parquet(os.path.join(sf001, "binlog_entries.parquet"))
    ev = CH.normalize_changes(log)
    assert ev.groupBy(*CH.LOG_POSITION).count().where("count > 1").count() == 0
    rows = log.where("entry_type = 'ROWDATA'").dropDuplicates(["log_file", "log_offset"]).select(F.size("rows").alias("n"))
    assert ev.count() == rows.agg(F.sum("n")).collect()[0][0]


def test_shipment_join_matches_pairs_split_across_batches(spark, sf001, scratch_dir):
    log = spark.read.schema(SCHEMAS["binlog_entries"]).parquet(os.path.join(sf001, "binlog_entries.parquet"))
    ev = CH.normalize_changes(log)
    heads = ev.where("table_name = 'outbound_bill' AND event_type = 'insert'").select(
        F.col("execute_time").alias("h"), F.col("columns")["id"].alias("bill")
    )
    lines = ev.where("table_name = 'outbound_bill_detail' AND event_type = 'insert'").select(
        F.col("execute_time").alias("l"), F.col("columns")["outbound_bill_id"].alias("bill")
    )
    straddle = heads.join(lines, "bill").where("l > h AND l <= h + INTERVAL 10 SECONDS").orderBy("h").first()
    assert straddle is not None
    matcher, found = CH.ShipmentMatcher(scratch_dir), []
    for batch, part in enumerate([ev.where(F.col("execute_time") <= straddle.h), ev.where(F.col("execute_time") > straddle.h)]):
        part = part.withColumn("log_day", CH.log_day())
        found.append(matcher(part, batch))
    assert _same(found[0].unionByName(found[1]), CH.shipment_join(ev))


def _brute_force_flags(events: pd.DataFrame) -> dict:
    """The rule read literally, over every earlier event of the pair, with no state or pruning."""
    out = {}
    day = 86_400_000_000
    events = events.sort_values(["log_file", "log_offset", "row_index"])
    for _, pair in events.groupby(["shop_id", "buyer_id"], sort=False):
        rows = pair.to_dict("records")
        flags = []
        for i, e in enumerate(rows):
            paying = e["paid"] == 2 and e["buyer_id"] != 0
            flag = 0
            if paying:
                earlier = [(r, f) for r, f in zip(rows[:i], flags) if r["paid"] == 2 and r["buyer_id"] != 0]
                own_flagged = any(f == 1 for r, f in earlier if r["order_id"] == e["order_id"])
                others = [r["_t"] for r, _ in earlier if r["order_id"] != e["order_id"]]
                flag = 1 if own_flagged or not others or (e["_t"] - max(others)) // day > 365 else 0
            flags.append(flag)
            out[(e["log_file"], e["log_offset"], e["row_index"])] = flag
    return out


def _live_frames(root):
    from helpers import duck
    from marketlens.plans import oracle_sql as Q

    con = duck(root)
    orders = con.sql(Q.LIVE_ORDERS_SQL).df()
    lines = con.sql(Q.LIVE_LINES_SQL).df()
    refunds = con.sql(Q.LIVE_REFUNDS_SQL).df()
    rlines = con.sql(Q.LIVE_REFUND_LINES_SQL).df()
    clicks = con.sql(Q.CLICK_STREAM_SQL).df()
    events = con.sql(Q.ORDER_EVENTS_SQL).df()
    return orders, lines, refunds, rlines, clicks, events


def _flags_frame(events):
    ev = events[events["event_type"] != "delete"].copy()
    ev["_t"] = (ev["payment_time"].fillna(ev["execute_time"]).astype("datetime64[us]").astype("int64"))
    flags = _brute_force_flags(ev)
    ev["new_buyer"] = [flags[(a, b, c)] for a, b, c in zip(ev["log_file"], ev["log_offset"], ev["row_index"])]
    return ev
