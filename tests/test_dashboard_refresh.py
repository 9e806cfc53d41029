"""Dashboards refreshed from stored summaries, and pruned reads of stored histories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions.columns import to_money_sum
from marketlens.jobs import dashboards, history, warehouse
from marketlens.jobs.model import DASHBOARD_RANGE
from marketlens.jobs.refresh import DASHBOARDS, RANGES, StoredSummaries, dashboard_refresh, refresh_dashboards
from marketlens.plans import dashboards as plans
from marketlens.plans import summaries
from marketlens.sources.sinks import write_measured_report


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_each_stored_dashboard_equals_the_one_run_alone(spark, sf0001, scratch_dir):
    store, tables = f"{scratch_dir}/summaries", f"{scratch_dir}/boards"
    ranges = RANGES | {"range": DASHBOARD_RANGE}
    totals = dashboard_refresh(spark, sf0001, ranges, store, tables)
    counts = {(r.dashboard, r.range_name): r.row_count for r in totals.collect()}
    assert set(counts) == {(name, label) for name in DASHBOARDS for label in ranges}
    again = refresh_dashboards(StoredSummaries(spark, store), tables, {"range": DASHBOARD_RANGE})
    for (name, label), folder in again.items():
        stored = spark.read.parquet(folder)
        alone = getattr(dashboards, name)(spark, sf0001)
        assert rows_of(stored.select(*alone.columns)) == rows_of(alone), name
        assert stored.count() == counts[name, label]


def test_a_past_day_opens_only_rows_created_by_then(spark, sf0001, scratch_dir):
    warehouse.load_histories(spark, sf0001, scratch_dir)
    day = dt.date(2026, 3, 15)
    then = warehouse.stored_as_of(spark, scratch_dir, "trade_orders", day)
    columns = ["order_id", "status", "paid", "refund", "total_money", F.col("valid_from").alias("as_of_change_day")]
    assert rows_of(then.select(*columns)) == rows_of(history.history_as_of(spark, sf0001, day))
    plan = then._jdf.queryExecution().executedPlan().toString()
    assert "create_day" in plan.split("PartitionFilters:")[1].split("PushedFilters")[0]


def test_buyer_days_give_the_same_dashboards_as_all_deals(spark):
    day, later = dt.date(2026, 3, 20), dt.date(2026, 3, 21)
    grain = [
        (day, "ALL", 1, 7, 11, 100, 2, True, "PO"),
        (day, "ALL", 1, 7, 12, 100, 2, True, "PO"),
        (day, "ALL", 1, 7, None, 101, 1, False, None),
        (day, "ALL", 1, None, 11, 102, 2, True, "PO"),
        (day, "TC", 1, 7, 11, 100, 2, True, "PO"),
        (day, "TB", 1, 7, 12, 103, 2, False, None),
        (day, "TB", None, 8, None, None, 2, True, None),
        (later, "ALL", 1, 7, 11, 104, None, False, None),
    ]
    rows = [(*row, n + 1, Decimal(n), Decimal(3 * n), Decimal(-n)) for n, row in enumerate(grain)]
    deals = spark.createDataFrame(
        rows * 2,
        "day date, tag string, shop_id bigint, buyer_id bigint, sku_id bigint, order_id bigint, paid int,"
        " is_settled boolean, po_flag string, lines bigint, paid_amount decimal(38,2), amount decimal(38,2),"
        " income decimal(38,2)",
    )
    days = summaries.buyer_deals(deals)
    assert days.count() == 7
    refunds = spark.createDataFrame(
        [(day, "TB", 1, Decimal(5), 1)],
        "refund_day date, tag string, shop_id bigint, refunded_amount decimal(38,2), successes bigint",
    )
    for name, others in {"income_mix": [], "top_buyers": [], "wholesale_summary": [refunds]}.items():
        board = getattr(plans, name)
        assert rows_of(board(days, *others, day, later)) == rows_of(board(deals, *others, day, later)), name


def test_totals_taken_while_writing_equal_those_of_the_stored_rows(spark, scratch_dir):
    rows = spark.createDataFrame([(1, Decimal(5)), (1, None), (None, Decimal(7))], "shop_id int, amount decimal(12,2)")
    measures = {"row_count": F.count(F.lit(1)), "control_total": to_money_sum(F.col("amount"))}
    for label, report in {"some": rows.groupBy("shop_id").agg(F.sum("amount").alias("amount")), "none": rows.where("false")}.items():
        folder, totals = write_measured_report(report, scratch_dir, "day", label, **measures)
        stored = spark.read.parquet(folder).agg(*[total.alias(name) for name, total in measures.items()])
        assert totals == stored.first().asDict()
