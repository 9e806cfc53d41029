"""The night's run of shop reports: day, week and month, stored with control totals."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import to_money_sum
from marketlens.jobs.model import REPORT_DAY, Model
from marketlens.plans import reports as R
from marketlens.session import scratch_path
from marketlens.sources.sinks import write_report

# Reports written at the same time, so that small ones don't leave executors idle.
SIDE_BY_SIDE = 4

PERIODS = ("day", "week", "month")

# What each report's control total sums.
CONTROL_MEASURES = {
    "deal_report": "settled_amount",
    "refund_reasons": "refunded_amount",
    "refund_skus": "refunded_amount",
    "customer_report": "new_settled_amount + other_settled_amount",
    "top_customers": "amount",
    "top_products_by_sales": "amount",
    "top_products_by_profit": "profit",
    "purchase_report": "amount",
    "sku_report": "paid_amount",
    "traffic_report": "pv",
}


def nightly_shop_reports(spark: SparkSession, root: str, day=REPORT_DAY, reports_dir: str | None = None) -> DataFrame:
    """Store every report for the day, week and month ending on ``day``; rows and control total of each.

    The detail rows are built once and shared by all reports.  Each report has
    a table in ``reports_dir`` (default: a fresh scratch folder), where a rerun
    replaces the period's rows, also with none.
    """
    reports_dir = reports_dir or scratch_path(spark, "shop-reports")
    detail = scratch_path(spark, "shop-report-detail")
    windows = {period: R.period_window(day, period) for period in PERIODS}
    since = min(start for start, _, _ in windows.values())

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{detail}/{name}")
        return spark.read.parquet(f"{detail}/{name}")

    m = Model(spark, root)
    lines = stored(m.lines_v1, "lines")  # all days: they tell a buyer's first
    ships = stored(m.ship_v1.where(R.in_window("ship_day", since, day)), "shipments")
    refunds = stored(m.refund_fact.where(R.in_window("refund_day", since, day)), "refunds")
    clicks = stored(m.click_fact.where(R.in_window("day", since, day)), "clicks")

    tasks = []
    for period, (start, end, label) in windows.items():
        window = (start, end)
        reports = {
            "deal_report": R.deal_report(lines, ships, *window),
            "refund_reasons": R.refund_reasons(refunds, *window),
            "refund_skus": R.refund_skus(refunds, lines, *window),
            "customer_report": R.customer_report(lines, *window),
            "top_customers": R.top_customers(lines, *window),
            "top_products_by_sales": R.top_products_by_sales(lines, *window),
            "top_products_by_profit": R.top_products_by_profit(lines, *window),
            "purchase_report": R.purchase_report(lines, *window),
            "sku_report": R.sku_report(lines, R.sku_traffic(clicks, *window), *window),
            "traffic_report": R.traffic_report(clicks, lines, *window, pc_orders=period == "week"),
        }
        tasks += [(name, period, label, report) for name, report in reports.items()]

    def write(task: tuple) -> DataFrame:
        name, period, label, report = task
        table = write_report(report, f"{reports_dir}/{name}", period, label)
        return (
            spark.read.parquet(table)
            .agg(F.count("*").alias("row_count"), to_money_sum(F.expr(CONTROL_MEASURES[name])).alias("control_total"))
            .select(F.lit(name).alias("report"), F.lit(period).alias("period"), "row_count", "control_total")
        )

    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        totals = list(pool.map(write, tasks))
    return reduce(DataFrame.unionByName, totals)
