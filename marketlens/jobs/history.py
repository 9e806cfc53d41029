"""Versioned history jobs and period scans."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs.model import REPORT_DAY, Model
from marketlens.operators.history import build_history, public_columns
from marketlens.plans.history import SPECS
from marketlens.plans.reports import period_window


def _history(spark: SparkSession, root: str, table: str) -> DataFrame:
    m = Model(spark, root)
    spec = SPECS[table]
    return public_columns(build_history(m.x.read(table), spec), spec)


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of child orders."""
    return _history(spark, root, "trade_orders")


def order_line_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of order lines."""
    return _history(spark, root, "trade_order_lines")


def refund_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of refund requests."""
    return _history(spark, root, "refund_requests")


def refund_line_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of refund lines."""
    return _history(spark, root, "refund_request_lines")


def shipment_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of shipment bills."""
    return _history(spark, root, "outbound_bills")


def shipment_line_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of shipment lines."""
    return _history(spark, root, "outbound_bill_lines")


def item_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of shop items."""
    return _history(spark, root, "goods_items")


def history_as_of(spark: SparkSession, root: str, day=_dt.date(2026, 3, 15)) -> DataFrame:
    """Each child order as it stood at the end of ``day``."""
    m = Model(spark, root)
    spec = SPECS["trade_orders"]
    h = build_history(m.x.trade_orders, spec)
    d = F.lit(day).cast("date")
    v = h.where((F.col("valid_from") <= d) & (F.col("valid_to") >= d))
    return v.select(
        "order_id", "status", "paid", "refund", "total_money", F.col("valid_from").alias("as_of_change_day")
    )


def scan_period(spark: SparkSession, root: str, day=REPORT_DAY) -> DataFrame:
    """The day, eight-day week and month windows of the order-line extracts ending on ``day``."""
    m = Model(spark, root)
    frames = []
    for period in ("day", "week", "month"):
        start, end, label = period_window(day, period)
        frames.append(
            m.x.trade_order_lines.where(F.col("dt").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .select(F.lit(period).alias("period"), F.lit(label).cast("date").alias("period_label"), "id", "dt")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
