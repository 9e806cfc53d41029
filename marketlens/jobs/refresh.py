"""Refreshing all date-range dashboards and live boards from stored tables."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import to_money_sum
from marketlens.jobs.live import LiveModel
from marketlens.jobs.model import LIVE_DAY, LIVE_RANGE
from marketlens.jobs.warehouse import StoredSummaries, publish
from marketlens.plans import dashboards as B
from marketlens.plans import live as L
from marketlens.plans import summaries as S
from marketlens.session import scratch_path
from marketlens.sources.sinks import path_exists, remove_own_path, write_measured_report, write_summary
from marketlens.sources.tables import Extracts
from marketlens.streaming import changes as CH
from marketlens.streaming import clicks as CS
from marketlens.streaming import feeds as FD
from marketlens.streaming import state as ST

RANGES = {
    "day": (_dt.date(2026, 3, 20), _dt.date(2026, 3, 20)),
    "month": (_dt.date(2026, 3, 1), _dt.date(2026, 3, 31)),
}

# The stored layers each dashboard reads and the column its control total sums.
DASHBOARDS = {
    "overview": (["buyer_deals", "visit_summary", "refund_summary", "trajectory"], "amount"),
    "trade_summary": (["buyer_deals", "refund_summary", "freight_summary"], "amount"),
    "refund_share": (["refund_summary"], "refunded_amount"),
    "product_sales_refunds": (["sku_summary", "refund_summary"], "paid_amount"),
    "income_mix": (["buyer_deals"], "income"),
    "new_vs_returning": (["buyer_deals", "trajectory"], "buyers"),
    "top_buyers": (["buyer_deals"], "amount"),
    "trade_funnel": (["buyer_deals", "visit_summary"], "amount"),
    "traffic_trend": (["click_fact", "buyer_deals"], "pv"),
    "wholesale_summary": (["buyer_deals", "refund_summary"], "amount"),
    "retail_summary": (["buyer_deals", "refund_summary", "visit_summary"], "amount"),
    "sku_detail": (["sku_summary", "deal_summary", "visit_summary"], "paid_amount"),
    "sku_sales_trend": (["sku_summary", "deal_summary", "visit_summary"], "paid_amount"),
    "trade_board": (["deal_summary"], "amount"),
    "refund_reason_board": (["refund_summary"], "refunded_amount"),
    "refund_sku_board": (["refund_summary", "sku_summary"], "refunded_amount"),
    "product_funnel": (["item_history", "click_fact", "sku_summary"], "product_pv"),
    "top_products": (["deal_summary"], "amount"),
    "purchases_by": (["deal_summary"], "settled_amount"),
    "group_buy_board": (["buyer_deals", "refund_summary"], "amount"),
}

# Dashboards written at the same time, so that small ones don't leave executors idle.
SIDE_BY_SIDE = 4


def refresh_dashboards(
    stored: StoredSummaries, tables: str, ranges: dict, totals: dict | None = None
) -> dict[tuple[str, str], str]:
    """Write every dashboard for every range; returns each one's folder by dashboard and range.

    A range opens only its days of the stored summaries.  Half of the dashboards
    need no more of the deals than each buyer's day, which is added up once for
    all of them.  Each dashboard has a table of its own, where a rerun replaces
    the range's rows.  ``totals`` receives the rows and control total of each.
    """
    totals = {} if totals is None else totals
    in_ranges = reduce(or_, (F.col("day").between(*map(F.lit, days)) for days in ranges.values()), F.lit(False))
    deals = S.buyer_deals(stored.deal_summary.where(in_ranges))
    staging = scratch_path(stored.spark, "buyer-deals")
    write_summary(deals, staging)
    shared = {"buyer_deals": stored.spark.read.schema(deals.schema).parquet(staging)}

    def write(task: tuple[str, str]) -> str:
        name, label = task
        layers, control = DASHBOARDS[name]
        start, end = ranges[label]
        board = getattr(B, name)(*[shared[x] if x in shared else getattr(stored, x) for x in layers], start, end)
        folder, totals[task] = write_measured_report(
            board, f"{tables}/{name}", label, end,
            row_count=F.count(F.lit(1)), control_total=to_money_sum(F.col(control)),
        )
        return folder

    tasks = [(name, label) for name in DASHBOARDS for label in ranges]
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        folders = dict(zip(tasks, pool.map(write, tasks)))
    remove_own_path(stored.spark, staging)
    return folders


def dashboard_refresh(
    spark: SparkSession, root: str, ranges: dict | None = None, warehouse: str | None = None, tables: str | None = None
) -> DataFrame:
    """Store the daily summaries once, refresh all dashboards from them, and report rows and control totals.

    Summaries and dashboards stay in ``warehouse`` and ``tables`` (default:
    fresh scratch folders).
    """
    warehouse = warehouse or scratch_path(spark, "summaries")
    publish(spark, root, warehouse, facts=False)
    totals = {}
    folders = refresh_dashboards(
        StoredSummaries(spark, warehouse), tables or scratch_path(spark, "dashboards"), ranges or RANGES, totals
    )
    return spark.createDataFrame(
        [(*task, totals[task]["row_count"], totals[task]["control_total"]) for task in folders],
        "dashboard string, range_name string, row_count bigint, control_total decimal(38,2)",
    )


# The live tables each board reads and what its control total sums.
LIVE_BOARDS = {
    "live_sales": (["live_orders"], "net_amount"),
    "live_hourly": (["live_orders", "clicks"], "net_amount"),
    "live_daily": (["live_orders", "clicks"], "net_amount"),
    "live_overview": (
        ["live_orders", "live_lines", "live_refunds", "live_refund_lines", "clicks", "flags"], "net_amount"
    ),
    "live_order_totals": (["live_orders", "live_lines"], "amount"),
    "live_new_vs_returning": (["live_orders", "flags"], "new_orders"),
    "live_income_mix": (["live_orders", "live_lines", "shipments"], "retail_income + wholesale_income"),
    "live_unrefunded_sales": (["live_orders", "live_refunds"], "amount"),
    "live_net_revenue": (["live_orders", "live_refunds", "live_refund_lines"], "revenue"),
    "live_top_viewed": (["live_orders", "live_lines", "clicks"], "uv"),
    "live_top_paid": (["live_orders", "live_lines"], "amount"),
}

# The first refresh of the report below follows the logs up to the start of this day.
FIRST_REFRESH_UNTIL = _dt.date(2026, 3, 15)


class ArrivingLogs(Extracts):
    """The tables under ``root``, with both logs in a folder that they are still arriving in."""

    def __init__(self, spark: SparkSession, root: str, logs: str):
        super().__init__(spark, root)
        self.logs = logs

    def path(self, name: str) -> str:
        return f"{self.logs}/{name}.parquet" if name in ("binlog_entries", "click_log") else super().path(name)


class StoredLiveModel(LiveModel):
    """The live tables as the feeds under ``store`` keep them, partitioned by day and hour.

    ``follow`` brings them up to date.  The logs under ``root`` give only the
    columns of tables that have no rows yet.
    """

    def __init__(self, spark: SparkSession, root: str, store: str, extracts: Extracts | None = None):
        super().__init__(spark, root, extracts=extracts)
        self.store = store

    def follow(self) -> None:
        """Read the log entries and lines that arrived since the last run, and merge them into the tables."""
        entries = self.x.read_stream("binlog_entries")
        feeds = FD.change_feeds(self.store, self.items)
        FD.side_by_side(
            lambda: FD.run_change_feeds(entries, self.store, feeds, current=FD.CURRENT_TABLES),
            lambda: FD.run_click_feed(self.x.read_stream("click_log"), self.store, self.items, self.x.ip_ranges),
        )

    def _current(self, name: str, columns: DataFrame) -> DataFrame:
        table = f"{self.store}/current/{name}"
        return FD.read_current(self.spark, table) if path_exists(self.spark, table) else columns.where("false")

    @property
    def live_orders(self) -> DataFrame:
        return self._current("orders", CH.order_stream(self.changes))

    @property
    def live_lines(self) -> DataFrame:
        return self._current("order_lines", CH.order_line_stream(self.changes, self.items))

    @property
    def live_refunds(self) -> DataFrame:
        return self._current("refunds", CH.refund_stream(self.changes))

    @property
    def live_refund_lines(self) -> DataFrame:
        return self._current("refund_lines", CH.refund_line_stream(self.changes))

    @property
    def shipments(self) -> DataFrame:
        return self._current("shipments", CH.shipment_join(self.changes))

    @property
    def flags(self) -> DataFrame:
        return ST.latest_flags(FD.read_feed(self.spark, self.store, "flags", ST.OUTPUT_SCHEMA))

    @property
    def clicks(self) -> DataFrame:
        columns = CS.click_stream(self.x.click_log, self.items, self.x.ip_ranges).schema
        return FD.read_clicks(self.spark, self.store, columns)


def refresh_live_boards(model: StoredLiveModel, tables: str, label, totals: dict | None = None) -> dict[str, str]:
    """Follow the logs, then write every live board from the stored tables; returns each board's folder.

    Later payments, deletes and refunds correct the stored rows first, so
    the boards need no second look at old log entries.  ``totals`` receives the
    rows and control total of each board.
    """
    totals = {} if totals is None else totals
    model.follow()

    def write(name: str) -> str:
        days = LIVE_RANGE if name == "live_daily" else (LIVE_DAY,)
        layers, control = LIVE_BOARDS[name]
        board = getattr(L, name)(*[getattr(model, table) for table in layers], *days)
        folder, totals[name] = write_measured_report(
            board, f"{tables}/{name}", "refresh", label,
            row_count=F.count(F.lit(1)), control_total=to_money_sum(F.expr(control)),
        )
        return folder

    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        return dict(zip(LIVE_BOARDS, pool.map(write, LIVE_BOARDS)))


def live_board_refresh(
    spark: SparkSession, root: str, until: _dt.date = FIRST_REFRESH_UNTIL, tables: str | None = None
) -> DataFrame:
    """Refresh all live boards twice while the logs grow; rows and control total of each board and refresh.

    The logs arrive in two parts, written before and after the start of
    ``until``, and each refresh reads only the part that is new to it.
    """
    base = scratch_path(spark, "live-boards")
    tables = tables or f"{base}/boards"
    whole = Extracts(spark, root)
    arrived = ArrivingLogs(spark, root, f"{base}/arrived")
    model = StoredLiveModel(spark, root, f"{base}/store", extracts=arrived)
    start = F.lit(f"{until} 00:00:00").cast("timestamp")
    early = {"binlog_entries": F.timestamp_millis("execute_time") < start, "click_log": F.col("received_at") < start}
    rows = []
    for refresh in (1, 2):
        for table, before in early.items():
            before = F.coalesce(before, F.lit(False))
            part = before if refresh == 1 else ~before
            whole.read(table).where(part).write.mode("append").parquet(arrived.path(table))
        totals = {}
        for name in refresh_live_boards(model, tables, refresh, totals):
            rows.append((refresh, name, totals[name]["row_count"], totals[name]["control_total"]))
    return spark.createDataFrame(rows, "refresh int, board string, row_count bigint, control_total decimal(38,2)")
