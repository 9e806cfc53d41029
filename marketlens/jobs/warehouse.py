"""Publishing the detail layer and daily summaries, and reading them back.

The nightly run writes each fact and summary once, partitioned by day and
sorted by shop within each day; a rerun of a day replaces that day's
partition.  Dashboards then read the stored summaries, so a date range
prunes to its partitions instead of rebuilding facts from the extracts.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs import reports as RJ
from marketlens.jobs.model import SummaryModel
from marketlens.operators.history import as_of, build_history, public_columns
from marketlens.plans import clicks as C
from marketlens.plans import facts as FX
from marketlens.plans import summaries as S
from marketlens.plans.history import SPECS, merge_history_day
from marketlens.plans.reports import period_window
from marketlens.sources.sinks import overwrite_partitions, remove_own_path, replace_via_stage, write_report, write_summary
from marketlens.session import scratch_path, use_business_clock
from marketlens.sources.tables import Extracts

# Stored tables and the day column each is partitioned by.
DAILY_TABLES = {
    "order_fact": "order_day",
    "shipment_fact": "ship_day",
    "refund_fact": "refund_day",
    "deal_summary": "day",
    "sku_summary": "day",
    "refund_summary": "refund_day",
    "freight_summary": "order_day",
    "visit_summary": "day",
    "click_fact": "day",
}


def publish(spark: SparkSession, root: str, warehouse: str, facts: bool = True) -> None:
    """Write facts, summaries, the buyer trajectory and the item history under ``warehouse``.

    Without ``facts`` only what the dashboards read is written.  Facts that
    several summaries are made from are built once.
    """
    m = SummaryModel(spark, root)
    staging = scratch_path(spark, "publish-stage")
    m.order_fact = _stored(m.order_fact, f"{staging}/order_fact")
    m.shipment_fact = _stored(m.shipment_fact, f"{staging}/shipment_fact")
    clicks = _stored(
        C.distinct_clicks(C.clean_clicks(C.parsed_payloads(m.x.click_log)), m.x.ip_ranges), f"{staging}/click_fact"
    )
    m.click_fact = clicks.drop("line_hash")
    detail = {
        "order_fact": m.order_fact.select(*FX.ORDER_FACT_COLUMNS),
        "shipment_fact": m.shipment_fact,
        "refund_fact": m.refund_fact,
    }
    frames = (detail if facts else {}) | {
        "deal_summary": m.deal_summary,
        "sku_summary": m.sku_summary,
        "refund_summary": m.refund_summary,
        "freight_summary": m.freight_summary,
        "visit_summary": m.visit_summary,
        "click_fact": clicks,
    }
    for name, df in frames.items():
        day = DAILY_TABLES[name]
        # Clicks without a day have a partition of their own.
        out = df if name in ("click_fact", "visit_summary") else df.where(df[day].isNotNull())
        if "shop_id" in df.columns:
            write_summary(out, f"{warehouse}/{name}", day_col=day)
        else:
            overwrite_partitions(out, f"{warehouse}/{name}", [day])
    m.trajectory.write.mode("overwrite").parquet(f"{warehouse}/buyer_trajectory")
    m.item_history.write.mode("overwrite").parquet(f"{warehouse}/item_history")
    remove_own_path(spark, staging)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StoredSummaries:
    """The layers dashboards read, from a published warehouse folder."""

    def __init__(self, spark: SparkSession, warehouse: str):
        use_business_clock(spark)
        self.spark = spark
        self.warehouse = warehouse.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.warehouse}/{name}")

    @cached_property
    def deal_summary(self) -> DataFrame:
        return self._read("deal_summary")

    @cached_property
    def sku_summary(self) -> DataFrame:
        return self._read("sku_summary")

    @cached_property
    def refund_summary(self) -> DataFrame:
        return self._read("refund_summary")

    @cached_property
    def freight_summary(self) -> DataFrame:
        return self._read("freight_summary")

    @cached_property
    def visit_summary(self) -> DataFrame:
        return self._read("visit_summary")

    @cached_property
    def click_fact(self) -> DataFrame:
        return self._read("click_fact").drop("line_hash")

    @cached_property
    def trajectory(self) -> DataFrame:
        return self._read("buyer_trajectory")

    @cached_property
    def item_history(self) -> DataFrame:
        return self._read("item_history")


# ---------------------------------------------------------------- incremental nightly refresh

ORDER_KEYED = ["trade_orders", "trade_order_lines", "refund_requests", "refund_request_lines",
               "outbound_bills", "outbound_bill_lines"]
ORDER_SUMMARIES = {"deal_summary": "day", "sku_summary": "day", "freight_summary": "order_day",
                   "refund_summary": "refund_day"}


def affected_days(x: Extracts, extract_day) -> DataFrame:
    """Summary days whose rows can change when the extract of ``extract_day`` arrives.

    Any order named by that day's rows moves the day its order, its
    shipments and its refunds were created on: order rows are summarised
    by order day, wholesale rows by shipment day and refunds by refund day.
    """
    d = F.lit(extract_day).cast("date")
    touched = None
    for t in ORDER_KEYED:
        ids = x.read(t).where(F.col("dt") == d).select("order_id")
        touched = ids if touched is None else touched.unionByName(ids)
    touched = touched.distinct()
    days = None
    for t in ("trade_orders", "outbound_bills", "refund_requests"):
        part = x.read(t).join(touched, "order_id", "left_semi").select(F.to_date("create_time").alias("day"))
        days = part if days is None else days.unionByName(part)
    return days.where(F.col("day").isNotNull()).distinct()


class DayScopedExtracts(Extracts):
    """Extracts limited to the orders whose rows land on the given summary days.

    Those are the orders created on the days, plus the orders of shipments
    and refunds created on them, so every row of those day partitions is
    rebuilt and nothing else is read past the scan and one semi join.
    """

    def __init__(self, spark: SparkSession, root: str, days: list):
        super().__init__(spark, root)
        lits = [F.lit(day).cast("date") for day in days]
        scope = None
        for t in ("trade_orders", "outbound_bills", "refund_requests"):
            ids = super().read(t).where(F.to_date("create_time").isin(*lits)).select("order_id")
            scope = ids if scope is None else scope.unionByName(ids)
        self.scope = scope.distinct()

    def read(self, name: str) -> DataFrame:
        df = super().read(name)
        if name in ORDER_KEYED:
            return df.join(self.scope, "order_id", "left_semi")
        return df


def refresh_days(spark: SparkSession, root: str, warehouse: str, extract_day) -> list:
    """Rebuild only the order, freight and refund summary days that ``extract_day`` changes.

    Returns the refreshed days.  The day list is small (calendar days), so it
    is the only thing brought to the driver.
    """
    use_business_clock(spark)
    days = sorted(r.day for r in affected_days(Extracts(spark, root), extract_day).collect())
    if not days:
        return []
    m = SummaryModel(spark, root, extracts=DayScopedExtracts(spark, root, days))
    frames = {name: getattr(m, name) for name in ORDER_SUMMARIES}
    lits = [F.lit(day).cast("date") for day in days]
    for name, df in frames.items():
        day_col = ORDER_SUMMARIES[name]
        write_summary(df.where(df[day_col].isin(*lits)), f"{warehouse}/{name}", day_col=day_col)
    return days


def _on_days(days: list) -> Column:
    """Whether ``day`` is one of ``days``, where None stands for clicks without a day."""
    known = F.col("day").isin(*[F.lit(day).cast("date") for day in days if day])
    return known | F.col("day").isNull() if None in days else known


def refresh_click_days(spark: SparkSession, root: str, warehouse: str, received_day) -> list:
    """Add the lines received on ``received_day`` to the published click fact and renew their days' visit summary.

    Device clocks may be wrong by any time, so a click day can hold lines
    received long before or after it.  Stored clicks therefore stay, and the
    new ones join them; the stored line hashes tell lines that were sent
    again.  Returns the refreshed days, with None for clicks without a day.
    """
    use_business_clock(spark)
    x = Extracts(spark, root)
    lo = F.lit(f"{received_day} 00:00:00").cast("timestamp")
    hi = F.lit(f"{received_day + _dt.timedelta(days=1)} 00:00:00").cast("timestamp")
    new = C.clean_clicks(C.parsed_payloads(x.click_log.where((F.col("received_at") >= lo) & (F.col("received_at") < hi))))
    days = sorted((r.day for r in new.select("day").distinct().collect()), key=lambda day: day or _dt.date.min)
    if not days:
        return []
    table = f"{warehouse}/click_fact"
    unknown = F.raise_error(F.lit("the stored click fact has no line hashes; publish it again"))
    stored = spark.read.schema(C.distinct_clicks(new, x.ip_ranges).schema).parquet(table).where(_on_days(days))
    stored = stored.withColumn("line_hash", F.coalesce("line_hash", unknown)).select(new.columns)
    merged = C.distinct_clicks(new.unionByName(stored), x.ip_ranges)
    replace_via_stage(merged, "click-days", lambda df: write_summary(df, table, day_col="day"))
    clicks = spark.read.parquet(table).where(_on_days(days))
    write_summary(S.visit_summary(clicks), f"{warehouse}/visit_summary", day_col="day")
    return days


# Shop reports stored per period; each takes a (start, end) window.
PERIOD_REPORTS = [
    "refund_reasons", "refund_skus", "refund_report", "customer_report", "top_customers", "product_overview",
    "top_products_by_sales", "top_products_by_profit", "purchase_report", "sku_traffic", "sku_report",
    "traffic_report", "stock_flow_report",
]


def publish_reports(spark: SparkSession, root: str, reports_dir: str, day, period: str) -> None:
    """Write every shop report for the period ending on ``day``, replacing that period's earlier rows."""
    start, end, label = period_window(day, period)
    write_report(RJ.deal_report(spark, root, day=day, period=period), f"{reports_dir}/deal_report", period, label)
    for name in PERIOD_REPORTS:
        # Day and month reports leave PC orders out of the conversion.
        options = {"pc_orders": period == "week"} if name == "traffic_report" else {}
        df = getattr(RJ, name)(spark, root, window=(start, end), **options)
        write_report(df, f"{reports_dir}/{name}", period, label)


def load_histories(spark: SparkSession, root: str, warehouse: str, until=None) -> None:
    """First load of every history table from all extract days (up to ``until``), by creation day."""
    use_business_clock(spark)
    x = Extracts(spark, root)
    for table, spec in SPECS.items():
        rows = x.read(table)
        if until is not None:
            rows = rows.where(F.col("dt") <= F.lit(until).cast("date"))
        overwrite_partitions(build_history(rows, spec), f"{warehouse}/history/{table}", ["create_day"])


def refresh_histories(spark: SparkSession, root: str, warehouse: str, extract_day) -> None:
    """Merge one extract day into every stored history, rewriting only the creation days it touches."""
    use_business_clock(spark)
    x = Extracts(spark, root)
    for table, spec in SPECS.items():
        day_rows = x.read(table).where(F.col("dt") == F.lit(extract_day).cast("date"))
        merge_history_day(spark, f"{warehouse}/history/{table}", day_rows, spec)


def stored_as_of(spark: SparkSession, warehouse: str, table: str, day) -> DataFrame:
    """The rows of one stored history as they stood at the end of ``day``.

    Nothing is valid before it is created, so partitions of later creation
    days stay closed.
    """
    history = spark.read.parquet(f"{warehouse}/history/{table}")
    known = history.where(F.col("create_day") <= F.lit(day).cast("date"))
    return public_columns(as_of(known, day), SPECS[table])
