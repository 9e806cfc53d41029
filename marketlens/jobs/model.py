"""Lazily built layers shared by the jobs of one run."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.history import build_history
from marketlens.operators.versions import current_version
from marketlens.plans import clicks as C
from marketlens.plans import facts as FX
from marketlens.plans import summaries as S
from marketlens.plans.history import SPECS
from marketlens.session import use_business_clock
from marketlens.sources.tables import CreatedWithin, Extracts

# Report day of the nightly reports and the windows the jobs default to.
REPORT_DAY = _dt.date(2026, 3, 20)
REPORT_WINDOW = (_dt.date(2026, 3, 13), _dt.date(2026, 3, 20))
DASHBOARD_RANGE = (_dt.date(2026, 3, 5), _dt.date(2026, 3, 25))
LIVE_DAY = _dt.date(2026, 3, 14)
LIVE_RANGE = (_dt.date(2026, 3, 1), _dt.date(2026, 3, 30))


class Model:
    """The detail layer over one set of extracts, each layer planned once per run."""

    def __init__(
        self, spark: SparkSession, root: str, lines_created: tuple | None = None, extracts: Extracts | None = None
    ):
        """``lines_created=(start, end)`` limits order lines to those created in those days.

        Every version of a line keeps its creation time, so the limit can be
        applied at the scan (a pushed timestamp range) before current versions
        are taken; reports whose rows are order lines of a window use it.
        ``extracts`` replaces the plain table reader (for example with one
        limited to some orders).
        """
        use_business_clock(spark)
        self.spark = spark
        self.x = extracts if extracts is not None else Extracts(spark, root)
        self.lines_created = lines_created

    @cached_property
    def orders(self) -> DataFrame:
        return FX.current_orders(self.x)

    @cached_property
    def all_orders(self) -> DataFrame:
        return FX.current_orders(self.x, child_only=False)

    @cached_property
    def lines(self) -> DataFrame:
        if self.lines_created is None:
            return FX.current_lines(self.x)
        start, end = self.lines_created
        lo = F.lit(f"{start} 00:00:00").cast("timestamp")
        hi = F.lit(f"{end + _dt.timedelta(days=1)} 00:00:00").cast("timestamp")
        rows = self.x.trade_order_lines.where((F.col("create_time") >= lo) & (F.col("create_time") < hi))
        return current_version(rows, "id")

    @cached_property
    def refunds(self) -> DataFrame:
        return FX.current_refunds(self.x)

    @cached_property
    def refund_lines(self) -> DataFrame:
        return FX.refund_lines(self.x)

    @cached_property
    def bills(self) -> DataFrame:
        return FX.current_bills(self.x)

    @cached_property
    def bill_lines(self) -> DataFrame:
        if self.lines_created is None:
            return FX.bill_lines(self.x)
        # Shipment lines are created once, so the report window applies at the scan too.
        start, end = self.lines_created
        lo = F.lit(f"{start} 00:00:00").cast("timestamp")
        hi = F.lit(f"{end + _dt.timedelta(days=1)} 00:00:00").cast("timestamp")
        rows = self.x.outbound_bill_lines.where((F.col("create_time") >= lo) & (F.col("create_time") < hi))
        return rows.dropDuplicates(["id"])

    @cached_property
    def items(self) -> DataFrame:
        return FX.current_items(self.x)

    @cached_property
    def lines_v1(self) -> DataFrame:
        return FX.order_lines_v1(self.all_orders, self.lines)

    @cached_property
    def ship_v1(self) -> DataFrame:
        return FX.shipment_lines_v1(self.bills, self.bill_lines)

    @cached_property
    def order_fact(self) -> DataFrame:
        return FX.order_fact_wide(self.orders, self.lines, self.refunds)

    @cached_property
    def shipment_fact(self) -> DataFrame:
        return FX.shipment_fact(self.bills, self.bill_lines, self.orders, self.lines)

    @cached_property
    def refund_fact(self) -> DataFrame:
        return FX.refund_fact(self.refunds, self.refund_lines, self.orders)

    @cached_property
    def category_paths(self) -> DataFrame:
        return FX.category_paths(self.x.goods_categories)

    @cached_property
    def click_fact(self) -> DataFrame:
        return C.click_fact(self.x.click_log, self.x.ip_ranges)


class SummaryModel(Model):
    """Adds the daily summaries the dashboards read."""

    @cached_property
    def deal_summary(self) -> DataFrame:
        return S.deal_summary(self.order_fact, self.shipment_fact)

    @cached_property
    def sku_summary(self) -> DataFrame:
        return S.sku_summary(self.order_fact, self.shipment_fact)

    @cached_property
    def refund_summary(self) -> DataFrame:
        return S.refund_summary(self.refund_fact)

    @cached_property
    def freight_summary(self) -> DataFrame:
        return S.freight_summary(self.order_fact)

    @cached_property
    def visit_summary(self) -> DataFrame:
        return S.visit_summary(self.click_fact)

    @cached_property
    def trajectory(self) -> DataFrame:
        return S.buyer_trajectory(self.orders)

    @cached_property
    def item_history(self) -> DataFrame:
        return build_history(self.x.goods_items, SPECS["goods_items"])


class RangeSummaries(SummaryModel):
    """The summaries of the days from ``start`` to ``end``, without reading rows that cannot reach them.

    Orders, shipments and refunds are summarised on the day they were created,
    so those tables are limited to the range.  What they join with is limited
    on one side: lines follow their order, shipment or request, and orders and
    order lines precede what ships or refunds them.  ``CLOCK_SLACK`` allows for
    clocks that disagree.  Without a ``start`` the summaries reach back to the
    first day, which telling new buyers from returning ones needs.
    """

    CLOCK_SLACK = _dt.timedelta(days=1)

    def __init__(self, spark: SparkSession, root: str, start: _dt.date | None, end: _dt.date):
        super().__init__(spark, root)
        self.within = CreatedWithin(spark, root, start, end)
        self.following = CreatedWithin(spark, root, since=start and start - self.CLOCK_SLACK)
        self.preceding = CreatedWithin(spark, root, until=end + self.CLOCK_SLACK)
        self.until_end = CreatedWithin(spark, root, until=end)

    @cached_property
    def refunds(self) -> DataFrame:
        return FX.current_refunds(self.within)

    @cached_property
    def order_fact(self) -> DataFrame:
        return FX.order_fact_wide(
            FX.current_orders(self.within), FX.current_lines(self.following), FX.current_refunds(self.following)
        )

    @cached_property
    def shipment_fact(self) -> DataFrame:
        return FX.shipment_fact(
            FX.current_bills(self.within), FX.bill_lines(self.following),
            FX.current_orders(self.preceding), FX.current_lines(self.preceding),
        )

    @cached_property
    def refund_fact(self) -> DataFrame:
        return FX.refund_fact(self.refunds, FX.refund_lines(self.following), FX.current_orders(self.preceding))

    @cached_property
    def trajectory(self) -> DataFrame:
        """First order days up to the range's end; a later order changes none of them."""
        return S.buyer_trajectory(FX.current_orders(self.until_end))

    @cached_property
    def item_history(self) -> DataFrame:
        return build_history(self.until_end.goods_items, SPECS["goods_items"])

    @cached_property
    def shipped_lines(self) -> DataFrame:
        """Shipment lines created in the range, whatever the day of their bill."""
        return FX.bill_lines(self.within)

    @cached_property
    def bills(self) -> DataFrame:
        """Bills that lines of the range can belong to."""
        return FX.current_bills(self.preceding)
