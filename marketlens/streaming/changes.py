"""Database change log to typed live rows.

A log entry carries a list of row images (``before`` / ``after`` maps of
text).  ``normalize_changes`` makes one event per row; the typed feeds cast
the text columns of one source table each.  Log order is
``(log_file, log_offset, row_index)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.streaming.store import BatchTable, parts_of

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
LOG_POSITION = ["log_file", "log_offset", "row_index"]

# Source tables of the six feeds.
ORDERS = "orders"
ORDER_LINES = "order_detail"
REFUNDS = "refund_apply"
REFUND_LINES = "refund_detail"
BILLS = "outbound_bill"
BILL_LINES = "outbound_bill_detail"
FEED_TABLES = [ORDERS, ORDER_LINES, REFUNDS, REFUND_LINES, BILLS, BILL_LINES]


def normalize_changes(entries: DataFrame) -> DataFrame:
    """One change event per row of every row-data entry.

    Transaction markers produce nothing; a replayed entry (same log file
    and offset) counts once.  ``land_changes`` does the same for a log that
    arrives in batches.
    """
    rows = entries.where(F.col("entry_type") == "ROWDATA").withColumn(
        "execute_time", F.timestamp_millis(F.col("execute_time"))
    )
    # A replay repeats the whole entry, table name included; keying on it too
    # lets a feed's table filter reach the scan below the deduplication.
    keys = ["log_file", "log_offset", "table_name"]
    exploded = rows.dropDuplicates(keys).select(
        "log_file", "log_offset", "execute_time", "schema_name", "table_name",
        F.lower(F.col("event_type")).alias("event_type"),
        F.posexplode("rows").alias("row_index", "r"),
    )
    image = F.when(F.col("event_type") == "delete", F.col("r.before")).otherwise(F.col("r.after"))
    return exploded.select(
        "log_file", "log_offset", F.col("row_index").cast("int").alias("row_index"), "execute_time",
        "schema_name", "table_name", "event_type", image.alias("columns"),
    )


def log_day(time: Column | str = "execute_time") -> Column:
    """The day on which the database wrote an entry; entries without a time share one."""
    return F.coalesce(F.to_date(time), F.lit(dt.date(1970, 1, 1)))


def land_changes(entries: DataFrame, landed: BatchTable, batch: int) -> DataFrame:
    """Store the changes of one batch of entries that no earlier batch had, and return them.

    A replayed entry has the log day of the first one, so the batch is compared
    with the stored changes of its own days only.  The stored changes are the
    memory of what was seen; nothing is kept between batches.
    """
    found = normalize_changes(entries).withColumn("log_day", log_day())
    seen = landed.before(found.schema, batch, parts_of(entries.select(log_day(F.timestamp_millis("execute_time")).alias("log_day")), "log_day"))
    landed.write(found.join(seen.select("log_day", *LOG_POSITION), ["log_day", *LOG_POSITION], "left_anti"), batch)
    return landed.of_batch(found.schema, batch)


def route(changes: DataFrame, table: str) -> DataFrame:
    """The events of one source table."""
    return changes.where(F.col("table_name") == table)


def _v(name: str) -> Column:
    return F.try_element_at(F.col("columns"), F.lit(name))


def _blank(name: str) -> Column:
    v = _v(name)
    return v.isNull() | (F.trim(v) == "")


def num0(name: str, typ: str) -> Column:
    """A numeric text column; blank (or absent) becomes 0."""
    v = F.when(_blank(name), F.lit("0")).otherwise(F.trim(_v(name)))
    return F.coalesce(v.try_cast(typ), F.lit(0).cast(typ)).alias(name)


def ts(name: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text column as a timestamp; blank becomes null."""
    return F.when(_blank(name), F.lit(None).cast("timestamp")).otherwise(
        F.try_to_timestamp(F.trim(_v(name)), F.lit(TIME_FORMAT))
    ).alias(name)


def text(name: str) -> Column:
    return _v(name).alias(name)


def _day_hour(col: str) -> list[Column]:
    return [F.to_date(F.col(col)).alias("day"), F.hour(F.col(col)).alias("hour")]


MONEY = "decimal(18,2)"


def order_stream(changes: DataFrame) -> DataFrame:
    """Typed child orders that have a creation time, with creation day and hour."""
    parent = F.trim(_v("parent_order_id")).try_cast("bigint")
    kept = route(changes, ORDERS).where(parent.isNotNull() & (parent != 0) & ~_blank("create_time"))
    typed = kept.select(
        *LOG_POSITION, "event_type", "execute_time",
        num0("order_id", "bigint"), num0("parent_order_id", "bigint"), num0("order_type", "int"),
        num0("status", "int"), num0("paid", "int"), num0("refund", "int"), num0("shop_id", "bigint"),
        num0("buyer_id", "bigint"), num0("group_leader_shop_id", "bigint"),
        num0("total_money", MONEY), num0("freight_money", MONEY), num0("discount_money", MONEY),
        num0("group_purchase_commission", MONEY),
        ts("payment_time"), ts("create_time"), ts("modify_time"),
    )
    return typed.select("*", *_day_hour("create_time"))


ORDER_STREAM_COLUMNS = [
    "log_file", "log_offset", "row_index", "event_type", "order_id", "parent_order_id", "order_type", "status",
    "paid", "refund", "shop_id", "buyer_id", "group_leader_shop_id", "total_money", "freight_money",
    "discount_money", "group_purchase_commission", "payment_time", "create_time", "modify_time", "day", "hour",
]


def order_line_stream(changes: DataFrame, items: DataFrame) -> DataFrame:
    """Typed order lines with the item's shop from the item catalogue (0 when unknown).

    ``items`` is the current item table (one row per item), joined as a
    static side; Spark broadcasts it when its size allows.
    """
    typed = route(changes, ORDER_LINES).select(
        *LOG_POSITION, "event_type", "execute_time",
        num0("id", "bigint"), num0("order_id", "bigint"), num0("item_id", "bigint"), num0("sku_id", "bigint"),
        num0("num", MONEY), num0("payment_price", MONEY), num0("cost_price", MONEY), ts("create_time"),
    )
    shops = items.select("item_id", F.col("shop_id").alias("_item_shop"))
    j = typed.join(shops, "item_id", "left")
    return j.select(
        *LOG_POSITION, "event_type", "execute_time", "id", "order_id", "item_id", "sku_id", "num", "payment_price",
        "cost_price", F.coalesce(F.col("_item_shop"), F.lit(0).cast("bigint")).alias("shop_id"), "create_time",
        *_day_hour("create_time"),
    )


def refund_stream(changes: DataFrame) -> DataFrame:
    """Typed refund requests that have a creation time."""
    kept = route(changes, REFUNDS).where(~_blank("create_time"))
    typed = kept.select(
        *LOG_POSITION, "event_type", "execute_time",
        num0("id", "bigint"), num0("order_id", "bigint"), num0("shop_id", "bigint"), num0("buyer_id", "bigint"),
        num0("type", "int"), num0("refund_status", "int"), text("refund_reason"),
        num0("refund_total_money", MONEY), ts("create_time"), ts("modify_time"),
    )
    return typed.select("*", *_day_hour("create_time"))


def refund_line_stream(changes: DataFrame) -> DataFrame:
    """Typed refund lines that have a creation time."""
    kept = route(changes, REFUND_LINES).where(~_blank("create_time"))
    typed = kept.select(
        *LOG_POSITION, "event_type", "execute_time",
        num0("id", "bigint"), num0("refund_id", "bigint"), num0("order_id", "bigint"), num0("item_id", "bigint"),
        num0("sku_id", "bigint"), num0("refund_num", MONEY), num0("refund_price", MONEY), ts("create_time"),
    )
    return typed.select("*", *_day_hour("create_time"))


def shipment_headers(changes: DataFrame) -> DataFrame:
    """Inserted shipment headers with the time and day of their log entry."""
    return route(changes, BILLS).where(F.col("event_type") == "insert").select(
        F.col("execute_time").alias("h_time"), log_day().alias("log_day"),
        num0("id", "bigint").alias("bill_id"), num0("order_id", "bigint").alias("h_order_id"),
        num0("shop_id", "bigint").alias("h_shop_id"), num0("buyer_shop_id", "bigint").alias("h_buyer_shop_id"),
    )


def shipment_lines(changes: DataFrame) -> DataFrame:
    """Inserted shipment lines with the time and day of their log entry."""
    return route(changes, BILL_LINES).where(F.col("event_type") == "insert").select(
        F.col("execute_time").alias("l_time"), log_day().alias("log_day"),
        num0("id", "bigint").alias("line_id"), num0("outbound_bill_id", "bigint").alias("l_bill_id"),
        num0("order_detail_id", "bigint").alias("order_detail_id"), num0("sku_id", "bigint").alias("sku_id"),
        num0("order_num", MONEY).alias("order_num"), num0("price", MONEY).alias("price"),
        num0("real_outbound_num", MONEY).alias("real_outbound_num"), ts("create_time").alias("create_time"),
    )


def match_shipments(headers: DataFrame, lines: DataFrame, bound_seconds: int = 10) -> DataFrame:
    """Headers joined to their lines whose log entries are at most ``bound_seconds`` apart."""
    bound = F.expr(f"INTERVAL {int(bound_seconds)} SECONDS")
    cond = (
        (F.col("l_bill_id") == F.col("bill_id"))
        & (F.col("l_time") >= F.col("h_time") - bound)
        & (F.col("l_time") <= F.col("h_time") + bound)
    )
    return headers.drop("log_day").join(lines.drop("log_day"), cond, "inner").select(
        "bill_id", "line_id", F.col("h_order_id").alias("order_id"), "order_detail_id",
        F.col("h_shop_id").alias("shop_id"), F.col("h_buyer_shop_id").alias("buyer_shop_id"), "sku_id",
        "order_num", "price", "real_outbound_num", "create_time", *_day_hour("create_time"),
    )


def shipment_join(changes: DataFrame, bound_seconds: int = 10) -> DataFrame:
    """Shipment headers of a finished log joined to their lines."""
    return match_shipments(shipment_headers(changes), shipment_lines(changes), bound_seconds)


class ShipmentMatcher:
    """Joins headers and lines that arrive in different batches, in any order and however late.

    Both are stored by log day.  A batch joins its headers with all lines, and
    earlier headers with its lines, reading only the days within the bound.
    """

    def __init__(self, folder: str, bound_seconds: int = 10):
        self.folder, self.bound = folder, bound_seconds

    def __call__(self, changes: DataFrame, batch: int) -> DataFrame:
        spark = changes.sparkSession
        near = {day + dt.timedelta(days=d) for day in parts_of(changes, "log_day") for d in (-1, 0, 1)}
        stored = []
        for name, rows in (("headers", shipment_headers(changes)), ("lines", shipment_lines(changes))):
            table = BatchTable(spark, f"{self.folder}/{name}", "log_day")
            table.write(rows, batch)
            stored += [table.of_batch(rows.schema, batch), table.before(rows.schema, batch, sorted(near))]
        headers, earlier_headers, lines, earlier_lines = stored
        return match_shipments(headers, lines.unionByName(earlier_lines), self.bound).unionByName(
            match_shipments(earlier_headers, lines, self.bound)
        )


def latest_state(events: DataFrame, key: str) -> DataFrame:
    """Current row per key: the event latest in log order; a delete removes the key."""
    pos = F.struct(*[F.col(c) for c in LOG_POSITION])
    cols = [c for c in events.columns if c != key]
    latest = events.groupBy(key).agg(F.max_by(F.struct(*cols), pos).alias("_e"))
    return latest.select(key, "_e.*").where(F.col("event_type") != "delete")
