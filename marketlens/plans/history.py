"""History specifications of the extract tables and the stored merge job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.history import HistorySpec, merge_day, versions
from marketlens.sources.sinks import overwrite_partitions, path_exists, replace_via_stage
from marketlens.sources.tables import SCHEMAS

ORDER_COLUMNS = [f.name for f in SCHEMAS["trade_orders"].fields if f.name != "dt"]

SPECS: dict[str, HistorySpec] = {
    "trade_orders": HistorySpec(
        key="order_id", columns=ORDER_COLUMNS, row_filter="parent_order_id <> 0"
    ),
    "trade_order_lines": HistorySpec(key="id", columns=["order_id", "sku_id", "num", "payment_price"]),
    "refund_requests": HistorySpec(
        key="id", columns=["order_id", "shop_id", "refund_status", "refund_reason", "refund_total_money"]
    ),
    "refund_request_lines": HistorySpec(
        key="id", columns=["refund_id", "sku_id", "refund_num", "refund_price", "refund_money"]
    ),
    "outbound_bills": HistorySpec(
        key="id", columns=["order_id", "shop_id", "type", "status", "buyer_shop_id", "warehouse_code"]
    ),
    "outbound_bill_lines": HistorySpec(
        key="id",
        columns=["outbound_bill_id", "order_detail_id", "sku_id", "order_num", "price", "real_outbound_num"],
        modified=None,
    ),
    "goods_items": HistorySpec(
        key="item_id", columns=["shop_id", "cid", "item_name", "status"], modified="update_time"
    ),
}


def merge_history_day(spark: SparkSession, history_path: str, day_extract: DataFrame, spec: HistorySpec) -> None:
    """Merge one extract day into the stored history, replacing only the partitions it touches.

    The history is partitioned by the entity's creation day.  The touched
    partitions are rebuilt from their stored rows plus the day's rows, staged
    in the checkpoint folder, then overwritten, so a retry after a lost
    executor writes the same partitions again.
    """
    if not path_exists(spark, history_path):
        overwrite_partitions(versions_of_first_day(day_extract, spec), history_path, ["create_day"])
        return
    history = spark.read.parquet(history_path)
    day_rows = day_extract if spec.row_filter is None else day_extract.where(spec.row_filter)
    parts = day_rows.select(F.to_date(F.col(spec.created)).alias("create_day")).distinct()
    in_parts = history.join(F.broadcast(parts), "create_day", "left_semi")
    touched_keys = merge_day(in_parts, day_extract, spec)
    kept = in_parts.join(touched_keys.select(spec.key).distinct(), spec.key, "left_anti")
    replace_via_stage(
        kept.unionByName(touched_keys), "history-stage",
        lambda rebuilt: overwrite_partitions(rebuilt, history_path, ["create_day"]),
    )


def versions_of_first_day(day_extract: DataFrame, spec: HistorySpec) -> DataFrame:
    return merge_day(None, day_extract, spec)


__all__ = ["SPECS", "merge_history_day", "versions"]
