"""Daily stock movements and running quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import change_time
from marketlens.operators.versions import latest_per_key

# Bill states whose goods don't move, and bill types that bring goods back.
NOT_MOVED = (3, 6)
RETURNS = (9, 10)
GROUP = ["kind", "shop_id", "sku_id", "warehouse_code"]


def _current(rows: DataFrame, modified: str) -> DataFrame:
    newest = [change_time(modified).desc(), F.col("dt").desc(), F.col(modified).desc_nulls_last()]
    return latest_per_key(rows, ["id"], newest)


def stock_ledger(lots: DataFrame, bills: DataFrame, bill_lines: DataFrame) -> DataFrame:
    """Quantity in, out and left per day with movements, by SKU and by warehouse of each shop.

    A received lot brings in its whole quantity on the day it was created;
    bills take theirs out, or bring it in if they are returns.  The quantity
    left runs over one row per day, whatever the number of movements.
    """
    received = _current(lots, "update_time").select(
        "shop_id", "sku_id", "warehouse_code", F.to_date("create_time").alias("day"),
        F.col("inbound_num").alias("_in"), F.lit(0).alias("_out"),
    )
    moved = _current(bills, "modify_time").where(~F.col("status").isin(*NOT_MOVED)).select(
        F.col("id").alias("outbound_bill_id"), "shop_id", "warehouse_code", F.to_date("create_time").alias("day"),
        F.coalesce(F.col("type").isin(*RETURNS), F.lit(False)).alias("_back"),
    )
    qty = F.coalesce("real_outbound_num", F.lit(0))
    shipped = bill_lines.dropDuplicates(["id"]).join(moved, "outbound_bill_id").select(
        "shop_id", "sku_id", "warehouse_code", "day",
        F.when(F.col("_back"), qty).otherwise(0).alias("_in"), F.when(F.col("_back"), 0).otherwise(qty).alias("_out"),
    )
    no_sku, no_code = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    groupings = F.array(
        F.struct(F.lit("item").alias("kind"), F.col("sku_id").alias("sku"), no_code.alias("code")),
        F.struct(F.lit("warehouse").alias("kind"), no_sku.alias("sku"), F.col("warehouse_code").alias("code")),
    )
    rows = received.unionByName(shipped).select("shop_id", "day", "_in", "_out", F.inline(groupings))
    daily = rows.groupBy("kind", "shop_id", F.col("sku").alias("sku_id"), F.col("code").alias("warehouse_code"), "day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)").alias(n) for c, n in (("_in", "qty_in"), ("_out", "qty_out"))]
    )
    so_far = Window.partitionBy(*GROUP).orderBy("day")
    net = F.sum(F.col("qty_in") - F.col("qty_out")).over(so_far).cast("decimal(38,4)")
    return daily.withColumn("net_qty", net).select(*GROUP, "day", "qty_in", "qty_out", "net_qty")


STOCK_LEDGER_SQL = """
WITH lots AS (
  SELECT * FROM stock_lots QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY coalesce(update_time, create_time) DESC, dt DESC, update_time DESC NULLS LAST) = 1
), bills AS (
  SELECT * FROM outbound_bills QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY coalesce(modify_time, create_time) DESC, dt DESC, modify_time DESC NULLS LAST) = 1
), shipped AS (SELECT DISTINCT ON (id) * FROM outbound_bill_lines),
moves AS (
  SELECT shop_id, sku_id, warehouse_code, (create_time AT TIME ZONE 'UTC')::DATE AS day, inbound_num AS i, 0 AS o FROM lots
  UNION ALL
  SELECT b.shop_id, s.sku_id, b.warehouse_code, (b.create_time AT TIME ZONE 'UTC')::DATE,
    CASE WHEN b.type IN (9, 10) THEN coalesce(real_outbound_num, 0) ELSE 0 END,
    CASE WHEN b.type IN (9, 10) THEN 0 ELSE coalesce(real_outbound_num, 0) END
  FROM shipped s JOIN bills b ON b.id = s.outbound_bill_id WHERE b.status NOT IN (3, 6)
), kinds AS (
  SELECT 'item' AS kind, shop_id, sku_id, NULL::VARCHAR AS warehouse_code, day, i, o FROM moves
  UNION ALL SELECT 'warehouse', shop_id, NULL, warehouse_code, day, i, o FROM moves
), daily AS (SELECT kind, shop_id, sku_id, warehouse_code, day, sum(i) AS qty_in, sum(o) AS qty_out FROM kinds GROUP BY ALL)
SELECT *, sum(qty_in - qty_out) OVER (PARTITION BY kind, shop_id, sku_id, warehouse_code ORDER BY day) AS net_qty FROM daily
"""
