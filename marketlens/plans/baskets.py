"""Items that buyers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_together(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs of items found in one paid order, per shop, with confidence both ways and lift.

    ``orders`` and ``lines`` are current versions.  A basket is an order's
    set of items; orders without items count nowhere.
    """
    paid = orders.where(F.col("paid") == 2).select("order_id", "shop_id")
    items = lines.where(F.col("item_id").isNotNull()).select("order_id", "item_id").distinct()
    baskets = items.join(paid, "order_id")
    shops = baskets.select("shop_id", "order_id").distinct().groupBy("shop_id").agg(F.count("*").alias("_baskets"))
    single = baskets.groupBy("shop_id", "item_id").agg(F.count("*").alias("_with"))
    a = baskets.withColumnRenamed("item_id", "item_a")
    b = baskets.select("order_id", F.col("item_id").alias("item_b"))
    pairs = a.join(b, "order_id").where("item_a < item_b").groupBy("shop_id", "item_a", "item_b").agg(
        F.count("*").alias("orders")
    )
    with_a = single.select("shop_id", F.col("item_id").alias("item_a"), F.col("_with").alias("_a"))
    with_b = single.select("shop_id", F.col("item_id").alias("item_b"), F.col("_with").alias("_b"))
    counted = pairs.join(with_a, ["shop_id", "item_a"]).join(with_b, ["shop_id", "item_b"]).join(shops, "shop_id")
    both = F.col("orders").cast("double")
    return counted.select(
        "shop_id", "item_a", "item_b", "orders", (both / F.col("_a")).alias("confidence_ab"),
        (both / F.col("_b")).alias("confidence_ba"),
        (both * F.col("_baskets") / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"),
    )


BOUGHT_TOGETHER_SQL = """
WITH o AS (
  SELECT * FROM trade_orders WHERE parent_order_id <> 0
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY coalesce(modify_time, create_time) DESC, dt DESC) = 1
), l AS (
  SELECT * FROM trade_order_lines
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY coalesce(modify_time, create_time) DESC, dt DESC) = 1
), k AS (SELECT DISTINCT o.shop_id, order_id, item_id FROM o JOIN l USING (order_id) WHERE paid = 2 AND item_id IS NOT NULL),
n AS (SELECT shop_id, item_id, count(*) AS c FROM k GROUP BY ALL),
s AS (SELECT shop_id, count(DISTINCT order_id) AS c FROM k GROUP BY ALL),
p AS (
  SELECT x.shop_id, x.item_id AS item_a, y.item_id AS item_b, count(*) AS orders
  FROM k x JOIN k y ON x.order_id = y.order_id AND x.item_id < y.item_id GROUP BY ALL
)
SELECT p.*, orders / a.c AS confidence_ab, orders / b.c AS confidence_ba, orders * s.c / (a.c * b.c) AS lift
FROM p JOIN n a ON a.shop_id = p.shop_id AND a.item_id = item_a
  JOIN n b ON b.shop_id = p.shop_id AND b.item_id = item_b JOIN s ON s.shop_id = p.shop_id
"""
