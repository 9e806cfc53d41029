"""Where refund requests wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import change_time, seconds_between
from marketlens.operators.quantiles import exact_medians

CLOSED, SUCCEEDED = 5, 6


def refund_stays(versions: DataFrame) -> DataFrame:
    """One row per stay of a request in a status, and one with a null status for its whole handling.

    A stay lasts from the version that brings the status to the next one with
    another status; a request that returns to a status stays there twice.
    ``minutes`` is null while a stay is open.
    """
    rows = versions.dropDuplicates(["id", "dt", "modify_time"]).withColumn("_at", change_time())
    past = Window.partitionBy("id").orderBy("_at", "dt", F.col("modify_time").asc_nulls_first())
    whole = past.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = rows.select(
        "id", F.last("shop_id").over(whole).alias("shop_id"), "refund_status", "_at",
        F.row_number().over(past).alias("_n"), F.lag("refund_status").over(past).alias("_was"),
        F.first("create_time").over(whole).alias("_created"),
        F.last("refund_status").over(whole).alias("_last_status"), F.last("_at").over(whole).alias("_last_at"),
    )
    turns = ordered.where((F.col("_n") == 1) | (F.col("refund_status") != F.col("_was")))
    stays = turns.select(
        "shop_id", "refund_status", F.col("_at").alias("since"),
        F.lead("_at").over(Window.partitionBy("id").orderBy("_n")).alias("until"),
    )
    handled = ordered.where("_n = 1").select(
        "shop_id", F.lit(None).cast("int").alias("refund_status"), F.col("_created").alias("since"),
        F.when(F.col("_last_status").isin(CLOSED, SUCCEEDED), F.col("_last_at")).alias("until"),
    )
    both = stays.unionByName(handled)
    return both.select("shop_id", "refund_status", (seconds_between(F.col("until"), F.col("since")) / 60).alias("minutes"))


def refund_bottlenecks(versions: DataFrame) -> DataFrame:
    """Stays, open stays and the mean, median and longest minutes of ended ones, per shop and status."""
    keys = ["shop_id", "refund_status"]
    stays = refund_stays(versions)
    sums = stays.groupBy(*keys).agg(
        F.count("*").alias("stays"), F.count(F.when(F.col("minutes").isNull(), 1)).alias("open_stays"),
        F.avg("minutes").alias("mean_minutes"), F.max("minutes").alias("max_minutes"),
    )
    medians = exact_medians(stays, keys, "minutes").select(
        F.col("shop_id").alias("_shop"), F.col("refund_status").alias("_status"), F.col("median").alias("median_minutes")
    )
    same = F.col("shop_id").eqNullSafe(F.col("_shop")) & F.col("refund_status").eqNullSafe(F.col("_status"))
    return sums.join(medians, same, "left").select(
        *keys, "stays", "open_stays", "mean_minutes", "median_minutes", "max_minutes"
    )


REFUND_BOTTLENECKS_SQL = """
WITH v AS (SELECT DISTINCT id, shop_id, refund_status, create_time, modify_time, dt FROM refund_requests),
o AS (
  SELECT *, coalesce(modify_time, create_time) AS t, row_number() OVER w AS n,
    count(*) OVER (PARTITION BY id) AS k, lag(refund_status) OVER w AS was
  FROM v WINDOW w AS (PARTITION BY id ORDER BY coalesce(modify_time, create_time), dt, modify_time NULLS FIRST)
), newest AS (SELECT id, shop_id, refund_status AS s, t FROM o WHERE n = k),
turns AS (
  SELECT id, refund_status, t, lead(t) OVER (PARTITION BY id ORDER BY n) AS e FROM o WHERE n = 1 OR refund_status <> was
), stays AS (
  SELECT newest.shop_id, turns.refund_status, turns.t AS a, turns.e FROM turns JOIN newest USING (id)
  UNION ALL
  SELECT newest.shop_id, NULL, o.create_time, CASE WHEN s IN (5, 6) THEN newest.t END
  FROM newest JOIN o ON o.id = newest.id AND o.n = 1
), timed AS (SELECT *, (epoch_us(e) - epoch_us(a)) / 6e7 AS m FROM stays)
SELECT shop_id, refund_status, count(*) AS stays, count(*) - count(e) AS open_stays,
  avg(m) AS mean_minutes, median(m) AS median_minutes, max(m) AS max_minutes
FROM timed GROUP BY shop_id, refund_status
"""
