"""Daily snapshots of members and shop links, each made from the day before and one day's extract."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import change_time
from marketlens.operators.versions import latest_per_key
from marketlens.plans.shops import MEMBER

MEMBER_STATE = ["user_grade_code", "grade_name", "vip_status"]


def next_members(previous: DataFrame | None, changes: DataFrame, day: _dt.date) -> DataFrame:
    """The member snapshot of ``day``: the previous one with the day's rows added or put in place.

    A member named that day gets flags for a grade that rose or fell; all
    others keep theirs.  Creation time and ``first_day`` stay those of the
    first snapshot that holds the member.  Rows without a shop are left out.
    """
    newest = [change_time().desc(), F.col("id").desc(), F.col("modify_time").desc_nulls_last()]
    today = latest_per_key(changes.where(F.col("shop_id").isNotNull()), MEMBER, newest)
    today = today.select(*MEMBER, F.struct("create_time", *MEMBER_STATE).alias("new"))
    if previous is None:
        previous = today.where("false").select(
            *MEMBER, "new.*", F.lit(day).alias("first_day"), F.lit(0).alias("upgraded"), F.lit(0).alias("downgraded")
        )
    old = previous.select(
        *MEMBER, F.struct("create_time", *MEMBER_STATE, "first_day", "upgraded", "downgraded").alias("old")
    )
    changed, grade, before = F.col("new").isNotNull(), F.col("new.user_grade_code"), F.col("old.user_grade_code")

    def flag(name: str, moved) -> F.Column:
        return F.when(changed, F.coalesce(moved.cast("int"), F.lit(0))).otherwise(F.col(f"old.{name}")).alias(name)

    return old.join(today, MEMBER, "full").select(
        *MEMBER,
        F.when(F.col("old").isNull(), F.col("new.create_time")).otherwise(F.col("old.create_time")).alias("create_time"),
        *[F.when(changed, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in MEMBER_STATE],
        F.coalesce("old.first_day", F.lit(day)).alias("first_day"),
        flag("upgraded", grade > before),
        flag("downgraded", grade < before),
    )


def next_links(previous: DataFrame | None, links: DataFrame, day: _dt.date) -> DataFrame:
    """The link snapshot of ``day``: the previous one and the day's links that it does not hold yet."""
    today = links.drop("dt").dropDuplicates(["id"]).withColumn("first_day", F.lit(day))
    if previous is None:
        return today
    return previous.unionByName(today.join(previous.select("id"), "id", "left_anti"))


SNAPSHOT_LOAD_SQL = """
WITH span AS (
  SELECT min(dt) AS a, max(dt) AS b FROM (SELECT dt FROM shop_members UNION ALL SELECT dt FROM shop_links)
), days AS (SELECT unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS day FROM span),
daily AS (
  SELECT * FROM shop_members WHERE shop_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shop_id, vip_name, user_id, dt
    ORDER BY coalesce(modify_time, create_time) DESC, id DESC, modify_time DESC NULLS LAST) = 1
), moves AS (
  SELECT shop_id, vip_name, user_id, dt, user_grade_code - lag(user_grade_code) OVER w AS step,
    min(dt) OVER (PARTITION BY shop_id, vip_name, user_id) AS first_day,
    lead(dt) OVER w AS until
  FROM daily WINDOW w AS (PARTITION BY shop_id, vip_name, user_id ORDER BY dt)
), rows AS (
  SELECT 'members' AS snapshot, day, first_day, step FROM days JOIN moves ON dt <= day AND (until IS NULL OR day < until)
  UNION ALL
  SELECT CASE kind WHEN 1 THEN 'followers' ELSE 'client_stores' END, day, first_day, 0
  FROM days JOIN (SELECT id, kind, min(dt) AS first_day FROM shop_links GROUP BY id, kind) ON first_day <= day
), names AS (SELECT unnest(['members', 'followers', 'client_stores']) AS snapshot)
SELECT snapshot, day, count(first_day) AS row_count, count(*) FILTER (first_day = day) AS new_rows,
  count(*) FILTER (step > 0) AS upgraded, count(*) FILTER (step < 0) AS downgraded
FROM names CROSS JOIN days LEFT JOIN rows USING (snapshot, day) GROUP BY snapshot, day
"""
