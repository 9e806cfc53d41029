"""Live click stream, payload landing and the event field catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.clicks import MARKER, parse_once, payload_text, with_location
from marketlens.sources.sinks import replace_via_stage
from marketlens.streaming.store import BatchTable, parts_of


def click_stream(log: DataFrame, items: DataFrame, ranges: DataFrame) -> DataFrame:
    """Typed live clicks with time, day, hour, item name and visitor location.

    Keeps payloads that mention both ``event`` and ``userId`` and parse as
    JSON; identical lines count once.  Home-page events carry no SKU or item.
    ``land_clicks`` does the same for a log that arrives in batches.
    """
    return hashed_clicks(log, items, ranges).drop("line_hash")


def hashed_clicks(log: DataFrame, items: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of ``click_stream`` with the SHA-256 of their line, which tells copies in other batches.

    Copies are removed after parsing, so no shuffle carries whole lines.
    """
    lines = log.where(F.col("line").contains(MARKER)).withColumn("line_hash", F.unhex(F.sha2(F.col("line"), 256)))
    payload = payload_text(F.col("line"))
    p = parse_once(lines.where(payload.contains("event") & payload.contains("userId")), F.trim(payload), ("line_hash",))
    home = F.coalesce(F.col("event").contains("_home"), F.lit(False))
    secs = F.floor(F.col("timeIn").try_cast("bigint") / 1000)
    typed = p.select(
        F.timestamp_seconds(secs).alias("time_in"),
        F.col("shopId").alias("shop_id"),
        F.coalesce(F.col("loginToken"), F.lit("")).alias("login_token"),
        "ip",
        F.col("userId").alias("user_id"),
        "event",
        F.when(home, F.lit("")).otherwise(F.col("skuId")).alias("sku_id"),
        F.when(home, F.lit("")).otherwise(F.col("itemId")).alias("item_id"),
        home.alias("_home"),
        "line_hash",
    ).distinct()
    names = items.select(F.col("item_id").cast("string").alias("_iid"), F.col("item_name").alias("_name"))
    j = typed.join(names, (F.col("item_id") == F.col("_iid")) & ~F.col("_home"), "left")
    located = with_location(j, "ip", ranges)
    return located.select(
        "time_in", F.to_date("time_in").alias("day"), F.hour("time_in").alias("hour"), "shop_id", "login_token",
        "ip", "user_id", "event", "sku_id", "item_id", F.col("_name").alias("item_name"), "province", "city",
        "line_hash",
    )


def land_clicks(log: DataFrame, items: DataFrame, ranges: DataFrame, landed: BatchTable, batch: int) -> None:
    """Store the clicks of one batch of log lines that no earlier batch had, however late a copy arrives.

    A copy of a line has the same time, so the batch is compared with the
    stored clicks of its own days only.  The stored clicks are the memory of
    what was seen; nothing is kept between batches.
    """

    def write_new(found: DataFrame) -> None:
        seen = landed.before(found.schema, batch, parts_of(found, "day")).select("line_hash")
        landed.write(found.join(seen, "line_hash", "left_anti").select(*found.columns), batch)

    clicks = hashed_clicks(log, items, ranges)
    if batch:
        replace_via_stage(clicks, "clicks-stage", write_new)
    else:
        landed.write(clicks, batch)


def landing_rows(log: DataFrame) -> DataFrame:
    """Untrimmed payloads with their arrival day, every received line kept."""
    return log.where(F.col("line").contains(MARKER)).select(
        F.to_date("received_at").alias("arrival_day"), payload_text(F.col("line")).alias("payload")
    )


def catalog_entries(log: DataFrame) -> DataFrame:
    """Per event: the title of its first payload, the fields of its latest, and where both stand."""
    lines = (
        log.where(F.col("line").contains(MARKER))
        .groupBy("line")
        .agg(F.min("received_at").alias("received_at"))
    )
    with_payload = lines.withColumn("payload", F.trim(payload_text(F.col("line"))))
    p = parse_once(with_payload, F.col("payload"), keep=("line", "received_at", "payload"))
    p = p.where(F.col("event").isNotNull() & (F.col("event") != "null"))
    order = F.struct("received_at", "line")
    agg = p.groupBy("event").agg(
        F.min_by(F.col("title"), order).alias("title"),
        F.max_by(F.col("payload"), order).alias("_latest"),
        F.min(order).alias("first"),
        F.max(order).alias("latest"),
    )
    return agg.select("event", "title", F.array_sort(F.json_object_keys(F.col("_latest"))).alias("fields"), "first", "latest")


def event_field_catalog(entries: DataFrame) -> DataFrame:
    """The catalogue with its first and latest arrival day, from ``catalog_entries``."""
    days = [F.to_date("first.received_at").alias("created_day"), F.to_date("latest.received_at").alias("updated_day")]
    return entries.select("event", "title", "fields", *days)


def merge_catalog(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch's entries into the stored ones; the order in which batches arrive makes no difference."""
    if existing is None:
        return batch
    return existing.unionByName(batch).groupBy("event").agg(
        F.min_by("title", "first").alias("title"),
        F.max_by("fields", "latest").alias("fields"),
        F.min("first").alias("first"),
        F.max("latest").alias("latest"),
    )


__all__ = ["click_stream", "hashed_clicks", "land_clicks", "landing_rows", "catalog_entries", "event_field_catalog", "merge_catalog"]
