"""Tracking-log parsing shared by the nightly click fact and the live click stream.

A collector line looks like ``<time> INFO [collector-N] track:<json>``.  The
payload is the text after the first ``track:`` up to any second marker.
Every JSON field is read as text, so a number in an unexpected place never
makes a whole payload unreadable; a payload that is not JSON at all is
recognised by the corrupt-record column and dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import blank, ip_number, split_region, visitor_of
from marketlens.operators.rangejoin import lookup_range

MARKER = "track:"

PAYLOAD_FIELDS = [
    "timeIn", "sh", "sw", "cd", "domain", "url", "title", "referrer", "lang",
    "shopId", "ip", "loginToken", "skuId", "itemId", "event", "userId",
]

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS]
    + [T.StructField("_corrupt", T.StringType())]
)

UNKNOWN_LOCATION = "unknown"


def payload_text(line: Column) -> Column:
    """Text after the first marker up to any next marker, untrimmed; null without a marker."""
    return F.when(line.contains(MARKER), F.split_part(line, F.lit(MARKER), F.lit(2)))


def parse_payload(payload: Column) -> Column:
    """The payload as a struct of text fields (null fields and ``_corrupt`` set when not JSON)."""
    return F.from_json(payload, PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})


def parse_once(df: DataFrame, payload: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus the fields of the parsed payload, for rows whose payload is JSON.

    The parsed struct comes out of a generator (``inline`` of a one-element
    array).  Catalyst does not merge a generator into later projections or
    push filters through it, so each payload is parsed exactly once instead
    of once more for every filter that reads a parsed field.
    """
    parsed = df.select(*keep, F.inline(F.array(parse_payload(payload))))
    return parsed.where(F.col("_corrupt").isNull()).drop("_corrupt")


def computed_once(df: DataFrame, column: Column) -> DataFrame:
    """Only ``column``, computed once per row however many later columns and filters read it (see ``parse_once``)."""
    return df.select(F.inline(F.array(F.struct(column))))


def parsed_payloads(log: DataFrame) -> DataFrame:
    """Fields of every parseable payload of the log, with the line's SHA-256 as ``line_hash``."""
    lines = log.where(F.col("line").contains(MARKER)).withColumn("line_hash", F.sha2("line", 256))
    return parse_once(lines, F.trim(payload_text(F.col("line"))), ("line_hash",))


def with_location(df: DataFrame, ip_col: str, ranges: DataFrame) -> DataFrame:
    """Add ``location``, ``province`` and ``city`` for the IP in ``ip_col``."""
    located = lookup_range(df, ip_number(F.col(ip_col)), ranges, "ip_start", "ip_end", ["location"])
    loc = F.coalesce(F.col("location"), F.lit(UNKNOWN_LOCATION))
    province, city = split_region(loc)
    return located.withColumn("location", loc).withColumn("province", province).withColumn("city", city)


CLICK_COLUMNS = [
    "shop_id", "visitor", "login_token", "ip", "user_id", "sku_id", "item_id", "event", "source", "page_type",
    "time_in", "day",
]
DERIVED_COLUMNS = ["visitor", "source", "page_type", "day"]


def with_derived(clicks: DataFrame) -> DataFrame:
    """Add the ``DERIVED_COLUMNS``, which follow from the others.

    The event ``page_<source>_<page>`` gives the page source and type.
    """
    parts = F.split(F.col("event"), "_")
    return clicks.withColumns({
        "visitor": visitor_of(F.col("login_token"), F.col("ip")),
        "source": F.get(parts, 1),
        "page_type": F.get(parts, 2),
        "day": F.to_date("time_in"),
    })


def clean_clicks(payloads: DataFrame) -> DataFrame:
    """Keep usable clicks and type them.

    Drops a missing event (null, blank or the text ``null``), a shop that is
    not a whole number, and rows with neither login token nor IP.
    """
    shop = F.trim(F.col("shopId"))
    kept = payloads.where(
        ~blank(F.col("event"))
        & (F.col("event") != "null")
        & shop.rlike(r"^[0-9]+$")
        & ~(blank(F.col("loginToken")) & blank(F.col("ip")))
    )
    carry = {"_fields": "fields", "line_hash": "line_hash"}
    carry = {column: name for column, name in carry.items() if column in payloads.columns}
    typed = kept.where(shop.try_cast("bigint").isNotNull()).select(
        *[F.col(column).alias(name) for column, name in carry.items()],
        shop.try_cast("bigint").alias("shop_id"),
        F.coalesce(F.col("loginToken"), F.lit("")).alias("login_token"),
        F.col("ip"),
        F.col("userId").alias("user_id"),
        F.trim(F.col("skuId")).try_cast("bigint").alias("sku_id"),
        F.trim(F.col("itemId")).try_cast("bigint").alias("item_id"),
        F.col("event"),
        F.timestamp_millis(F.col("timeIn").try_cast("bigint")).alias("time_in"),
    )
    return with_derived(typed).select(*carry.values(), *CLICK_COLUMNS)


def distinct_clicks(clicks: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row per distinct tracking line of ``clean_clicks`` rows, with province, city and ``line_hash``.

    Repeated lines are removed after parsing, by hash and click columns.
    Every column is a grouping key, so a filter on the day moves below the
    shuffle.  The shuffle carries neither whole lines nor what follows from
    other columns, and the hash as 32 bytes instead of 64 letters.
    """
    distinct = clicks.drop(*DERIVED_COLUMNS).withColumn("line_hash", F.unhex("line_hash")).distinct()
    located = with_location(with_derived(distinct), "ip", ranges)
    return located.select(*CLICK_COLUMNS, "province", "city", F.lower(F.hex("line_hash")).alias("line_hash"))


def click_fact(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Clean click fact: one row per distinct usable tracking line, with province and city."""
    return distinct_clicks(clean_clicks(parsed_payloads(log)), ranges).drop("line_hash")


def geolocate_ips(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each distinct IP text seen in parseable payloads with its number and location."""
    ips = parsed_payloads(log).select("ip").where(F.col("ip").isNotNull()).distinct()
    located = with_location(ips, "ip", ranges)
    return located.select(
        "ip", ip_number(F.col("ip")).alias("ip_number"), "location", "province", "city"
    )
