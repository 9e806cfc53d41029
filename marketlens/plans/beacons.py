"""URL-encoded tracking beacons (``k=v&k=v``) decoded into click rows.

Some collectors send a click as a query string instead of JSON.  Decoding is
built-in Spark: ``split`` finds the pairs and ``try_url_decode``
decodes each key and value, so a malformed escape gives null instead of
failing the job.  The decoded fields then go through the same cleaning as
JSON clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.clicks import PAYLOAD_FIELDS, clean_clicks, computed_once


def beacon_fields(beacon) -> F.Column:
    """The beacon's fields as a map of decoded text; a key that repeats keeps its first value."""

    def decoded(pair: F.Column) -> F.Column:
        parts = F.split(pair, "=", 2)
        return F.struct(F.coalesce(F.try_url_decode(parts[0]), parts[0]).alias("key"), F.try_url_decode(F.get(parts, 1)).alias("value"))

    def first_of_each_key(pairs: F.Column) -> F.Column:
        unique = F.size(F.array_distinct(pairs["key"])) == F.size(pairs)
        first = F.filter(pairs, lambda pair, place: F.array_position(pairs["key"], pair["key"]) == place + 1)
        return F.when(unique, pairs).otherwise(first)

    # As the only element of an outer array, the pairs are decoded once, not again for each pair compared.
    pairs = F.array(F.transform(F.split(beacon, "&"), decoded))
    return F.get(F.transform(pairs, lambda one: F.map_from_entries(first_of_each_key(one))), 0)


def decode_beacons(beacons: DataFrame, col: str = "beacon") -> DataFrame:
    """Click rows from beacons: the decoded fields, then the usual click cleaning.

    Keeps the decoded field map (``fields``) beside the typed click columns.
    """
    m = computed_once(beacons, beacon_fields(F.col(col)).alias("fields"))
    flat = m.select("fields", *[F.try_element_at(F.col("fields"), F.lit(f)).alias(f) for f in PAYLOAD_FIELDS])
    clicks = clean_clicks(flat.withColumn("_fields", F.col("fields")))
    return clicks
