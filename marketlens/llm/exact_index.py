"""Exact deduplication through an extendible-hash index on shared files.

A directory maps the leading bits of a text's 64-bit key to a bucket.  It is
grown first, from the numbers of keys: it starts with one bucket, and each
doubling looks at one more bit and splits only the buckets that hold more keys
than their capacity.  Texts then go to their buckets, where those with equal
keys are compared byte by byte.  Copies are merged within each map task, so a
text with any number of copies leaves a task once.  Different texts with one key
form a chain.  Owner tasks store the index, each a range of buckets and keys, and
documents are looked up by bucket, key and place in the chain.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import scratch_path

#: Leading key bits that the directory can tell apart; bounds it to 65,536 rows.
DIRECTORY_BITS = 16


class Index(NamedTuple):
    """``directory`` has ``cell`` (leading key bits), ``depth`` and ``bucket``; see ``build_index`` for ``slots``."""

    directory: DataFrame
    slots: DataFrame


def text_key(text: Column) -> Column:
    """The key that a text is filed under.  Texts that share one are still told apart."""
    return F.xxhash64(text)


def grow_directory(cells: DataFrame, capacity: int) -> DataFrame:
    """Map every occupied ``cell`` (leading key bits) to its ``bucket``; ``keys`` is the number of keys in the cell.

    A bucket at full depth may hold more than ``capacity`` keys; it is only
    longer, nothing is left out.
    """
    grown = cells.withColumn("depth", F.lit(0))
    keys = cells.agg(F.sum("keys")).first()[0] or 0
    # Keys are hashes, so buckets fill evenly and two doublings beyond the mean suffice.
    doublings = min(DIRECTORY_BITS, math.ceil(math.log2(max(1, keys / capacity))) + 2)
    for depth in range(doublings):
        bucket = Window.partitionBy("depth", F.shiftright("cell", DIRECTORY_BITS - depth))
        overfull = (F.col("depth") == depth) & (F.sum("keys").over(bucket) > capacity)
        grown = grown.withColumn("depth", F.when(overfull, depth + 1).otherwise(F.col("depth")))
    prefix = F.expr(f"shiftright(cell, {DIRECTORY_BITS} - depth)")
    return grown.select("cell", "depth", (F.expr("shiftleft(1L, depth)") + prefix).alias("bucket"))


def find_buckets(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the ``bucket`` of each row's ``key``."""
    listed = F.broadcast(directory.select("cell", "bucket"))  # at most 2**DIRECTORY_BITS rows
    return rows.withColumn("cell", F.shiftrightunsigned("key", 64 - DIRECTORY_BITS)).join(listed, "cell").drop("cell")


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 100_000) -> Index:
    """Write the index of all distinct texts and return it.

    ``slots`` has one row per distinct text: ``bucket``, ``key``, ``chain``
    (position among texts with that key), ``text_sha256``, ``keep_id`` (largest
    id) and ``group_size``.  A null text counts as empty.  Null ids lose to any
    other id.  An empty table gives an empty index.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "exact-index")
    text = F.coalesce(F.col(text_col), F.lit(""))
    filed = docs.select(F.col(id_col).alias("id"), text.alias("text"), text_key(text).alias("key"))
    cell = F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).alias("cell")
    filed.select("key").distinct().groupBy(cell).agg(F.count("*").alias("keys")).write.parquet(f"{folder}/cells")
    grow_directory(spark.read.parquet(f"{folder}/cells"), capacity).write.parquet(f"{folder}/directory")
    directory = spark.read.parquet(f"{folder}/directory")
    (
        find_buckets(filed, directory)
        .groupBy("bucket", "key", "text")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
        .write.parquet(f"{folder}/texts")
    )
    chain = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    (
        spark.read.parquet(f"{folder}/texts")
        .repartitionByRange("bucket", "key")
        .withColumn("chain", F.row_number().over(chain))
        .select("bucket", "key", "chain", "text_sha256", "keep_id", "group_size")
        .write.parquet(f"{folder}/slots")
    )
    return Index(directory, spark.read.parquet(f"{folder}/slots"))


def filed_rows(docs: DataFrame, index: Index, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with what a slot is looked up by."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text_key(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    return find_buckets(rows, index.directory)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per row of ``docs``: its id, the row that stays and the size of its group.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    Of equal texts the row with the largest id stays.  Rows that repeat both
    id and text are all reported alike.  An empty table gives no rows.
    """
    index = build_index(docs, id_col, text_col, **options)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return filed_rows(rows, index).join(index.slots, ["bucket", "key", "text_sha256"]).select(
        F.col("row.doc_id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("row.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with all their columns.

    If rows repeat both id and text, one of them stays.
    """
    index = build_index(docs, id_col, text_col, **options)
    slots = index.slots.select([F.col(c).alias(f"slot_{c}") for c in ("bucket", "key", "chain", "text_sha256", "keep_id")])
    # The id is part of the look-up, so the copies of one text don't meet in one task.
    same = [F.col(c) == F.col(f"slot_{c}") for c in ("bucket", "key", "text_sha256")]
    found = filed_rows(docs, index, text_col).join(slots, [*same, F.col(f"row.`{id_col}`").eqNullSafe(F.col("slot_keep_id"))])
    return found.dropDuplicates(["slot_bucket", "slot_key", "slot_chain"]).select("row.*")
