"""Shard placement through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized
table.  The shards take turns, each claiming the next free slot it prefers,
until the table is full.  All shards then own nearly the same number of slots,
and adding or removing a shard moves few keys.  A row's shard is the owner of
the slot that its key hashes to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Prime, so that every step width visits all slots.
SLOTS = 65537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Owner (position in ``shards``) of each slot; ``slots`` must be prime."""
    if not 0 < len(shards) <= slots or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct, at least one and no more than there are slots")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append([int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:16]) % (slots - 1) + 1])
    owner, left = [-1] * slots, slots
    while True:
        for shard, order in enumerate(orders):
            slot, step = order
            while owner[slot] >= 0:
                slot = (slot + step) % slots
            owner[slot] = shard
            order[0] = (slot + step) % slots
            left -= 1
            if not left:
                return owner


def place(rows: DataFrame, key_col: str, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """Struct ``row`` of each input row with its ``slot`` and ``shard``.

    The lookup table has ``slots`` rows whatever the input's size, so it is
    broadcast.  Equal keys share a shard; null keys share one too.
    """
    owner = fill_slots(shards, slots)
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(owner)], "slot long, shard string"
    )
    keyed = rows.select(F.struct("*").alias("row"), F.pmod(F.xxhash64(F.col(key_col)), F.lit(slots)).alias("slot"))
    return keyed.join(F.broadcast(table), "slot").select("row", "slot", "shard")
