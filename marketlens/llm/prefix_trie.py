"""Prefixes that conversations share, in z-fast tries.

A trie keeps only nodes where conversations branch or end, each hashed under
one prefix of its edge: the one whose length is divisible by the highest power
of two.  A search that halves the remaining lengths therefore finds the place
where a new conversation leaves the trie in a few look-ups.

Tasks build tries of bounded size from the conversations they read, and expand
the edges to one row per prefix.  Spark adds up the rows of equal prefixes, so
a prefix that very many conversations share leaves each trie once.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import scratch_path, ship_package

#: Turns that a trie takes before the next one is begun, to bound its memory.
TURNS = 1 << 18
ROOT = bytes(16)
#: Ids of a node's conversations that are joined to one text at once.
IDS = 1 << 16


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """A compacted node.  Its edge holds the prefixes of ``path`` longer than ``low`` and up to ``high`` turns."""

    __slots__ = ("parent", "low", "high", "path", "sizes", "children", "ends")

    def __init__(self, parent: Node | None, low: int, high: int, path: list[bytes], sizes: list[int]):
        self.parent, self.low, self.high, self.path, self.sizes = parent, low, high, path, sizes
        self.children: dict[bytes, Node] = {}
        self.ends: list[int] = []

    @property
    def handle(self) -> bytes:
        return self.path[fattest(self.low, self.high)]


class ZFastTrie:
    """A compacted trie of conversations, each given by hashes of all its prefixes, the empty one first."""

    def __init__(self) -> None:
        self.root = Node(None, 0, 0, [ROOT], [0])
        self.nodes: dict[bytes, Node] = {}  # by handle

    def locate(self, path: list[bytes]) -> tuple[Node, int]:
        """The node in whose edge ``path`` leaves the trie or ends, and how many turns they share."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = fattest(low, high)
            found = self.nodes.get(path[middle])
            if found is None:
                high = middle - 1
                continue
            node, low = found, found.high
            if low >= len(path) or path[low] != node.path[low]:
                return node, self._shared(node, path, middle)
        if node.high + 1 < len(path) and (child := node.children.get(path[node.high + 1])):
            return child, self._shared(child, path, child.low + 1)
        return node, node.high

    @staticmethod
    def _shared(node: Node, path: list[bytes], known: int) -> int:
        """The length of the common prefix, at least ``known``."""
        beyond = min(node.high + 1, len(path))
        while beyond - known > 1:
            middle = (known + beyond) // 2
            if path[middle] == node.path[middle]:
                known = middle
            else:
                beyond = middle
        return known

    def insert(self, conversations: list[tuple[int, list[bytes], list[int]]]) -> None:
        """Add a batch of conversations: id, prefix hashes and the size of each turn.  Equal ones are located once."""
        equal: dict[bytes, Node] = {}
        for conv, path, sizes in conversations:
            node = equal.get(path[-1])
            if node is None:
                node, shared = self.locate(path)
                if shared < node.high:
                    node = self._split(node, shared)
                if shared + 1 < len(path):
                    node.children[path[shared + 1]] = leaf = Node(node, shared, len(path) - 1, path, sizes)
                    self.nodes[leaf.handle] = node = leaf
                equal[path[-1]] = node
            node.ends.append(conv)

    def _split(self, node: Node, at: int) -> Node:
        """Cut a node's edge after ``at`` turns.  The upper part is a new node; the node keeps the end of its edge."""
        upper = Node(node.parent, node.low, at, node.path, node.sizes)
        del self.nodes[node.handle]
        node.parent.children[node.path[node.low + 1]] = upper
        node.parent, node.low = upper, at
        upper.children[node.path[at + 1]] = node
        self.nodes[upper.handle], self.nodes[node.handle] = upper, node
        return upper

    def expand(self) -> pa.RecordBatch:
        """One row for every prefix, parents before children: see ``PREFIXES``."""
        order, waiting = [], [(self.root, 0)]
        while waiting:
            node, parent = waiting.pop()
            order.append((node, parent))
            waiting += [(child, len(order) - 1) for child in node.children.values()]
        convs = [len(node.ends) for node, _ in order]
        least = [min(node.ends, default=None) for node, _ in order]
        prefixes = [node.high - node.low or 1 for node, _ in order]  # the root has a row, too
        for at in range(len(order) - 1, 0, -1):
            parent = order[at][1]
            convs[parent] += convs[at]
            prefixes[parent] += prefixes[at]
            least[parent] = least[at] if least[parent] is None else min(least[parent], least[at])
        rows: list[tuple] = []
        lasts = [0] * len(order)
        for at, (node, parent) in enumerate(order):
            after, above = len(rows) + prefixes[at], lasts[parent]
            for depth in range(node.low + 1 if at else 0, node.high + 1):
                ends = node.ends if depth == node.high else []
                parent_hash = node.path[depth - 1] if depth else None
                rows.append(
                    (len(rows), above, after, node.path[depth], parent_hash, depth, convs[at], least[at], node.sizes[depth], ends)
                )
                above = len(rows) - 1
            lasts[at] = above
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), PREFIXES.values())]
        return pa.RecordBatch.from_arrays(columns, list(PREFIXES))


#: Row number in the trie, that of the parent, and the first one after the subtree; hash of the prefix and of its
#: parent; number of turns; conversations with this prefix and the smallest of their ids; size of the last turn; ids of conversations that end here.
PREFIXES = {
    "at": pa.int64(),
    "above": pa.int64(),
    "after": pa.int64(),
    "node": pa.binary(),
    "parent": pa.binary(),
    "depth": pa.int64(),
    "convs": pa.int64(),
    "least": pa.int64(),
    "size": pa.int64(),
    "ends": pa.list_(pa.int64()),
}
PREFIXES_SQL = "at long, above long, after long, node binary, parent binary, depth long, convs long, least long, size long, ends array<long>"


def local_tries(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefixes of all tries, each trie under a name of its own in ``trie``."""
    ship_package(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))
    spoken = turns.select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    silent = conversations.select("conv_id").distinct().selectExpr("conv_id", "null turn", "null digest", "0L size")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, taken = ZFastTrie(), 0
        current, path, sizes = None, [ROOT], [0]

        def expanded() -> pa.RecordBatch:
            rows = trie.expand()
            name = pa.array([uuid.uuid4().hex] * len(rows))
            return pa.RecordBatch.from_arrays([name, *rows.columns], ["trie", *rows.schema.names])

        for batch in batches:
            whole = []
            for conv, digest, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "size"))):
                if conv != current:
                    if current is not None:
                        whole.append((current, path, sizes))
                    current, path, sizes = conv, [ROOT], [0]
                if digest is not None:
                    path.append(hashlib.blake2b(path[-1] + digest, digest_size=16).digest())
                    sizes.append(size)
            trie.insert(whole)
            taken += sum(len(path) for _, path, _ in whole)
            if taken > TURNS:
                yield expanded()
                trie, taken = ZFastTrie(), 0
        if current is not None:
            trie.insert([(current, path, sizes)])
        if trie.root.ends or trie.root.children:
            yield expanded()

    rows = spoken.unionByName(silent).where("conv_id is not null").repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", "digest").mapInArrow(build, f"trie string, {PREFIXES_SQL}")


def subtree_sums(prefixes: DataFrame) -> DataFrame:
    """Per prefix of each trie: leaves and saved bytes below it that this trie accounts for, and its parent's ``conv_id``.

    A trie doesn't know whether its first conversation with a prefix is the
    first of all; ``conv_id``, the smallest id in all tries, tells.
    """

    def add_up(trie: pa.Table) -> pa.Table:
        trie = trie.sort_by("at")
        at, above, after, convs, least, size, first, children = (
            trie.column(c).to_numpy() for c in ("at", "above", "after", "convs", "least", "size", "conv_id", "n_children")
        )
        owned = least == first
        sums = np.zeros((2, len(at) + 1), np.int64)
        np.cumsum([owned & (children == 0), (convs - owned) * size], axis=1, out=sums[:, 1:])
        leaves, saved = sums[:, after] - sums[:, at]
        return pa.table({"node": trie.column("node"), "n_leaves": leaves, "saved": saved, "parent": first[above]})

    return prefixes.groupBy("trie").applyInArrow(add_up, "node binary, n_leaves long, saved long, parent long")


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every prefix that some conversation begins with, and the prefix that each conversation is.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts count as empty, turns without a number come first, and turns that
    repeat a number follow in an order that depends on their role and text only.
    ``conversations`` has the ``conv_id`` of all conversations, also of those
    without turns.  Rows without ``conv_id`` take no part.

    The first table has ``node`` (a hash of the turns), ``depth`` (their
    number), ``conv_id`` (the smallest id with this prefix), ``parent_conv_id``
    (null at the root, the empty prefix), ``n_convs``, ``n_children``,
    ``n_leaves`` (longest conversations below) and ``saved_bytes`` (text that
    needn't be stored or computed again, below and including the node, when
    each prefix is kept once).  The second has ``node`` and ``conv_id``.  Empty
    tables give empty tables.
    """
    spark = turns.sparkSession
    folder = scratch_path(spark, "prefix-trie")
    local_tries(turns, conversations).write.parquet(f"{folder}/tries")
    tries = spark.read.parquet(f"{folder}/tries")

    tries.groupBy("node", "parent", "depth").agg(
        F.min("least").alias("conv_id"), F.sum("convs").alias("n_convs")
    ).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.drop("parent").join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    sums = subtree_sums(tries.drop("parent", "depth", "ends").join(nodes.select("node", "conv_id", "n_children"), "node"))
    below = sums.groupBy("node").agg(
        F.max("parent").alias("parent"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_bytes")
    )
    found = nodes.join(below, "node").select(
        "node",
        "depth",
        "conv_id",
        F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_bytes",
    )
    return found, tries.where("size(ends) > 0").select("node", F.explode("ends").alias("conv_id"))


def id_digests(ends: DataFrame) -> DataFrame:
    """Per ``node``: SHA-256 of its conversations' ids, ascending and joined by commas.

    Ids are joined in pieces, which one task reads in order without holding
    them, so a node can have any number of conversations.
    """
    ids = F.array_sort(F.collect_list("conv_id")).cast("array<string>")
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("piece")).agg(F.concat_ws(",", ids).alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None
        for batch in batches:
            found = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == last:
                    running.update(b"," + ids.encode())
                    continue
                if last is not None:
                    found.append((last, running.hexdigest()))
                last, running = node, hashlib.sha256(ids.encode())
            yield named(found)
        if last is not None:
            yield named([(last, running.hexdigest())])

    def named(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.binary(), pa.string()))]
        return pa.RecordBatch.from_arrays(columns, ["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(digest, "node binary, ends_sha256 string")
