"""Near-duplicate documents: a self-join on the Jaccard similarity of n-gram sets.

Texts with the same set of word n-grams form one class and are compared once.
Each class gets MinHash values, cut into bands; the number of bands and of
rows in a band is chosen for a target recall at the threshold.  Classes that
share a band's hash meet in a bucket and are verified on their full n-gram
sets, in the first band they share only.  Large buckets are cut into blocks, and
each pair of blocks is a task of its own.  A block reports link counts and one
edge per class, never its pairs.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.session import scratch_path, ship_package

WORD = re.compile(r"\w+")
#: Words a task remembers at most, to bound its memory.
REMEMBERED = 400_000
#: Classes in a block of a bucket, on average.
BLOCK = 400
#: Columns of the incidence matrix that are multiplied at once.
COLUMNS = 1 << 13


def choose_bands(threshold: float, recall: float, most_bands: int = 16) -> tuple[int, int]:
    """Bands and rows: the most selective rows that reach ``recall`` at ``threshold`` within ``most_bands``."""
    best = None
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if best is None or bands <= most_bands:
            best = bands, rows
    return best


class Shingler:
    """Turn texts into sorted sets of 32-bit n-gram hashes."""

    def __init__(self, words: int):
        self.words = words
        self.known: dict[str, int] = {}

    def _learn(self, word: str) -> int:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = self.known[word] = int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "little")
        return found

    def shingles(self, text: str) -> np.ndarray:
        """Hashes of all runs of ``words`` words; a shorter text is one n-gram; without words the set is empty."""
        known, learn = self.known.get, self._learn
        hashes = np.array([known(w) or learn(w) for w in WORD.findall(text.lower())], np.uint64)
        if not len(hashes):
            return np.empty(0, np.uint32)
        width = min(self.words, len(hashes))
        mixed = np.zeros(len(hashes) - width + 1, np.uint64)
        for place in range(width):
            mixed = (mixed ^ hashes[place : place + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed.astype(np.uint32))


def signatures(docs: DataFrame, bands: int, rows: int, words: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``id``, ``grams`` (digest of its n-gram set, null if empty) and ``bands`` (a hash each)."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 63, (bands * rows, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 1 << 63, (bands * rows, 1), np.uint64)
    mixers = rng.integers(0, 1 << 63, rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            digests, hashes = [], []
            for text in batch.column(1):
                grams = shingler.shingles(text.as_py() or "")
                if not len(grams):
                    digests.append(None)
                    hashes.append([])
                    continue
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                least = np.full(bands * rows, 1 << 32, np.uint64)
                for start in range(0, len(grams), 4096):
                    part = grams[start : start + 4096].astype(np.uint64)
                    np.minimum(least, ((part * factors + shifts) >> np.uint64(32)).min(axis=1), out=least)
                banded = (least.reshape(bands, rows) * mixers).sum(axis=1, dtype=np.uint64)
                hashes.append((banded ^ (banded >> np.uint64(29))).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(hashes, pa.list_(pa.int64()))], ["id", "grams", "bands"]
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        sign, f"id {id_type}, grams binary, bands array<long>"
    )


def verify_block(
    sets: list[np.ndarray], bands: np.ndarray, band: int, block: np.ndarray, copies: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Verify the pairs of one bucket's block or pair of blocks.

    Returns for each class how many documents it links to, and the first class
    (by position) that links reach from it.  Pairs that share an earlier band
    were verified there and are left out; so are pairs within one block where
    two blocks meet.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[gram] > 1
    number = np.cumsum(count > 1) - 1
    owner, gram = owner[shared], number[gram[shared]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, COLUMNS):
        first, last = np.searchsorted(gram, [start, start + COLUMNS])
        held = np.zeros((n, min(COLUMNS, int(gram[-1]) + 1 - start)), np.float32)
        held[owner[first:last], gram[first:last] - start] = 1
        common += held @ held.T
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    for earlier in range(band):
        linked &= bands[:, earlier, None] != bands[None, :, earlier]
    if block.min() != block.max():
        linked &= block[:, None] != block[None, :]
    first = np.arange(n)
    while True:
        reached = np.minimum(first, np.where(linked, first[None, :], n).min(axis=1))
        reached = reached[reached]
        if (reached == first).all():
            return linked @ copies, first
        first = reached


def verified_links(members: DataFrame, words: int, threshold: float) -> DataFrame:
    """Verify all blocks.

    ``members`` has a row for each class in each pair of blocks: ``band``,
    ``hash``, ``low`` and ``high`` name the pair, ``block`` the class's own,
    then ``grams``, ``copies``, ``bands`` and ``text``.  Returns per linked
    class and pair of blocks ``grams``, ``links`` and ``root``, another class
    (or itself) that it is connected to.
    """
    key = ["band", "hash", "low", "high"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(group: pa.Table) -> pa.RecordBatch | None:
            names = group.column("grams").to_pylist()
            _, once = np.unique(np.array([n.hex() for n in names]), return_index=True)  # rows of docs may repeat
            if len(once) < 2:
                return None
            group = group.take(pa.array(once))
            names = [names[i] for i in once]
            found, first = verify_block(
                [np.frombuffer(s, np.uint32) for s in group.column("set").to_pylist()],
                np.array(group.column("bands").to_pylist()),
                group.column("band")[0].as_py(),
                group.column("block").to_numpy(),
                group.column("copies").to_numpy(),
                threshold,
            )
            keep = np.flatnonzero(found)
            rows = [[names[i] for i in keep], found[keep], [names[first[i]] for i in keep]]
            types = [pa.binary(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, types)], ["grams", "links", "root"])

        held: list[pa.Table] = []
        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = np.stack([table.column(k).to_numpy() for k in key], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if start == end:
                    continue
                if held and (keys[start] != last).any():
                    if (found := links(pa.concat_tables(held))) is not None:
                        yield found
                    held = []
                held.append(table.slice(start, end - start))
                last = keys[start]
        if held and (found := links(pa.concat_tables(held))) is not None:
            yield found

    grouped = members.repartition(*key).sortWithinPartitions(*key)
    return grouped.mapInArrow(verify, "grams binary, links long, root binary")


def gram_sets(texts: DataFrame, words: int) -> DataFrame:
    """Replace ``text`` by ``set``, its n-gram set, and drop rows whose set isn't the one ``grams`` names."""
    others = [c for c in texts.columns if c != "text"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            sets = [shingler.shingles(t.as_py() or "").tobytes() for t in batch.column("text")]
            named = [hashlib.blake2b(s, digest_size=16).digest() == g.as_py() for s, g in zip(sets, batch.column("grams"))]
            columns = [*(batch.column(c) for c in others), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*others, "set"]).filter(pa.array(named, pa.bool_()))

    schema = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in others)
    return texts.mapInArrow(build, f"{schema}, set binary")


def similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.999,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if the sets of their ``words``-word n-grams (lower
    case, without punctuation) have a Jaccard similarity of ``threshold`` or
    more.  ``class_id`` is the smallest id that links reach, ``n_links`` the
    number of other documents linked directly, copies included.  Texts without
    words, null ones too, are linked to nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bands, rows = choose_bands(threshold, recall)
    folder = scratch_path(spark, "ngram-join")
    signatures(docs, bands, rows, words, id_col, text_col).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures").where("grams is not null")
    classes = signed.groupBy("grams").agg(F.min("id").alias("id"), F.count("*").alias("copies"))

    banded = signed.select("grams", F.posexplode("bands").alias("band", "hash"))
    buckets = banded.distinct().groupBy("band", "hash").agg(F.count("*").alias("classes")).where("classes > 1")
    blocks = F.ceil(F.col("classes") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("grams"), F.col("blocks")).cast("int")
    members = (
        banded.distinct()
        .join(buckets, ["band", "hash"])
        .withColumn("blocks", blocks)
        .withColumn("block", own)
        .select("grams", "band", "hash", "block", "blocks")
    )
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    # Only classes that met another one need their text again.
    wanted = members.select("grams").distinct().join(classes, "grams")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signs = signed.select("grams", "id", "bands").distinct()
    sets = gram_sets(wanted.join(signs, ["grams", "id"]).join(texts, "id").select("grams", "copies", "bands", "text"), words)
    paired = (
        members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("other", "blocks")
        .join(sets, "grams")
    )
    verified_links(paired, words, threshold).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    reached = connected_components(links.select(F.col("grams").alias("node"), F.col("root").alias("other")), f"{folder}/components")
    named = classes.join(links.groupBy("grams").agg(F.sum("links").alias("links")), "grams", "left").join(
        reached.select(F.col("node").alias("grams"), "component"), "grams", "left"
    )
    joined = named.where("component is not null")
    least = joined.groupBy("component").agg(F.min("id").alias("class_id"))
    linked = joined.join(least, "component").select("grams", "class_id", "links", "copies")
    alone = named.where("component is null").select("grams", F.col("id").alias("class_id"), F.lit(0).alias("links"), "copies")
    everything = spark.read.parquet(f"{folder}/signatures").select(F.col("id").alias("doc_id"), "grams")
    return everything.join(linked.unionByName(alone), "grams", "left").select(
        "doc_id",
        F.when(F.col("grams").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` without those that another document of their class stands for.

    The smallest id of each class stays.  Rows that repeat an id are one
    document and stay or go together; rows without an id stay.
    """
    groups = similar_documents(docs, id_col=id_col, **options)
    gone = groups.where("doc_id != class_id").select(F.col("doc_id").alias("gone")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    return rows.join(gone, F.col("id") == F.col("gone"), "left_anti").select("row.*")
