"""Benchmark passages in training documents, found by winnowing.

Every text becomes a row of word hashes.  Of all runs of six words within a
window of ten, the one with the smallest hash is the window's fingerprint, so
equal windows always choose the same one.  Document windows whose fingerprint
no benchmark item has are dropped in the task that reads the text.  The others
are joined with the items' windows on the fingerprint and extended to the whole
window.  Items shorter than a window are fingerprinted as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import scratch_path, ship_package

#: Words in a window, and in the runs that can become its fingerprint.
WINDOW, GRAM = 10, 6
#: Bytes of text that are hashed at once; a longer text is hashed alone.
PIECE = 1 << 20

_rng = np.random.default_rng(29)
#: Random numbers for the bytes of words: ASCII letters in either case, digits and all of non-ASCII text.
BYTES = _rng.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BYTES[ord("A") : ord("Z") + 1] = BYTES[ord("a") : ord("z") + 1]
BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 0
#: Multipliers for the places of a run: one set for fingerprints, one for whole windows.
PLACES = _rng.integers(0, 1 << 63, (2, WINDOW), np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15 | 3


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each number over all of its 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Hasher:
    """Hash the words of many texts at once."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, size: int) -> None:
        if size >= len(self.powers):
            steps = np.full(size + 1, BASE, np.uint64)
            back = np.full(size + 1, pow(BASE, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            self.powers, self.inverses = np.cumprod(steps), np.cumprod(back)

    def words(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in ``data``, and how many come before each text that begins at ``starts``."""
        self._reach(len(data))
        values = BYTES[data]
        inside = np.concatenate([[False], values != 0, [False]])
        opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cuts = starts[(starts > 0) & (starts < len(data))]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a text's last word touches the next text's first
        opens[cuts] = closes[cuts] = True
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.powers[: len(data)], dtype=np.uint64)])
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        return mixed((sums[last] - sums[first]) * self.inverses[first]), np.searchsorted(first, starts)


def runs(words: np.ndarray, starts: np.ndarray, length: int, places: np.ndarray) -> np.ndarray:
    """Hash of the ``length`` words from each of ``starts``."""
    total = np.full(len(starts), length, np.uint64)
    for place in range(length):
        total += words[starts + place] * places[place]
    return mixed(total)


def whole_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Where ``length`` words begin that lie within one text; text ``i`` has the words from ``bounds[i]`` on."""
    inside = np.zeros(int(bounds[-1]) + 1, np.int32)
    long = np.flatnonzero(np.diff(bounds) >= length)
    np.add.at(inside, bounds[long], 1)
    np.add.at(inside, bounds[long + 1] - length + 1, -1)
    return np.flatnonzero(np.cumsum(inside))


def fingerprints(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest hash of six words in each window."""
    if not len(starts):
        return np.empty(0, np.uint64)
    grams = runs(words, np.arange(len(words) - GRAM + 1), GRAM, PLACES[0])
    least = grams[starts]
    for place in range(1, WINDOW - GRAM + 1):
        np.minimum(least, grams[starts + place], out=least)
    return least


def pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into stretches of whole texts: the first row, the bytes and where each text begins and the last ends."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        after = max(row + 1, int(np.searchsorted(ends, ends[row] + PIECE, "right")) - 1)
        yield row, data[ends[row] : ends[after]], ends[row : after + 1] - ends[row]
        row = after


SPANS = pa.struct(
    [("fingerprint", pa.int64()), ("window", pa.int64()), ("length", pa.int32()), ("starts", pa.list_(pa.int32()))]
)
SPANS_SQL = "array<struct<fingerprint: long, window: long, length: int, starts: array<int>>>"


def find_windows(texts: DataFrame, lengths: list[int], known: np.ndarray | None) -> DataFrame:
    """Replace ``text`` by ``n_words`` and ``spans``, its distinct windows with the words they start at.

    With ``known``, a bit for each value that a fingerprint's lowest bits can
    take, spans have each of ``lengths`` and only those with a known fingerprint
    are returned.  Without it, spans are those of benchmark items: windows, or
    the whole text if it is shorter.
    """
    ship_package(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(known)
    others = [c for c in texts.columns if c != "text"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = Hasher(), shared.value
        for batch in batches:
            for row, data, starts in pieces(batch.column("text")):
                words, bounds = hasher.words(data, starts)
                found = []
                for length in lengths:
                    if known is None and length < WINDOW:
                        at = bounds[:-1][np.diff(bounds) == length]
                    else:
                        at = whole_starts(bounds, length)
                    prints = fingerprints(words, at) if length == WINDOW else runs(words, at, length, PLACES[0])
                    if known is not None:
                        slot = prints & np.uint64(len(known) * 8 - 1)
                        listed = known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1
                        at, prints = at[listed], prints[listed]
                    found.append((prints, runs(words, at, length, PLACES[1]), np.full(len(at), length), at))
                prints, windows, sizes, at = (np.concatenate(part) for part in zip(*found))
                text = np.searchsorted(bounds, at, "right") - 1
                order = np.lexsort((at, windows, prints, text))
                prints, windows, sizes, at, text = (part[order] for part in (prints, windows, sizes, at, text))
                new = np.ones(len(at), bool)
                new[1:] = (np.diff(text) != 0) | (prints[1:] != prints[:-1]) | (windows[1:] != windows[:-1])
                first = np.flatnonzero(new)
                places = pa.ListArray.from_arrays(
                    pa.array([*first, len(at)], pa.int32()), pa.array(at - bounds[text], pa.int32())
                )
                columns = [prints[first].view(np.int64), windows[first].view(np.int64), sizes[first].astype(np.int32), places]
                spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(SPANS))
                ends = np.searchsorted(text[first], np.arange(len(bounds)))
                rows = batch.slice(row, len(starts) - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(rows.column(c) for c in others),
                        pa.array(np.diff(bounds), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans),
                    ],
                    [*others, "n_words", "spans"],
                )

    schema = "".join(f"{c} {texts.schema[c].dataType.simpleString()}, " for c in others)
    return texts.mapInArrow(find, f"{schema}n_words long, spans {SPANS_SQL}")


def known_fingerprints(windows: DataFrame, bits: int) -> np.ndarray:
    """A bit for each value of the lowest ``bits`` bits that some fingerprint has."""
    slot = F.col("fingerprint").bitwiseAND(F.lit((1 << bits) - 1))
    groups = windows.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(fingerprint & 63))")).alias("bits"))
    found = groups.toArrow()  # at most 2**(bits - 6) rows
    table = np.zeros(1 << (bits - 6), np.int64)
    table[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint8)


def item_groups(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group windows that occur in the same items.

    Returns the group of each window, and the items of each group.  A group is
    named by hashes that don't depend on order, so no list of items is built.
    """
    named = windows.groupBy("fingerprint", "window").agg(
        F.struct(
            F.count("*").alias("items"),
            F.expr("bit_xor(xxhash64(item_id))").alias("first"),
            F.expr("bit_xor(xxhash64(item_id, 7))").alias("second"),
        ).alias("group")
    )
    chosen = named.groupBy("group").agg(F.min(F.struct("fingerprint", "window")).alias("w")).select("group", "w.*")
    return named, chosen.join(windows, ["fingerprint", "window"]).select("group", "item_id")


def contaminated_spans(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = 25
) -> DataFrame:
    """Which words of each document lie in a benchmark item's window, and which items they come from.

    ``items`` has ``item_id`` and ``text``.  Words are runs of ASCII letters and
    digits and of all other characters beyond ASCII; the case of ASCII letters
    doesn't count.  A window is ten consecutive words of an item, or all words
    of a shorter one.  Returns one row per row of ``docs``: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window) and
    ``item_ids`` (sorted as text; items without an id are left out, and rows
    that repeat an id are one item).  Null and empty texts have no words; empty
    tables have no hits.

    Fingerprints are looked up in ``2**filter_bits`` bits before the join.  More
    bits let fewer other windows through when a benchmark has many millions of
    words; results don't depend on them.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "winnowing")
    texts = items.where("item_id is not null").select("item_id", F.col("text").alias("text"))
    spans = find_windows(texts, list(range(1, WINDOW + 1)), None).select("item_id", F.explode("spans").alias("span"))
    spans.select("item_id", "span.fingerprint", "span.window", "span.length").distinct().write.parquet(f"{folder}/items")
    windows = spark.read.parquet(f"{folder}/items")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    scanned = find_windows(rows, lengths or [WINDOW], known_fingerprints(windows, filter_bits))
    scanned.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    scanned = spark.read.parquet(f"{folder}/documents")

    groups, members = item_groups(windows)
    hits = scanned.where("size(spans) > 0").select("row", F.explode("spans").alias("span")).select("row", "span.*")
    # The windows that occur are few, and each has one row: a window that very many documents share splits by document.
    occurring = hits.select("fingerprint", "window").distinct().join(groups, ["fingerprint", "window"])
    covered = F.expr(
        """aggregate(
             array_sort(flatten(collect_list(transform(starts, s -> struct(s as start, s + length as stop))))),
             struct(0L as words, 0 as stop),
             (a, s) -> struct(a.words + greatest(0, s.stop - greatest(s.start, a.stop)) as words, greatest(a.stop, s.stop) as stop),
             a -> a.words)"""
    )
    found = hits.join(occurring, ["fingerprint", "window"]).groupBy("row").agg(
        covered.alias("n_hit"), F.array_sort(F.collect_set("group")).alias("groups")
    )
    found.write.parquet(f"{folder}/hits")
    found = spark.read.parquet(f"{folder}/hits")
    # Documents that hit the same groups share one list of items.
    listed = (
        found.select("groups")
        .distinct()
        .select("groups", F.explode("groups").alias("group"))
        .join(members, "group")
        .groupBy("groups")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    hit = found.join(listed, "groups").select("row", "n_hit", "item_ids")
    return scanned.join(hit, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
