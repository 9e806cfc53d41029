"""Token ids of documents in bit-packed files.

Ids are stored in the fewest bits that hold the vocabulary, in blocks that
start at recorded offsets.  Eight ids always fill a whole number of bytes, so
numpy unpacks any range of ids without touching the rest of the file.

Layout of a file: the packed blocks; the block offsets; per document its id,
whether it has one, and the end of its ids; then a JSON footer and the
footer's length in eight bytes.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.files import create, open_file
from marketlens.session import ship_package

#: White space as the tokenizers library sees it, for a character class.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Ids in a block; a multiple of eight.
BLOCK = 1 << 16
#: Units whose ids an encoder remembers at most, to bound its memory.
REMEMBERED = 1_000_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits; the last group of eight is padded with zeros."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), bits + 8), np.uint8)
    for place in range(8):
        first, shift = divmod(place * bits, 8)
        value = groups[:, place] << np.uint64(shift)
        for byte in range((shift + bits + 7) // 8):
            out[:, first + byte] |= (value >> np.uint64(8 * byte)).astype(np.uint8)
    return out[:, :bits].tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """The ids of whole groups of eight, as ``uint32``."""
    rows = np.frombuffer(packed, np.uint8).reshape(-1, bits)
    out = np.empty((len(rows), 8), np.uint32)
    for place in range(8):
        first, shift = divmod(place * bits, 8)
        value = np.zeros(len(rows), np.uint64)
        for byte in range((shift + bits + 7) // 8):
            value |= rows[:, first + byte].astype(np.uint64) << np.uint64(8 * byte)
        out[:, place] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)


class TokenFileWriter:
    """Write documents one after another; memory holds one block and 17 bytes a document."""

    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.offsets, self.waiting, self.held, self.n_ids = [0], [], 0, 0
        self.docs: list[int | None] = []
        self.ends: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.n_ids += len(ids)
        self.ends.append(self.n_ids)
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK * BLOCK
            for start in range(0, whole, BLOCK):
                self._block(ids[start : start + BLOCK])
            self.waiting, self.held = [ids[whole:]], len(ids) - whole

    def _block(self, ids: np.ndarray) -> None:
        packed = pack(ids, self.bits)
        self.stream.write(packed)
        self.offsets.append(self.offsets[-1] + len(packed))

    def close(self) -> None:
        if self.held:
            self._block(np.concatenate(self.waiting))
        has_id = np.array([d is not None for d in self.docs], np.uint8)
        for table in (
            np.array(self.offsets, "<i8"),
            np.array([d or 0 for d in self.docs], "<i8"),
            np.array(self.ends, "<i8"),
            has_id,
        ):
            self.stream.write(table.tobytes())
        footer = json.dumps({"bits": self.bits, "blocks": len(self.offsets), "docs": len(self.docs), "ids": self.n_ids}).encode()
        self.stream.write(footer + len(footer).to_bytes(8, "little"))
        self.stream.close()


class TokenFile:
    """Random access to the ids of a file."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        file.seek(size - 8)
        length = int.from_bytes(file.read(8), "little")
        file.seek(size - 8 - length)
        about = json.loads(file.read(length))
        self.bits, self.n_ids, docs = about["bits"], about["ids"], about["docs"]
        tables = 8 * about["blocks"] + 17 * docs
        file.seek(size - 8 - length - tables)
        raw = file.read(tables)
        numbers = np.frombuffer(raw[: -docs or None], "<i8")
        self.offsets, ids, self.ends = np.split(numbers, [about["blocks"], about["blocks"] + docs])
        self.doc_ids = [int(d) if has else None for d, has in zip(ids, raw[len(raw) - docs :])]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, read and unpacked without the rest."""
        if start >= stop:
            return np.empty(0, np.uint32)
        group, skip = divmod(start % BLOCK, 8)
        last, rest = divmod(stop - 1, BLOCK)
        begin = int(self.offsets[start // BLOCK]) + group * self.bits
        end = int(self.offsets[last]) + (rest // 8 + 1) * self.bits
        self.file.seek(begin)
        return unpack(self.file.read(end - begin), self.bits)[skip : skip + stop - start]

    def documents(self, at_once: int = 16 * BLOCK) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Every document's id, first position and ids, reading about ``at_once`` ids at a time."""
        first = 0
        while first < len(self.ends):
            start = int(self.ends[first - 1]) if first else 0
            until = max(first + 1, int(np.searchsorted(self.ends, start + at_once, "right")))
            ids = self.ids(start, int(self.ends[until - 1]))
            at = start
            for doc in range(first, until):
                end = int(self.ends[doc])
                yield self.doc_ids[doc], at, ids[at - start : end - start]
                at = end
            first = until


class TextEncoder:
    """Encode whole texts with a byte-level vocabulary of the tokenizers library.

    The library's own splitter never joins a word to the white space after
    it, so a text can be cut before a single space and its parts encoded
    alone.  Ids of parts seen before are remembered.
    """

    #: A space inside a longer run of white space, where a text must not be cut.
    INNER_SPACE = re.compile(f"[{WHITE}] [{WHITE}]")

    #: A space, a word of ASCII letters and punctuation after it.
    PLAIN = re.compile(r" ([A-Za-z]+)([!-/:-@\[-`{-~]*)")

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Ids of parts that follow a space.
        self.known: dict[str, bytes] = {}
        self.split, self.merge = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model.tokenize

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _alone(self, part: str) -> bytes:
        if plain := self.PLAIN.fullmatch(part):  # the splitter would find just these
            words = [f"\u0120{plain[1]}", plain[2]] if plain[2] else [f"\u0120{plain[1]}"]
        else:
            words = [word for word, _ in self.split(part)]
        return np.array([token.id for word in words for token in self.merge(word)], "<u4").tobytes()

    def _learn(self, word: str) -> bytes:
        found = self.known[word] = self._alone(f" {word}")
        return found

    def encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special) or self.INNER_SPACE.search(text):
            return np.frombuffer(self._whole(text), "<u4")
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, learn = self.known.get, self._learn
        first, *others = text.split(" ")
        return np.frombuffer(b"".join([self._alone(first), *[known(w) or learn(w) for w in others]]), "<u4")


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending id order.

    Each task writes one file for a range of ids.  Returns the list of files:
    ``position`` in the order of ids, ``file``, ``docs``, ``ids`` and
    ``start``, the ids in all files before it; it is also stored in
    ``folder``/files.  Null texts count as empty, rows without an id come
    first, and an empty table gives an empty list.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    bits = max(1, (_encoder(tokenizer).tokenizer.get_vocab_size() - 1).bit_length(), int(end_id).bit_length())
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, writer, name = _encoder(shared.value), None, ""
        end = np.array([end_id], "<u4")
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    name, stream = create(folder, ".tokens")
                    writer = TokenFileWriter(stream, bits)
                writer.add(doc_id, np.concatenate([encoder.encode(text.as_py() or ""), end]))
        if writer:
            writer.close()
            row = {"position": TaskContext.get().partitionId(), "file": name, "docs": len(writer.docs), "ids": writer.n_ids}
            yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(write, "position long, file string, docs long, ids long").write.parquet(f"{folder}/files")
    # One row per file, so one task can sum them up.
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files")
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it in all files;
    the checksum is over its ids as little-endian 32-bit integers.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        types = [pa.int64()] * 4
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(folder, row["file"]) as file:
                    rows = [
                        (doc_id, row["start"] + at, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for doc_id, at, ids in TokenFile(file).documents()
                    ]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names)

    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
