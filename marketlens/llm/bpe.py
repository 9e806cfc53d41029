"""BPE encoding and decoding with a word lexicon.

The most frequent words of the corpus are encoded once and compiled into a
transducer that tasks map into memory.  All other words are merged exactly.
Texts are normalised and split into words by the rules of the tokenizer file.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.token_files import WHITE
from marketlens.llm.transducer import Transducer, compile_words
from marketlens.session import scratch_path, ship_package

#: Parts of texts whose ids a task remembers at most, to bound its memory.
REMEMBERED = 400_000


def bytes_to_letters() -> dict[int, int]:
    """The byte-level alphabet: printable Latin-1 bytes stand for themselves, the others for letters from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: b for b in own} | {b: 256 + place for place, b in enumerate(others)}


class WordBpe:
    """Encode the white-space separated parts of texts with a BPE vocabulary that marks word ends."""

    PARTS = re.compile(f"[^{WHITE}]+")
    #: Separators to ``str.split`` that the tokenizer takes for text.
    CONTROLS = re.compile("[\x1c-\x1f]")
    #: A word of plain Latin letters and punctuation after it, which any Unicode version reads alike.
    PLAIN = re.compile(r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]*)([!-/:-@\[-`{-~]*)")
    #: Stands for pairs that don't merge, after all that do.
    NEVER = 1 << 62

    def __init__(self, tokenizer_json: str, lexicon: Transducer | None = None):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        self.suffix = model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.tokens = {i: t for t, i in [*self.vocabulary.items(), *self.special.items()]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        #: The byte alphabet: byte 0 to 255 as one letter each.
        self.letters = bytes_to_letters()
        #: Ids of the letters by code point, inside a word and at its end.
        self.inner, self.final = np.zeros((2, 512), np.int64)
        for letter in self.letters.values():
            self.inner[letter] = self.vocabulary[chr(letter)]
            self.final[letter] = self.vocabulary[chr(letter) + self.suffix]
        merges = {
            self.vocabulary[left] << 32 | self.vocabulary[right]: rank << 32 | self.vocabulary[left + right]
            for rank, (left, right) in enumerate(map(tuple, model["merges"]))
        }
        #: Pairs of ids that merge, ascending, and for each the rank in the upper bits and the joined id in the lower 32.
        self.pairs, self.joined = np.array(sorted(merges.items()), np.int64).reshape(-1, 2).T.copy()
        self.lexicon = lexicon
        #: By part: its ids as 32-bit integers and its decoded text.
        self.known: dict[str, tuple[bytes, str]] = {}

    def words(self, part: str) -> list[str]:
        """Words of a part, in the tokenizer's byte alphabet; special tokens stay as they are."""
        if part.isascii() and part.isalpha() and part not in self.special:
            return [part.lower()]
        if part not in self.special and (plain := self.PLAIN.fullmatch(part)):
            word, marks = plain.groups()
            word = word.lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(self.letters)
            return [found for found in (word, marks) if found]
        normal, split = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        found = []
        for piece in self.at_special.split(part) if self.special else [part]:
            found += [piece] if piece in self.special else [word for word, _ in split(normal(piece))]
        return found

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one row, and each word's number of ids.

        In every word the pair of the lowest rank is joined, leftmost first, until
        none is left.  Each pass joins one pair in every word that still has one.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(lengths)
        ids = self.inner[letters]
        ids[ends - 1] = self.final[letters[ends - 1]]
        result, counts = np.empty(len(ids), np.int32), lengths.copy()
        places = ends - lengths  # where each word's ids go in the result
        ranks = np.append(self.ranks(ids[:-1], ids[1:]), self.NEVER)
        ranks[ends - 1] = self.NEVER  # a word's last id has no pair
        open_words = np.arange(len(words))
        while len(open_words):
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(ranks, starts)
            done = best == self.NEVER
            if done.any():
                settled = np.repeat(done, lengths)
                own, size = open_words[done], lengths[done]
                result[np.repeat(places[own] - np.cumsum(size) + size, size) + np.arange(size.sum())] = ids[settled]
                counts[own] = size
                ids, ranks = ids[~settled], ranks[~settled]
                open_words, lengths, best = open_words[~done], lengths[~done], best[~done]
                if not len(open_words):
                    break
                starts = np.cumsum(lengths) - lengths
            lowest = np.flatnonzero(ranks == np.repeat(best, lengths))
            at = lowest[np.searchsorted(lowest, starts)]
            ids[at] = best & 0xFFFFFFFF
            last = at + 2 == starts + lengths
            inside, after = at[~last], at[at > starts]
            ranks[at[last]] = self.NEVER
            ranks[inside] = self.ranks(ids[inside], ids[inside + 2])
            ranks[after - 1] = self.ranks(ids[after - 1], ids[after])
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, ranks, lengths = ids[keep], ranks[keep], lengths - 1
        kept = np.repeat(places - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return result[kept], counts

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Per pair of ids: its merge's rank in the upper bits and the joined id in the lower 32, or ``NEVER``."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.joined[at], self.NEVER)

    def learn(self, parts: list[str]) -> None:
        """Encode parts not seen before."""
        split = [self.words(part) for part in parts]
        known = self.encode_words({word for found in split for word in found})
        for part, found in zip(parts, split):
            if len(found) == 1:
                self.known[part] = known[found[0]]
            else:
                ids, decoded = zip(*[known[word] for word in found]) if found else ((), ())
                self.known[part] = (b"".join(ids), " ".join(decoded))

    def encode_words(self, words: set[str]) -> dict[str, tuple[bytes, str]]:
        """By word: its ids as 32-bit integers and its tokens; known words by the lexicon, others by merging."""
        found = {word: (array("i", [self.special[word]]).tobytes(), word) for word in words & self.special.keys()}
        others = list(words - self.special.keys())
        if self.lexicon and others:
            numbers = self.lexicon.numbers([w.encode() for w in others])
            listed = numbers >= 0
            found |= self.pieces([w for w, known in zip(others, listed.tolist()) if known], *self.lexicon.outputs(numbers[listed]))
            others = [w for w, known in zip(others, listed.tolist()) if not known]
        return found | self.pieces(others, *self.merge(others)) if others else found

    def pieces(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> dict[str, tuple[bytes, str]]:
        """By word: its ids as 32-bit integers and its tokens joined by single spaces."""
        raw, tokens = ids.tobytes(), [self.tokens[i] for i in ids.tolist()]
        ends = np.cumsum(counts)
        return {
            word: (raw[4 * start : 4 * end], " ".join(tokens[start:end]))
            for word, start, end in zip(words, (ends - counts).tolist(), ends.tolist())
        }

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Per text: the ids as 32-bit integers and the decoded text, its tokens joined by single spaces."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.PARTS.findall(t) if self.CONTROLS.search(t) else t.split() for t in texts]
        unknown = set().union(*split).difference(self.known)
        if unknown:
            self.learn(list(unknown))
        for parts in split:
            found = [self.known[p] for p in parts]
            yield b"".join([i for i, _ in found]), " ".join([t for _, t in found])


def frequent_words(docs: DataFrame, text_col: str, limit: int) -> DataFrame:
    """The most frequent parts between white space, counted over all texts.

    All parts above a certain count, which is chosen so that there are at most
    ``limit``.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "word-counts")
    parts = docs.select(F.explode(F.split(F.col(text_col), r"\s+")).alias("part")).where("part != ''")
    parts.groupBy("part").count().where("count > 1").write.parquet(folder)
    counted = spark.read.parquet(folder)
    # One row per count, so one task can add them up.
    above = Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, 0)
    sizes = counted.groupBy("count").agg(F.count("*").alias("parts")).withColumn("together", F.sum("parts").over(above))
    least = sizes.where(F.col("together") <= limit).agg(F.min("count")).first()[0]
    return counted.where(F.col("count") >= least if least else F.lit(False)).select("part")


def compile_lexicon(parts: DataFrame, tokenizer: Broadcast[str]) -> bytes:
    """The transducer of a bounded number of parts, compiled in one task to keep the driver small."""

    def compiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiler = WordBpe(tokenizer.value)
        words = {w for batch in batches for part in batch.column(0).to_pylist() for w in compiler.words(part)}
        if words:
            encoded = compiler.encode_words(words)
            table = compile_words({w.encode(): np.frombuffer(ids, np.int32).tolist() for w, (ids, _) in encoded.items()})
            yield pa.RecordBatch.from_pydict({"lexicon": [table.tobytes()]})

    found = parts.repartition(1).mapInArrow(compiled, "lexicon binary").collect()
    return bytes(found[0].lexicon) if found else compile_words({}).tobytes()


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, lexicon: str) -> WordBpe:
    return WordBpe(tokenizer_json, Transducer.open(SparkFiles.get(lexicon)))


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, lexicon_words: int = 200_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text and decode it again.

    Per row: ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded``, the text
    that the ids stand for.  The lexicon is compiled from the
    ``lexicon_words`` most frequent words of all texts; its size affects speed
    only.  Null and empty texts have no tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    name = f"lexicon-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    with open(path, "wb") as file:
        file.write(compile_lexicon(frequent_words(docs, text_col, lexicon_words), shared))
    spark.sparkContext.addFile(path)  # Spark copies it to every executor

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, name)
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                ids, decoded = zip(*encoder.encode([t or "" for t in rows.column(1).to_pylist()]))
                ends = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array(np.diff(ends), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
                        pa.array(decoded, pa.string()),
                    ],
                    ["doc_id", "n_tokens", "token_ids", "decoded"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"doc_id {id_type}, n_tokens long, token_ids array<int>, decoded string"
    )
