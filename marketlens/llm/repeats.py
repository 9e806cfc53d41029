"""Stretches of text that repeat with a period, found by string synchronising sets.

At each scale (1, 2, 4, ... words) a hash chooses positions by the words around
them alone, so equal surroundings always choose equal positions.  Two
neighbouring choices with equal surroundings propose their distance as a
period, which is then checked word by word.  Inside highly periodic stretches a
scale chooses no positions; their periods are small, and smaller scales have
already found them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import ship_package

#: A run repeats its period at least this often and has at least this many words.
REPEATS, SHORTEST = 4, 6
#: Words that are searched together; a longer text is searched alone.
PIECE = 1 << 17


class Run(NamedTuple):
    """Words ``start`` to ``start + length - 1``, of which those ``period`` apart are equal."""

    start: int
    length: int
    period: int


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each number over all of its 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def synchronising_positions(blocks: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions chosen by the ``2 * scale`` words from there on.

    ``blocks`` has the hash of the ``scale`` words from each position.  A
    position is chosen if its block or the block ``scale`` words on has the
    smallest hash from one to the other.  ``periodic`` blocks are left out.
    """
    hashes = np.where(periodic, np.iinfo(np.uint64).max, mixed(blocks))
    if len(hashes) <= scale:
        return np.empty(0, np.int64)
    least = window_minimum(hashes, scale + 1)
    chosen = ((least == hashes[: len(least)]) | (least == hashes[scale:])) & (least != np.iinfo(np.uint64).max)
    return np.flatnonzero(chosen)


def periodic_blocks(count: int, scale: int, stretches: list[Run]) -> np.ndarray:
    """Which blocks of ``scale`` words lie in a stretch whose period is at most a quarter of that."""
    edges = np.zeros(count + 1, np.int32)
    for start, length, period in stretches:
        if period * REPEATS <= scale <= length:
            edges[start] += 1
            edges[start + length - scale + 1] -= 1
    return np.cumsum(edges[:-1]) > 0


def extend(words: np.ndarray, at: int, period: int, floor: int, ceiling: int) -> Run:
    """The longest stretch around ``at`` in which words ``period`` apart are equal."""
    after, step = at, 64
    while after + period < ceiling:
        last = min(after + step, ceiling - period)
        differ = words[after:last] != words[after + period : last + period]
        if differ.any():
            after += int(differ.argmax())
            break
        after, step = last, step * 2
    before, step = at, 64
    while before > floor:
        first = max(before - step, floor)
        differ = (words[first:before] != words[first + period : before + period])[::-1]
        if differ.any():
            before -= int(differ.argmax())
            break
        before, step = first, step * 2
    return Run(before, after - before + period, period)


def find_runs(words: np.ndarray, longest: int | None = None) -> list[Run]:
    """All runs of a sequence of word numbers, by start and period.

    A run's period is its smallest, and no word next to it continues it.  No
    run is longer than ``longest``, where that is known.
    """
    longest = longest or len(words)
    stretches: dict[tuple[int, int], Run] = {}
    blocks, scale = mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while scale * REPEATS <= longest:
        periodic = periodic_blocks(len(blocks), scale, list(stretches.values()))
        chosen = synchronising_positions(blocks, scale, periodic)
        # From here on blocks are twice as long, as the surroundings that choose a position are.
        blocks = mixed(blocks[:-scale] * np.uint64(0x9E3779B97F4A7C15) + blocks[scale:])
        around = blocks[chosen]
        order = np.argsort(around, kind="stable")
        near, far = chosen[order[:-1]], chosen[order[1:]]
        apart = far - near
        alike = (around[order[:-1]] == around[order[1:]]) & (apart >= scale) & (apart < 2 * scale)
        near, apart = near[alike], apart[alike]
        done: dict[int, int] = {}  # by period: where the last stretch with it ends
        for place in np.lexsort((near, apart)):
            at, period = int(near[place]), int(apart[place])
            if at + period < done.get(period, 0):
                continue
            found = extend(words, at, period, 0, len(words))
            done[period] = found.start + found.length
            if found.length >= REPEATS * period:
                stretches.setdefault(found[:2], found)  # of several periods the smallest comes first
        scale *= 2
    return sorted((r for r in stretches.values() if r.length >= SHORTEST), key=lambda r: (r.start, r.period))


class Numbers(dict):
    """Number words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def runs_of_texts(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text.  Texts are searched in one sequence and share no word numbers, so no run leaves its text."""
    number, numbers, starts = Numbers().__getitem__, [], [0]
    for place, words in enumerate(texts):
        numbers.append(np.fromiter(map(number, words), np.int64, len(words)) + (place << 32))
        starts.append(starts[-1] + len(words))
    found: list[list[Run]] = [[] for _ in texts]
    everything = find_runs(np.concatenate(numbers), max(map(len, texts)))
    owners = np.searchsorted(starts, [r.start for r in everything], "right") - 1
    for run, owner in zip(everything, owners):
        found[owner].append(run._replace(start=run.start - starts[owner]))
    return found


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that repeat an earlier part of a run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)] if runs else words


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of each document, and the text without its repetitions.

    A run is a stretch of consecutive words that repeats its smallest period at
    least four times, has six words or more, and can't be made longer.  Words
    are separated by ASCII white space.  Returns ``doc_id``, ``runs`` (structs of
    ``start``, ``length`` and ``period``, by start and period) and ``collapsed``,
    the text in which each run keeps its first period only, words joined by one
    space.  Null and empty texts have no runs and collapse to an empty text; an
    empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, size = 0, [], 0
            for row, text in enumerate(batch.column(1)):
                held.append((text.as_py() or "").encode().split())
                size += len(held[-1])
                if size < PIECE and row + 1 < len(batch):
                    continue
                runs = runs_of_texts(held)
                texts = [b" ".join(collapse(words, own)).decode() for words, own in zip(held, runs)]
                listed = pa.array([[r._asdict() for r in own] for own in runs], RUNS)
                ids = batch.column(0).slice(first, len(held))
                yield pa.RecordBatch.from_arrays([ids, listed, pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])
                first, held, size = row + 1, [], 0

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        search, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
