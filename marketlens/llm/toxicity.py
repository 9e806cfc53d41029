"""Toxicity scores from a small convolutional text classifier.

Words are embedded by hashing.  Filters one, two and three words wide slide
over the whole text, the strongest response of each filter is kept, and a
logistic layer turns these into a score.  The network is trained in numpy on a
bounded sample of labelled rows; part of the sample calibrates one threshold
for each language, which is told from the function words of the text itself.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.files import create, open_file
from marketlens.session import scratch_path, ship_package

#: Frequent function words by language.
FUNCTION_WORDS = {
    "en": "the and of to in is that for it with as on are this by was",
    "de": "der die das und ist nicht mit von ein eine zu den auf für sich im",
    "fr": "le la les des et est une du dans pour que qui sur pas au avec",
    "es": "el los las del y es una por con para no su al como más en",
}
LANGUAGES = [*FUNCTION_WORDS, "other"]
WORD = re.compile(r"\w+")

BUCKETS = 1 << 19
DIMENSIONS = 8
#: Filters of each width.
FILTERS = 4
WIDTHS = (1, 2, 3)
#: Words a task remembers at most, to bound its memory.
REMEMBERED = 400_000


def buckets(word: str) -> tuple[int, int]:
    """A word's two buckets; two words rarely share both."""
    data = word.encode()
    return zlib.crc32(data) % BUCKETS, zlib.crc32(data, 0x5BD1E995) * 31 % BUCKETS


def language_codes(words: list[str]) -> np.ndarray:
    """For each word, a bit for every language it is a function word of."""
    table: dict[str, int] = {}
    for code, listed in enumerate(FUNCTION_WORDS.values()):
        for word in listed.split():
            table[word] = table.get(word, 0) | 1 << code
    return np.array([table.get(w, 0) for w in words], np.uint8)


class Network:
    """The classifier's parameters and its word table."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.02, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.output = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
        self.bias = np.float32(-1)
        self.thresholds = np.zeros(len(LANGUAGES), np.float32)
        self.forget()

    def forget(self) -> None:
        """Empty the word table.  Row 0 is the padding after a text."""
        self.rows: dict[str, int] = {}
        self.responses = np.zeros((1, sum(WIDTHS) * FILTERS), np.float32)
        self.codes = np.zeros(1, np.uint8)

    def learn_words(self, words: list[str]) -> None:
        """Add what each place of each filter makes of new words."""
        first, second = np.array([buckets(w) for w in words]).T
        vectors = self.embedding[first] + self.embedding[second]
        places = np.concatenate([place for f in self.filters for place in f], axis=1)
        self.rows.update(zip(words, range(len(self.codes), len(self.codes) + len(words))))
        self.responses = np.concatenate([self.responses, vectors @ places])
        self.codes = np.concatenate([self.codes, language_codes(words)])

    def evaluate(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Logit and language (position in LANGUAGES) of each text."""
        split = [WORD.findall(t.lower()) for t in texts]
        if len(self.rows) > REMEMBERED:
            self.forget()
        if new := set().union(*split).difference(self.rows):
            self.learn_words(sorted(new))
        rows, at = self.rows, []
        for words in split:
            at += [rows[w] for w in words]
            at += [0] * max(WIDTHS)
        at = np.array(at, np.int64)
        lengths = np.array([len(w) for w in split])
        starts = np.cumsum(lengths + max(WIDTHS)) - lengths - max(WIDTHS)
        # The response counts at every word, or at the padding of a text without words.
        spans = np.stack([starts, starts + np.maximum(lengths, 1)], axis=1).ravel()
        pooled, column = [], 0
        for width in WIDTHS:
            total = np.zeros((len(at), FILTERS), np.float32)
            for place in range(width):
                total[: len(at) - place] += self.responses[at[place:], column : column + FILTERS]
                column += FILTERS
            pooled.append(np.maximum.reduceat(total, spans)[::2])
        codes = self.codes[at]
        votes = np.stack([np.add.reduceat((codes >> k) & 1, spans, dtype=np.int64)[::2] for k in range(len(FUNCTION_WORDS))], axis=1)
        language = np.where(votes.any(axis=1), votes.argmax(axis=1), len(FUNCTION_WORDS))
        return np.concatenate(pooled, axis=1) @ self.output + self.bias, language

    def scores(self, texts: list[str]) -> np.ndarray:
        """0 to 1; 0.5 is the threshold of the text's language."""
        logits, language = self.evaluate(texts)
        return 1 / (1 + np.exp(-np.clip(logits.astype(float) - self.thresholds[language], -30, 30)))


def start_from_counts(network: Network, ids: list[np.ndarray], labels: np.ndarray) -> None:
    """Set the first embedding dimension to how much more often toxic texts hold a word."""
    counts = np.zeros((2, BUCKETS), np.float32)
    for own, label in zip(ids, labels):
        counts[int(label), np.unique(own)] += 1
    share = labels.mean()
    odds = np.log((counts[1] + 6 * share) / (counts[0] + 6 * (1 - share))) - np.log(share / (1 - share))
    network.embedding[:, 0] = np.clip(odds, -2, 6) / 4
    for f in network.filters:
        f[:, 0, :] += 1 / len(f)
    network.output[:] = 0.5


def train(
    texts: list[str], labels: np.ndarray, weights: np.ndarray, epochs: int = 4, rate: float = 0.02, seed: int = 5
) -> Network:
    """Fit a network by stochastic gradient descent (Adagrad) on whole texts.

    Every fifth text of each class is set aside to calibrate the thresholds.
    There, each text counts with its weight: how many labelled texts it stands for.
    """
    network, rng = Network(seed), np.random.default_rng(seed)
    known: dict[str, tuple[int, int]] = {}
    ids = []
    for text in texts:
        words = WORD.findall(text.lower())
        ids.append(np.array([known.get(w) or known.setdefault(w, buckets(w)) for w in words], np.int64).reshape(-1, 2))
    place = np.where(labels == 1, np.cumsum(labels == 1), np.cumsum(labels != 1))  # from 1 on within the class
    fit, aside = np.flatnonzero(place % 5 != 0), np.flatnonzero(place % 5 == 0)
    start_from_counts(network, [ids[i] for i in fit], labels[fit])
    params = [network.embedding, *network.filters, network.output]
    squares = [np.full_like(p, 0.1) for p in params]

    def step(which: int, at, gradient) -> None:
        squares[which][at] += gradient**2
        params[which][at] -= rate * gradient / np.sqrt(squares[which][at])

    for _ in range(epochs):
        for i in rng.permutation(fit):
            pairs = np.concatenate([ids[i], np.zeros((0, 2), np.int64)])
            if not len(pairs):
                continue
            vectors = network.embedding[pairs].sum(axis=1)
            padded = np.concatenate([vectors, np.zeros((max(WIDTHS), DIMENSIONS), np.float32)])
            best, peaks = [], []
            for f in network.filters:
                response = sum(padded[place : place + len(pairs)] @ f[place] for place in range(len(f)))
                peaks.append(response.argmax(axis=0))
                best.append(response.max(axis=0))
            pooled = np.concatenate(best)
            error = 1 / (1 + np.exp(-np.clip(pooled @ network.output + network.bias, -30, 30))) - labels[i]
            back = (error * network.output).reshape(len(WIDTHS), FILTERS)
            step(len(params) - 1, slice(None), error * pooled)
            network.bias -= np.float32(rate * error)
            for which, (f, peak) in enumerate(zip(network.filters, peaks)):
                before = f.copy()
                for place in range(len(f)):
                    step(1 + which, place, padded[peak + place].T * back[which])
                    inside = peak + place < len(pairs)
                    for word, gradient in zip(pairs[(peak + place)[inside]], (before[place] * back[which]).T[inside]):
                        step(0, word, gradient)
    network.thresholds = calibrate(network, [texts[i] for i in aside], labels[aside], weights[aside])
    network.forget()
    return network


def calibrate(network: Network, texts: list[str], labels: np.ndarray, weights: np.ndarray, least: int = 10) -> np.ndarray:
    """The logit for each language that splits the classes with the fewest errors by weight.

    Languages with fewer than ``least`` texts of either class take the
    threshold of all texts, which is 0 if one class has no text here.
    """
    if not 0 < labels.sum() < len(labels):
        return np.zeros(len(LANGUAGES), np.float32)
    logits, language = network.evaluate(texts)

    def best(chosen: np.ndarray) -> float:
        order = np.argsort(logits[chosen])
        values, toxic, weight = logits[chosen][order], labels[chosen][order], weights[chosen][order]
        missed = np.concatenate([[0], np.cumsum(toxic * weight)])  # toxic texts below each cut
        errors = np.round(missed + np.append(np.cumsum(((1 - toxic) * weight)[::-1])[::-1], 0), 6)
        cuts = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
        fewest = np.flatnonzero(errors == errors.min())
        return float((cuts[fewest[0]] + cuts[fewest[-1]]) / 2)

    common = best(np.ones(len(texts), bool))
    found = []
    for code in range(len(LANGUAGES)):
        own = language == code
        enough = min(labels[own].sum(), (1 - labels[own]).sum()) >= least
        found.append(best(own) if enough else common)
    return np.array(found, np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, id_col: str, text_col: str) -> DataFrame:
    """Texts and labels of up to ``per_class`` rows of each class, chosen by a hash of the id.

    ``weight`` tells how many labelled rows of the class each one stands for.
    Rows whose id has a CRC-32 divisible by 5 are held out and never taken.
    """
    usable = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sizes = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}

    def taken(toxic: int) -> DataFrame:
        weight = max(1.0, sizes.get(toxic, 0) / per_class)
        own = usable.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        return own.select(F.col("doc_id").alias("labelled_id"), "toxic", F.lit(weight).alias("weight"))

    chosen = taken(0).union(taken(1))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # At most 2 * per_class rows, so they can be broadcast.
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "toxic", "weight")


def train_on(sample: DataFrame, folder: str) -> str | None:
    """Train on a bounded sample in one task; the name of the network's file in ``folder``, or None without both classes.

    Neither texts nor the network pass through the driver.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
        rows.sort(key=lambda r: (zlib.crc32(str(r[0]).encode()), r[0], r[1]))
        toxic, weights = np.array([r[2] for r in rows], np.float32), np.array([r[3] for r in rows])
        if 0 < toxic.sum() < len(toxic):
            name, file = create(folder, ".network")
            with file:
                file.write(pickle.dumps(train([r[1] for r in rows], toxic, weights)))
            yield pa.RecordBatch.from_pydict({"name": [name]})

    trained = sample.repartition(1).mapInArrow(fit, "name string").collect()
    return trained[0].name if trained else None


@lru_cache(maxsize=1)
def _network(folder: str, name: str) -> Network:
    with open_file(folder, name) as file:
        return pickle.loads(file.read())


def score_documents(
    docs: DataFrame, labels: DataFrame, per_class: int = 4000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every whole text of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Returns each row as
    struct ``row`` with ``held_out``, ``score`` and ``predicted``.  The score
    depends on the text alone; null counts as empty.  Without labels of both
    classes nothing can be learned and every score is 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "toxicity")
    name = train_on(labelled_sample(docs, labels, per_class, id_col, text_col), folder)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = _network(folder, name) if name else None
        for texts in columns:
            scores = np.zeros(len(texts))
            for start in range(0, len(texts) if network else 0, 500):
                scores[start : start + 500] = network.scores([t or "" for t in texts.slice(start, 500).to_pylist()])
            yield pa.array(scores)

    scored = F.arrow_udf(score, "double", F.ArrowUDFType.SCALAR_ITER)(F.col(text_col))
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))
    rows = docs.select(F.struct("*").alias("row"), held_out.alias("held_out"), scored.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
