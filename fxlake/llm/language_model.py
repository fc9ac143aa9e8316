"""Log-bilinear language model over words, and the unigram model it is compared with.

The model predicts a class from the vectors of the two classes before it. The
most frequent words are classes of their own; all other words share classes by
their last three characters, and within a class a word counts by its frequency
in the corpus. Training uses noise-contrastive estimation, so no step sums
over all classes; scores are normalised exactly.

Every training text is counted. The counts of class triples are stored as a
table that grows with the corpus, each of its partitions improves the current
parameters a few million triples at a time, and only averaged parameters, of a fixed size, reach the driver.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.texts import id_type, small_batches, stored, without_collector
from fxlake.llm.word_counts import FLUSH, most_frequent
from fxlake.session import ship_package

END = "\n"  # closes every text; no word contains white space
TAIL_CLASSES = 128
SIZE = 24
NOISE = 64
BATCH = 4096
HELD = 4_000_000  # tokens or triples that a task holds at once
LEAST_BATCHES = 400  # few triples are gone through again until there were as many batches


def words(text: str | None) -> list[bytes]:
    """The tokens of a text: its words with A-Z in lower case, then the end mark."""
    return [*(text or "").encode().lower().split(), END.encode()]


def tail_class(word: Column) -> Column:
    return F.crc32(F.right(word, F.lit(3))) % TAIL_CLASSES


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flushed() -> pa.RecordBatch:
        columns = [pa.array([w.decode() for w in counts], pa.string()), pa.array(list(counts.values()), pa.int64())]
        counts.clear()
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    for rows in small_batches(batches):
        for text in rows["text"]:
            counts.update(words(text))
        if len(counts) > FLUSH:
            yield flushed()
    yield flushed()


class Vocabulary:
    """Class and count of every word.

    ``own`` lists the words with a class of their own, all of them in
    ``frequent``, which counts the words looked up in a table. The class of any
    other word is worked out each time it occurs.
    """

    def __init__(self, own: list[str], frequent: dict[bytes, int]):
        self.own = len(own)
        self.entries = {word: i for i, word in enumerate(frequent)}
        self.counts = np.array([*frequent.values(), 0], np.int64)
        numbers = {word.encode(): i for i, word in enumerate(own)}
        self.classes = np.array([numbers[word] if word in numbers else self._tail(word) for word in frequent], np.int64)

    def _tail(self, word: bytes) -> int:
        return self.own + zlib.crc32(word.decode()[-3:].encode()) % TAIL_CLASSES

    def look_up(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Place in ``counts`` and class of each token; words without a count of their own share place -1."""
        places = np.fromiter(map(self.entries.get, tokens, repeat(-1)), np.int64, len(tokens))
        classes = self.classes[places]
        rare = np.flatnonzero(places < 0)
        classes[rare] = [self._tail(tokens[i]) for i in rare.tolist()]
        return places, classes


def _contexts(lists: list[list[bytes]], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every token of several texts: the class two before, the one before, its own, and its place in the counts.

    Before a text there are end marks.
    """
    before = [END.encode()] * 2
    places, ids = vocabulary.look_up([t for tokens in lists for t in chain(before, tokens)])
    lengths = np.array([len(tokens) for tokens in lists])
    first = np.cumsum(lengths + 2) - lengths
    at = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
    return ids[at - 2], ids[at - 1], ids[at], places[at]


@dataclass
class LogBilinear:
    """Class vectors, a weight per dimension for each of two context places, target vectors and biases."""

    vectors: np.ndarray
    places: np.ndarray
    targets: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, share: np.ndarray) -> "LogBilinear":
        """Begin as the unigram model of the classes, with small vectors that break the symmetry."""
        random = np.random.default_rng(0)
        small = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        return cls(small(len(share), SIZE), np.ones((2, SIZE), np.float32), small(len(share), SIZE), np.log(share).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.vectors, self.places, self.targets, self.bias)])

    def filled(self, flat: np.ndarray) -> "LogBilinear":
        parts, at = [], 0
        for x in (self.vectors, self.places, self.targets, self.bias):
            parts.append(flat[at : at + x.size].reshape(x.shape).astype(np.float32))
            at += x.size
        return LogBilinear(*parts)

    def context(self, two: np.ndarray, one: np.ndarray) -> np.ndarray:
        return self.vectors[two] * self.places[0] + self.vectors[one] * self.places[1]

    def improve(self, triples: np.ndarray, counts: np.ndarray, share: np.ndarray, rate: float, seed: int, least_batches: int = LEAST_BATCHES) -> None:
        """Noise-contrastive estimation over all class triples, in mixed batches, each weighted by how often it occurs.

        A triple that occurs more often than the average is dealt to several
        places with equal parts of its weight, so that it rules no batch.
        That at most doubles the number of examples. Examples are gone through
        again until there were ``least_batches``.
        """
        random = np.random.default_rng(seed)
        shares = np.ceil(counts / counts.mean()).astype(np.int64)
        weights = (counts / counts.mean() / shares).astype(np.float32)
        examples = np.repeat(np.arange(len(triples)), shares)
        noise_chance = np.cumsum(share)
        log_noise = np.log(NOISE * share).astype(np.float32)
        squares = [np.full(x.shape, 1e-3, np.float32) for x in (self.vectors, self.places, self.targets, self.bias)]
        n = len(self.bias)

        columns = np.arange(SIZE)

        def rows(at: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount((at[:, None] * SIZE + columns).ravel(), values.ravel(), n * SIZE).reshape(n, SIZE).astype(np.float32)

        parts = -(-len(examples) // BATCH)
        for batch in (batch for _ in range(-(-least_batches // parts)) for batch in np.array_split(random.permutation(examples), parts)):
            two, one, word = np.ascontiguousarray(triples[batch].T)
            weight = weights[batch]
            noise = np.searchsorted(noise_chance, random.random(NOISE)).clip(max=n - 1)
            q = self.context(two, one)
            real = (q * self.targets[word]).sum(1) + self.bias[word] - log_noise[word]
            up = weight / (1 + np.exp(np.clip(real, -30, 30)))
            down = q @ -self.targets[noise].T
            down -= self.bias[noise] - log_noise[noise]
            np.exp(np.clip(down, -30, 30, out=down), out=down)
            down += 1
            np.divide(-weight[:, None], down, out=down)
            to_q = up[:, None] * self.targets[word] + down @ self.targets[noise]
            steps = [
                rows(two, to_q * self.places[0]) + rows(one, to_q * self.places[1]),
                np.stack([(to_q * self.vectors[two]).sum(0), (to_q * self.vectors[one]).sum(0)]),
                rows(word, up[:, None] * q) + rows(noise, down.T @ q),
                np.bincount(word, up, n) + np.bincount(noise, down.sum(0), n),
            ]
            for x, square, step in zip((self.vectors, self.places, self.targets, self.bias), squares, steps):
                step = step / len(batch)
                square += step * step
                x += rate * step / np.sqrt(square)

    def log_norms(self, two: np.ndarray, one: np.ndarray) -> np.ndarray:
        """Log of the sum over all classes for each context."""
        out = np.empty(len(two), np.float32)
        for at in range(0, len(two), 1024):
            s = self.context(two[at : at + 1024], one[at : at + 1024]) @ self.targets.T + self.bias
            top = s.max(1)
            out[at : at + 1024] = np.log(np.exp(s - top[:, None]).sum(1)) + top
        return out


@dataclass
class CorpusModel:
    """What scoring needs: the stored word counts, and bounded tables taken from them."""

    counts: DataFrame
    total: int
    distinct: int
    own: list[str]
    frequent: dict[bytes, int]
    tail_size: np.ndarray
    network: LogBilinear


def _triples(docs: DataFrame, own: list[str], frequent: dict[bytes, int]) -> DataFrame:
    """How often each class follows each two classes, over all texts of ``docs``.

    Triples are counted within each task, a few million tokens at a time.
    Training weighs each row by its count, so the rows of one triple need not
    meet, and nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, held = Vocabulary(own, shared.value), []
        n = len(own) + TAIL_CLASSES

        def summed() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True) if held else (np.empty(0, np.int64),) * 2
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))], ["triple", "n"])

        for rows in small_batches(batches):
            two, one, word, _ = _contexts([words(t) for t in rows["text"]], vocabulary)
            held.append((two * n + one) * n + word)
            if sum(map(len, held)) > HELD:
                yield summed()
        yield summed()

    return docs.select("text").mapInArrow(without_collector(run), "triple long, n long")


def train(docs: DataFrame, own_words: int = 500, frequent_words: int = 200_000, passes: int = 2, rate: float = 0.1) -> CorpusModel:
    """Count all words of ``docs`` and fit the model to all their class triples.

    Null and empty texts are a single end mark. Without any rows every text
    scores as if it were all unseen words.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    counts = stored(docs.select("text").mapInArrow(without_collector(_count), "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = {row["word"]: row["n"] for row in most_frequent(counts, frequent_words).collect()}
    frequent[END] = counts.filter(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    own = sorted(frequent, key=lambda w: (w != END, -frequent[w], w))[: own_words + 1]
    tail = counts.join(F.broadcast(spark.createDataFrame([(w,) for w in own], "word string")), "word", "left_anti")
    sizes = np.ones(TAIL_CLASSES)
    for row in tail.groupBy(tail_class(F.col("word")).alias("c")).agg((F.sum("n") + F.count("*")).alias("size")).collect():
        sizes[row["c"]] += row["size"]
    mass = np.concatenate([[frequent[w] + 1 for w in own], sizes])
    share = mass / mass.sum()

    network = LogBilinear.start(share)
    known = {w.encode(): c for w, c in frequent.items()}
    triples = stored(_triples(docs, own, known))
    n = len(share)
    for turn in range(passes):
        current = spark.sparkContext.broadcast(network)

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own_network, weight, held = current.value.filled(current.value.flat()), 0.0, []

            def learn() -> float:
                keys, seen = (np.concatenate(c) for c in zip(*held))
                held.clear()
                triples = np.stack([keys // n // n, keys // n % n, keys % n], 1)
                own_network.improve(triples, seen, share, rate / (turn + 1), turn, 1 if weight else LEAST_BATCHES)
                return float(seen.sum())

            for batch in batches:
                if batch.num_rows:
                    held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
                if sum(len(keys) for keys, _ in held) > HELD:
                    weight += learn()
            if held:
                weight += learn()
            if not weight:
                return
            flat = own_network.flat()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * weight, pa.float64()), pa.array(np.full(len(flat), weight))], ["at", "value", "weight"])

        averaged = (
            triples.mapInArrow(fit, "at int, value double, weight double").groupBy("at")
            .agg((F.sum("value") / F.sum("weight")).alias("value")).orderBy("at").toPandas()
        )
        if len(averaged):
            network = network.filled(averaged["value"].to_numpy())
    return CorpusModel(counts, int(total), int(distinct), own, known, sizes, network)


def score(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Score every whole text of ``docs``, one row each.

    ``n_tokens`` counts words and the end mark, ``n_known`` those seen in
    training. ``base_score`` is the add-one unigram model and ``score`` the
    log-bilinear one, both as log10 of the text's probability. Rows that
    repeat a ``doc_id`` each keep their row.

    Counts of frequent words go to every executor. The other words of each
    text, whose number has no bound, are joined with the stored counts.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.own, model.frequent, model.tail_size, model.network))
    kind = id_type(docs, "doc_id")
    names = ["row", "doc_id", "word", "times", "n_tokens", "n_known", "logs", "model_logs"]
    types = [pa.int64(), pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, frequent, tail_size, network = shared.value
        vocabulary, n = Vocabulary(own, frequent), len(own) + TAIL_CLASSES
        log_counts = np.log10(vocabulary.counts + 1)
        norms = np.full(n * n, np.nan, np.float32)
        log_size = np.concatenate([np.zeros(len(own)), np.log10(tail_size)])
        for rows in small_batches(batches, 128):
            lists = [words(t) for t in rows["text"]]
            two, one, word, places = _contexts(lists, vocabulary)
            context = two * n + one
            new = np.unique(context[np.isnan(norms[context])])
            norms[new] = network.log_norms(new // n, new % n)
            logs = ((network.context(two, one) * network.targets[word]).sum(1) + network.bias[word] - norms[context]) / np.log(10)
            more = log_counts[places]
            starts = np.concatenate([[0], np.cumsum([len(tokens) for tokens in lists])[:-1]])
            per_text = lambda x: np.add.reduceat(x, starts)
            columns = per_text((vocabulary.counts[places] > 0).astype(np.int64)), per_text(more), per_text(logs - log_size[word] + more * (word >= len(own)))
            rare = np.flatnonzero(places < 0)
            bounds = np.searchsorted(rare, [*starts, len(places)])
            out = []
            for i, tokens in enumerate(lists):
                row, key = rows["row"][i], rows["doc_id"][i]
                # No word holds a space, so a text's own sums join nothing and spread evenly.
                out.append((row, key, f" {row}", 0, len(tokens), int(columns[0][i]), float(columns[1][i]), float(columns[2][i])))
                out += [(row, key, w.decode(), times, 0, 0, 0.0, 0.0) for w, times in Counter([tokens[k] for k in (rare[bounds[i] : bounds[i + 1]] - starts[i]).tolist()]).items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    parts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        without_collector(run), f"row long, doc_id {kind}, word string, times long, n_tokens long, n_known long, logs double, model_logs double"
    )
    rare = F.log10(F.coalesce("n", F.lit(0)) + 1) * F.col("times")
    base = np.log10(model.total + model.distinct + 1)
    return (
        parts.join(model.counts, "word", "left").groupBy("row", "doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("logs") + rare).alias("logs"),
            F.sum(F.col("model_logs") + rare).alias("score"),
        )
        .select("doc_id", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), (F.col("logs") - F.col("n_tokens") * F.lit(float(base))).alias("base_score"), "score")
    )
