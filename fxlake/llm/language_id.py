"""Language identification by words first, then by ever shorter pieces of unseen words.

A word seen in training scores by its relative frequency in each language.
An unseen word falls back to the longest character n-grams of it that were
seen, down to single characters. The most frequent words and n-grams go to
every executor; all others are looked up in the stored counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.texts import id_type, small_batches, stored, without_collector
from fxlake.llm.word_counts import FLUSH, most_frequent
from fxlake.session import ship_package

LONGEST = 4
UNKNOWN = "und"
SMOOTHING = 0.5
# ASCII characters that are not letters end a word; capital letters become small.
TO_WORDS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def tokens(text: str | None) -> list[bytes]:
    """Runs of letters and non-ASCII characters of a text, ASCII letters in lower case."""
    return text.encode().translate(TO_WORDS).split() if text else []


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def pieces(word: str, size: int) -> list[str]:
    """Character n-grams of a word; those longer than one character also see where it starts and ends."""
    marked = f" {word} " if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word and n-gram counts by language, summed in memory before they are sent on."""
    words: dict[str, Counter] = {}

    def flushed() -> Iterator[pa.RecordBatch]:
        for lang, counts in words.items():
            grams: defaultdict[str, int] = defaultdict(int)
            texts = [word.decode() for word in counts]
            for word, n in zip(texts, counts.values()):
                for size in range(1, LONGEST + 1):
                    for piece in pieces(word, size):
                        grams[piece] += n
            for size, keys, ns in ((0, texts, counts.values()), (1, list(grams), grams.values())):
                columns = [pa.array([lang] * len(keys)), pa.array([size > 0] * len(keys)), pa.array(keys, pa.string()), pa.array(list(ns), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "is_piece", "key", "n"])
        words.clear()

    for rows in small_batches(batches):
        for lang, text in zip(rows["lang"], rows["text"]):
            words.setdefault(lang, Counter()).update(tokens(text))
        if sum(map(len, words.values())) > FLUSH:
            yield from flushed()
    yield from flushed()


@dataclass
class Frequent:
    """Which row of ``table`` holds a key's evidence; the last row is zero and stands for all other keys."""

    rows: dict
    table: np.ndarray

    def find(self, keys: list) -> np.ndarray:
        """The row of each key, -1 for keys that are not here."""
        return np.fromiter(map(self.rows.get, keys, repeat(-1)), np.int64, len(keys))


@dataclass
class LanguageModel:
    """Log probability per language, in the order of ``languages``, of all words and n-grams seen in training.

    ``words`` and ``all_pieces`` are stored tables (key, evidence) of any size;
    ``frequent_words`` and ``frequent_pieces`` hold the bounded part of them
    that goes to every executor.
    """

    languages: list[str]
    prior: np.ndarray
    words: DataFrame
    all_pieces: DataFrame
    frequent_words: Frequent
    frequent_pieces: Frequent


def train(docs: DataFrame, max_words: int = 100_000, max_pieces: int = 50_000) -> LanguageModel:
    """Count the words and n-grams of all of ``docs`` by ``lang``.

    Rows without a language or text teach nothing. ``max_words`` and
    ``max_pieces`` bound what goes to every executor. They change how a word
    is looked up, never its evidence.
    """
    ship_package(docs.sparkSession)
    known = docs.select("lang", "text").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    by_language = known.mapInArrow(without_collector(_count), "lang string, is_piece boolean, key string, n long").groupBy("is_piece", "key", "lang").agg(F.sum("n").alias("n"))
    counts = stored(
        by_language.groupBy("is_piece", "key")
        .agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_language"))
    )
    totals = counts.select("is_piece", F.explode("by_language").alias("lang", "n")).groupBy("is_piece", "lang").agg(F.sum("n").alias("n")).collect()
    distinct = {row["is_piece"]: row["count"] for row in counts.groupBy("is_piece").count().collect()}
    languages = sorted({row["lang"] for row in totals})
    size = {(row["is_piece"], row["lang"]): row["n"] for row in totals}

    def table(is_piece: bool, bound: int) -> tuple[DataFrame, Frequent]:
        base = [float(np.log(size.get((is_piece, lang), 0) + SMOOTHING * (distinct.get(is_piece, 0) + 1))) for lang in languages]
        each = F.array(*[F.struct(F.lit(lang).alias("lang"), F.lit(b).alias("base")) for lang, b in zip(languages, base)])
        seen = lambda lang: F.coalesce(F.col("by_language")[lang], F.lit(0))
        evidence = F.transform(each, lambda x: F.log(seen(x["lang"]) + F.lit(SMOOTHING)) - x["base"]) if languages else F.array().cast("array<double>")
        known = counts.filter(F.col("is_piece") == is_piece).select("key", "n", evidence.alias("evidence"))
        rows = most_frequent(known, bound).collect()
        keys = (row["key"] if is_piece else row["key"].encode() for row in rows)
        values = np.array([*(row["evidence"] for row in rows), [0.0] * len(languages)])
        return known.drop("n"), Frequent({key: i for i, key in enumerate(keys)}, values)

    total = np.array([size.get((False, lang), 0) + 1 for lang in languages], float)
    (words, frequent_words), (all_pieces, frequent_pieces) = table(False, max_words), table(True, max_pieces)
    return LanguageModel(languages, np.log(total / total.sum()) if languages else total, words, all_pieces, frequent_words, frequent_pieces)


def _summed(values: Callable[[int], Column], model: LanguageModel) -> Column:
    return F.array(*[F.sum(values(i)) for i in range(len(model.languages))])


def _looked_up(asked: DataFrame, model: LanguageModel) -> DataFrame:
    """``word`` and ``evidence`` of every word of ``asked`` that is known, or has known characters."""
    found = stored(asked.join(model.words.withColumnRenamed("key", "word"), "word", "left"))
    shared = asked.sparkSession.sparkContext.broadcast(model.frequent_pieces)
    types = [pa.string(), pa.int32(), pa.string(), pa.int64(), pa.list_(pa.float64())]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per word and size the sum over its frequent pieces, then each other piece, down to a size that surely has a known one."""
        frequent = shared.value
        for rows in small_batches(batches, 4096):
            out = []
            for word in rows["word"]:
                for size in range(LONGEST, 0, -1):
                    parts = pieces(word, size)
                    at = frequent.find(parts)
                    known = int((at >= 0).sum())
                    # No piece starts with two spaces, so a word's own sum joins nothing and spreads evenly.
                    out.append((word, size, f"  {word}", known, frequent.table[at].sum(0)))
                    out += [(word, size, part, 0, None) for part, row in zip(parts, at) if row < 0]
                    if known:
                        break
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["word", "size", "key", "known", "own"])

    spelled = found.filter(F.col("evidence").isNull()).select("word").mapInArrow(spell, "word string, size int, key string, known long, own array<double>")
    by_size = (
        spelled.join(model.all_pieces, "key", "left").groupBy("word", "size")
        .agg(F.sum(F.col("known") + F.col("evidence").isNotNull().cast("long")).alias("known"), _summed(lambda i: F.coalesce(F.col("own")[i], F.col("evidence")[i]), model).alias("total"))
        .filter("known > 0")
    )
    longest = by_size.groupBy("word").agg(F.max_by(F.struct("known", "total"), "size").alias("best"))
    return found.filter(F.col("evidence").isNotNull()).union(longest.select("word", F.transform("best.total", lambda x: x / F.col("best.known"))))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred`` and its probability ``score`` for every row of ``docs``.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text if the model knows no language. Ties go to the language that
    sorts first.

    Each text is read once. Its frequent words are added up there; its other
    words, whose number has no bound, are joined with the stored evidence.
    """
    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    ship_package(docs.sparkSession)
    kind = id_type(docs, "doc_id")
    shared = docs.sparkSession.sparkContext.broadcast(model.frequent_words)
    types = [pa.int64(), pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string(), pa.list_(pa.float64()), pa.list_(pa.string()), pa.list_(pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for rows in small_batches(batches):
            own, others = [], []
            for text in rows["text"]:
                words = tokens(text) if has_letter(text) else []
                at = frequent.find(words)
                own.append(frequent.table[at].sum(0) if words else None)
                others.append(Counter(words[i] for i in np.flatnonzero(at < 0)))
            columns = rows["row"], rows["doc_id"], own, [[w.decode() for w in c] for c in others], [list(c.values()) for c in others]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["row", "doc_id", "own", "words", "times"])

    texts = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        .mapInArrow(without_collector(run), f"row long, doc_id {kind}, own array<double>, words array<string>, times array<long>")
    )
    others = texts.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    added = (
        others.join(_looked_up(others.select("word").distinct(), model), "word").groupBy("row")
        .agg(_summed(lambda i: F.col("evidence")[i] * F.col("times"), model).alias("added"))
    )
    total = F.array(*[F.lit(float(prior)) + F.col("own")[i] + F.coalesce(F.col("added")[i], F.lit(0.0)) for i, prior in enumerate(model.prior)])
    top = F.array_max("total")
    language = F.array(*map(F.lit, model.languages))[(F.array_position("total", top) - 1).cast("int")]
    share = 1 / F.aggregate("total", F.lit(0.0), lambda sum_, x: sum_ + F.exp(x - top))
    known = F.col("own").isNotNull()
    return texts.select("row", "doc_id", "own").join(added, "row", "left").withColumn("total", F.when(known, total)).select(
        "doc_id", F.when(known, language).otherwise(UNKNOWN).alias("lang_pred"), F.when(known, share).otherwise(0.0).alias("score")
    )
