"""Near-duplicate documents by an inverted join over the places of their MinHash signatures.

Texts are compared by their sets of five-word shingles. Texts with equal sets
are one class from the start, so copies are never compared. Each class is
posted under every (place, value) of its signature. Two similar sets agree in
most places: a class that shares too few of its values with any other drops
out, and the rest need only look up their rarest values to meet every possible
partner. What meets is a family; only families are compared on their full sets.

Tables of ids and hashes grow with the documents though their files are small.
They are joined by merging, so that none is collected for a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.components import components
from fxlake.llm.texts import small_batches, stored, with_few
from fxlake.session import ship_package

SHINGLE = 5
PLACES = 32
BLOCK = 100  # documents of a large family that are compared in one task
SEEN_BY_ALL = 10  # documents of a large family that are compared with all others
COLUMNS = 8192  # shingles per step when overlaps are counted
CACHED_WORDS = 200_000
SLICE = 16_384  # shingles of a text that are hashed for all places at once


def least_matches(percent: int, places: int = PLACES, missed: float = 1e-5) -> int:
    """Places in which two sets of that similarity agree, except with probability ``missed``."""
    p, total = percent / 100, 0.0
    for k in range(places + 1):
        total += comb(places, k) * p**k * (1 - p) ** (places - k)
        if total > missed:
            return max(1, k)
    return places


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _shingle_hashes(words: list[bytes], hashes: _WordHashes) -> np.ndarray:
    """Distinct 64-bit hashes of the shingles; fewer words than a shingle count as one sequence."""
    size = min(SHINGLE, len(words))
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = len(words) - size + 1
    mixed = np.full(n, size, np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + each[i : i + n]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))


def _signature(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest hash in each place; a very long text is gone through in slices."""
    mixed, least = found ^ found >> np.uint64(32), np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(mixed), SLICE):
        least = np.minimum(least, (mixed[start : start + SLICE] * factors[:, None] >> np.uint64(8)).min(1))
    return least.astype(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    factors = np.random.default_rng(5).integers(1, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for rows in small_batches(batches):
        if len(hashes) > CACHED_WORDS:
            hashes.clear()
        sizes, digests, signatures = [], [], []
        for text in rows["text"]:
            words = (text or "").encode().lower().split()
            found = _shingle_hashes(words, hashes) if words else np.empty(0, np.uint64)
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()) if words else None)
            signatures.append(_signature(found, factors) if words else None)
        columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([pa.array(rows["doc_id"]).cast(pa.int64()), *columns], ["doc_id", "n_shingles", "digest", "signature"])


def signatures(docs: DataFrame) -> DataFrame:
    """``n_shingles``, a digest of the whole shingle set and its MinHash signature for every row."""
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_signatures, "doc_id long, n_shingles long, digest binary, signature array<long>")


def families(classes: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and ``family`` of all that may have a partner of at least this similarity.

    ``classes`` has one row per distinct set. Partners agree in at least
    ``least_matches`` places. A class with r repeated values can lose all but
    that many of them and still meet its partners, so its rarest
    r - least_matches + 1 repeated values are enough.
    """
    least = least_matches(percent)
    posts = classes.select("doc_id", F.posexplode("signature").alias("place", "value")).select("doc_id", F.xxhash64("place", "value").alias("post"))
    repeated = posts.groupBy("post").agg(F.count("*").alias("n")).filter("n > 1")
    own = posts.join(repeated.hint("merge"), "post").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "post"))).alias("posts"))
    rarest = F.slice("posts", F.lit(1), F.size("posts") - least + 1)
    kept = stored(own.filter(F.size("posts") >= least).select("doc_id", F.explode(rarest).alias("p")).select("doc_id", "p.post"))
    first = kept.groupBy("post").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return components(kept.join(first.hint("merge"), "post").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "family")


def overlaps(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's shingle set, and the size of every two sets' intersection, without hashing."""
    lists = [text.encode().lower().split() for text in texts]
    number: dict[bytes, int] = {}
    sizes = np.array([max(1, len(words) - SHINGLE + 1) for words in lists])
    # Missing words of a short text are numbered 0, so it is one shingle that no longer text has.
    ids = np.concatenate([np.array([number.setdefault(w, len(number) + 1) for w in words] + [0] * (SHINGLE - len(words))) for words in lists])
    lengths = np.maximum([len(words) for words in lists], SHINGLE)
    at = np.arange(sizes.sum()) + np.repeat(np.cumsum(lengths) - lengths - np.cumsum(sizes) + sizes, sizes)
    shingle = ids[at]
    for i in range(1, SHINGLE):
        _, shingle = np.unique(shingle * (len(number) + 1) + ids[at + i], return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), sizes)
    pairs = np.unique(shingle * len(texts) + owner)
    shingle, owner = pairs // len(texts), pairs % len(texts)
    own = np.bincount(owner, minlength=len(texts))
    shared = np.bincount(shingle)[shingle] > 1
    _, shingle = np.unique(shingle[shared], return_inverse=True)
    owner = owner[shared]
    common = np.zeros((len(texts), len(texts)), np.int64)
    for start in range(0, int(shingle.max(initial=-1)) + 1, COLUMNS):
        low, high = np.searchsorted(shingle, [start, start + COLUMNS])
        table = np.zeros((len(texts), COLUMNS), np.float32)
        table[owner[low:high], shingle[low:high] - start] = 1
        common += (table @ table.T).astype(np.int64)
    return own, common


def _links(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the same documents as all links of the group do."""
    ids = group["doc_id"].to_numpy()
    own, common = overlaps(list(group["text"]))
    linked = 100 * common >= percent * (own[:, None] + own[None, :] - common)
    left, out = np.ones(len(ids), bool), []
    while left.any():
        reached = [int(left.argmax())]
        left[reached[0]] = False
        for at in reached:
            found = np.flatnonzero(linked[at] & left)
            left[found] = False
            reached += found.tolist()
            out += [(ids[at], ids[other]) for other in found]
    return pd.DataFrame(out, columns=["a", "b"]).astype("int64")


def _compared(docs: DataFrame, dealt: DataFrame, percent: int) -> DataFrame:
    """Links among the documents that ``dealt`` (doc_id, family, low, high) brings together in one task."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return _links(group, percent)

    # Stored first, so that few dealt documents go to the texts and not all texts through a shuffle.
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    dealt = stored(dealt.select("doc_id", F.xxhash64("family", "low", "high").alias("together")))
    return with_few(texts, dealt, "doc_id").groupBy("together").applyInPandas(compare, "a long, b long")


def links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Confirmed links, found on full shingle sets, that connect all documents which are linked inside the families.

    A large family is cut into blocks, and each block is compared together
    with a few documents that all blocks of the family see. Mostly that joins
    the family up. Only documents still apart from its largest joined part
    then meet every other block; that part's own members need not meet again.
    """
    place = F.xxhash64("doc_id")
    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    seen_by_all = members.groupBy("family", F.pmod(place, F.lit(SEEN_BY_ALL))).agg(F.min("doc_id").alias("doc_id"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        members.join(sizes.hint("merge"), "family").select("doc_id", "family", F.pmod(place, "blocks").alias("low"))
        .union(seen_by_all.join(sizes.filter("blocks > 1").hint("merge"), "family").select("doc_id", "family", every_block))
        .distinct().withColumn("high", F.col("low"))
    )
    near = stored(_compared(docs, dealt, percent))

    large = members.join(sizes.filter("blocks > 1").hint("merge"), "family").select("doc_id", "family")
    if large.isEmpty():
        return near
    joined = components(near).withColumnRenamed("node", "doc_id")
    parts = stored(large.join(joined.hint("merge"), "doc_id", "left").select("doc_id", "family", F.coalesce("component", "doc_id").alias("part")))
    blocks = lambda n: F.ceil(n / BLOCK)
    largest = (
        parts.groupBy("family", "part").agg(F.count("*").alias("n")).groupBy("family")
        .agg(F.max_by("part", F.struct("n", "part")).alias("largest"), blocks(F.max("n")).alias("inside"), blocks(F.sum("n") - F.max("n")).alias("apart"))
        .filter("apart > 0")
    )
    # Blocks of the largest part come first in the numbering, those of all other documents after them.
    is_inside, last = F.col("part") == F.col("largest"), F.col("inside") + F.col("apart") - 1
    own = F.when(is_inside, F.pmod(place, "inside")).otherwise(F.col("inside") + F.pmod(place, "apart"))
    met = F.filter(F.sequence(F.when(is_inside, F.col("inside")).otherwise(0), last), lambda block: block != F.col("own"))
    again = (
        parts.join(largest.hint("merge"), "family").withColumn("own", own).withColumn("other", F.explode(met))
        .select("doc_id", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    return near.union(_compared(docs, again, percent))


def groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when ``percent`` of their shingles or more are
    common to both; a component is what links connect, named by its smallest
    id, and that document is the one to keep. Words are what white space
    separates, A-Z in lower case. A text with fewer than five words is one
    shingle; one without words, null included, has none and stays alone.
    ``doc_id`` must be a unique whole number; rows without one are left out.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    signed = stored(signatures(docs))
    # The smallest id stands for all documents with the same set.
    same = signed.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class"), F.min("signature").alias("signature"))
    same = stored(same)
    members = stored(families(same.select(F.col("class").alias("doc_id"), "signature"), percent))
    joined = components(links(docs, members, percent)).select(F.col("node").alias("class"), "component")
    named = same.select("digest", "class").join(joined.hint("merge"), "class", "left").select("digest", F.coalesce("component", "class").alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles", "digest").join(named.hint("merge"), "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def keep_one(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that are near copies of a kept one.

    Every row is compared, also those that repeat a ``doc_id`` or have none.
    The row with the smallest ``doc_id`` of each group stays.
    """
    row = "_".join(["row", *docs.columns])
    docs = stored(docs.withColumn(row, F.monotonically_increasing_id()))
    found = groups(docs.select(F.col(row).alias("doc_id"), "text"), percent).select(F.col("doc_id").alias(row), "component_id")
    found = stored(found.join(docs.select(row, F.col("doc_id").alias("id")).hint("merge"), row))
    first = found.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", row))[row].alias("first"), F.count("*").alias("n")).filter("n > 1")
    dropped = stored(found.join(first.hint("merge"), "component_id").filter(F.col(row) != F.col("first")).select(row))
    return with_few(docs, dropped, row, "left_anti").drop(row)
