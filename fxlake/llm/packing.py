"""Packing of documents into training sequences of a fixed length, with as little room left as possible.

Each document is encoded, closed with an end token and, only if it is longer
than a sequence, cut into pieces. Which lengths share a sequence depends only
on how many pieces there are of each length. That histogram has at most one
entry per length, so it is planned in one place however large the corpus is:
for each sequence, a subset-sum search over the available lengths finds the
fullest combination, which is then taken out as often as its pieces last.
The pieces themselves are numbered and placed where they are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.byte_tokens import shared_tokenizer
from fxlake.llm.texts import id_type, small_batches, stored, without_collector
from fxlake.session import ship_package

LENGTH = 1024


def cut(size: int, length: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; the first one is shorter unless all are full."""
    first = size % length or length
    return [(0, min(first, size)), *((at, length) for at in range(first, size, length))]


def pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 2, length: int = LENGTH, keep_ids: bool = False) -> DataFrame:
    """One row per piece of every document: ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked, ``ids``.

    Null and empty texts are documents of the end token alone. Each row of
    ``docs`` gives its own pieces, so repeated rows are packed repeatedly.
    """
    ship_package(docs.sparkSession)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()
    kind = id_type(docs, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition)
        for rows in small_batches(batches):
            out = []
            for key, text in zip(rows["doc_id"], rows["text"]):
                ids = tokenizer.encode(text).tobytes() + end
                for i, (start, size) in enumerate(cut(len(ids) // 4, length)):
                    part = ids[4 * start : 4 * (start + size)]
                    out.append((key, i, start, size, zlib.crc32(part), *[np.frombuffer(part, "<u4").tolist()] * keep_ids))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    types = [pa.int64() if kind == "bigint" else None, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(without_collector(run), schema)


def fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """The longest available length with the lengths that fill the rest of ``room`` best.

    ``reached[i]`` is a bit set of the sums that the first ``i`` items can
    make; going back through them gives the items of the largest sum.
    """
    longest = max(available)
    items = [
        size for size in sorted(available, reverse=True)
        for _ in range(min(available[size] - (size == longest), (room - longest) // size))
    ]
    all_sums = (1 << (room - longest + 1)) - 1
    reached = [1]
    for size in items:
        reached.append((reached[-1] | reached[-1] << size) & all_sums)
        if reached[-1] >> (room - longest):
            break
    total = reached[-1].bit_length() - 1
    chosen = {longest: 1}
    for i in range(len(reached) - 1, 0, -1):
        if not reached[i - 1] >> total & 1:
            chosen[items[i - 1]] = chosen.get(items[i - 1], 0) + 1
            total -= items[i - 1]
    return chosen


def plan(histogram: dict[int, int], room: int = LENGTH) -> list[tuple[int, dict[int, int]]]:
    """How often to fill a sequence with which lengths, until no piece is left."""
    left, out = {size: n for size, n in histogram.items() if n}, []
    while left:
        chosen = fullest(left, room)
        times = min(left[size] // n for size, n in chosen.items())
        out.append((times, chosen))
        for size, n in chosen.items():
            left[size] -= times * n
            if not left[size]:
                del left[size]
    return out


def numbered(parts: DataFrame, total: int, rows_per_chunk: int = 50_000) -> DataFrame:
    """Number the pieces of each length from 0; ``total`` is how many there are.

    A length may be as common as a third of all pieces, so pieces are counted
    and numbered in hashed chunks of each length, and each chunk starts where
    the one before it ends.
    """
    order, chunks = ["doc_id", "piece", "ids_crc32"], max(1, -(-total // rows_per_chunk))
    parts = parts.withColumn("chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    counts = parts.groupBy("length", "chunk").count()
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "chunk").orderBy(*order))
    return (
        parts.withColumn("number", within - 1).join(offsets, ["length", "chunk"])
        .withColumn("number", F.col("number") + F.col("before")).drop("chunk", "before")
    )


def place(parts: DataFrame, room: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; sequences have no gaps.

    ``parts`` must be stored rows, since it is read three times.
    """
    spark = parts.sparkSession
    histogram = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, used, sequence = [], {}, 0
    for times, chosen in plan(histogram, room):
        offset = 0
        for size, n in chosen.items():
            first = used.get(size, 0)
            slots.append((size, first, first + times * n, n, sequence, offset))
            used[size] = first + times * n
            offset += size * n
        sequence += times
    # At most a few slots for each length up to ``room``, whatever the number of pieces.
    table = spark.createDataFrame(slots, "length long, first long, last long, each long, sequence long, at long")
    slots_of = table.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "last", "each", "sequence", "at"))).alias("slots"))
    slot = F.filter("slots", lambda s: (s["first"] <= F.col("number")) & (F.col("number") < s["last"]))[0]
    nth = F.col("number") - F.col("slot.first")
    return (
        numbered(parts, sum(histogram.values())).join(F.broadcast(slots_of), "length").withColumn("slot", slot)
        .withColumn("sequence_id", F.col("slot.sequence") + F.floor(nth / F.col("slot.each")))
        .withColumn("offset", F.col("slot.at") + nth % F.col("slot.each") * F.col("length"))
        .select(*parts.columns, "sequence_id", "offset")
    )


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, length: int = LENGTH, keep_ids: bool = False) -> DataFrame:
    """Pieces of all documents (see ``pieces``) with the sequence and offset each goes to."""
    return place(stored(pieces(docs, tokenizer_path, end_id, length, keep_ids)), length)
