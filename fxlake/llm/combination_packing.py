"""Packing of documents into sequences without padding, most of them uncut.

Which lengths fill a sequence exactly is known beforehand: combinations of up
to three different lengths. How often to use each follows from non-negative
least squares against the number of parts of each length. Its rounded counts
are used as far as parts last, then any combination that still can be filled.

The few parts left over are cut into powers of two. Laid out from large to
small these never cross the end of a sequence, and what the last one lacks is
avoided by sequences whose length is a power of two, which need no padding.

The plan depends only on the histogram of lengths, which has at most as many
entries as a sequence has tokens. The parts are numbered and placed where they
are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.byte_tokens import shared_tokenizer
from fxlake.llm.packing import numbered
from fxlake.llm.texts import id_type, small_batches, stored, without_collector
from fxlake.session import ship_package

LENGTH = 1024
STEPS = 200  # of the least-squares solver; what it leaves open costs cuts, not padding


def powers(size: int) -> list[int]:
    """The powers of two that add up to ``size``, largest first."""
    return [1 << bit for bit in range(size.bit_length() - 1, -1, -1) if size >> bit & 1]


def combinations(histogram: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths (0: none) and how often each occurs, for combinations that add up to ``room``.

    They hold three different lengths once each, or one length any number of
    times with at most one other part. ``histogram[l]`` is the number of parts
    of length l; only lengths that have any are used.
    """
    have, sizes = histogram > 0, np.flatnonzero(histogram)
    first, second = sizes[np.stack(np.triu_indices(len(sizes), 1))]
    third = room - first - second
    fits = (third > second) & have[np.maximum(third, 0)]
    lengths, times = [np.stack([first, second, third], 1)[fits]], [np.ones((fits.sum(), 3), np.int64)]
    for n in range(1, room // min(sizes, default=room + 1) + 1):
        other = room - n * sizes
        fits = (other == 0) | have[np.maximum(other, 0)] & (other > sizes if n == 1 else other != sizes)
        one, other = sizes[fits], other[fits]
        lengths.append(np.stack([one, other, 0 * one], 1))
        times.append(np.stack([np.full(len(one), n), other > 0, 0 * one], 1))
    return np.concatenate(lengths), np.concatenate(times)


def repeat_counts(histogram: np.ndarray, lengths: np.ndarray, times: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often to use each combination, so that the squared difference to the histogram is least and no use negative.

    Multiplicative steps towards that minimum keep all numbers positive.
    """
    columns = list(zip(lengths.T, times.T.astype(float)))
    parts = lambda uses: sum(np.bincount(size, n * uses, len(histogram)) for size, n in columns)
    back = lambda wanted: sum(n * wanted[size] for size, n in columns)
    wanted, uses = back(histogram), np.ones(len(lengths))
    for _ in range(steps):
        uses *= wanted / np.maximum(back(parts(uses)), 1e-9)
    return uses


class Plan(NamedTuple):
    """Where the nth part of each length goes.

    ``slots`` has a row (length, first, each, sequence, at) for every run of
    parts: from number ``first`` on, ``each`` parts lie side by side from place
    ``at`` of one sequence, the next ones in the sequence after it. Parts from
    number ``used[length]`` on are cut; ``ranks[bit][length]`` is how many
    pieces of that power of two shorter parts give, ``starts[bit]`` where those
    pieces begin, and ``sequences`` the number of sequences before them.
    """

    slots: np.ndarray
    used: np.ndarray
    ranks: np.ndarray
    starts: np.ndarray
    tokens: int
    sequences: int


def plan(counts: dict[int, int], room: int = LENGTH) -> Plan:
    histogram = np.zeros(room + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    lengths, times = combinations(histogram, room)
    uses = repeat_counts(histogram, lengths, times)
    order = np.argsort(-uses, kind="stable")
    left, slots, sequence = histogram.tolist(), [], 0
    rows = [[(size, n) for size, n in zip(*row) if n] for row in zip(lengths[order].tolist(), times[order].tolist())]
    planned = np.floor(uses[order]).astype(np.int64).tolist()
    for most in (planned, [sum(counts.values())] * len(rows)):
        for row, limit in zip(rows, most):
            repeats = min(limit, *[left[size] // n for size, n in row])
            if repeats:
                at = 0
                for size, n in row:
                    slots.append((size, int(histogram[size]) - left[size], n, sequence, at))
                    left[size] -= repeats * n
                    at += size * n
                sequence += repeats
    rest = np.array(left)
    bits = np.arange(room.bit_length())
    pieces = rest * (np.arange(room + 1) >> bits[:, None] & 1)
    tokens = pieces.sum(1) << bits
    starts = tokens.sum() - np.cumsum(tokens)
    return Plan(np.array(sorted(slots), np.int64).reshape(-1, 5), histogram - rest, np.cumsum(pieces, 1) - pieces, starts, int(tokens.sum()), sequence)


def _cut_place(at: int, found: Plan, room: int) -> tuple[int, int]:
    """Sequence and offset of the token ``at`` of all cut parts; the last, shorter stretch is one sequence for each power of two."""
    sequence, offset = divmod(at, room)
    if sequence == found.tokens // room:
        for size in powers(found.tokens % room):
            if offset < size:
                break
            sequence, offset = sequence + 1, offset - size
    return found.sequences + sequence, offset


def parts(docs: DataFrame, tokenizer_path: str, end_id: int = 0, length: int = LENGTH) -> DataFrame:
    """Each document, with its end token, as full sequences and one rest; with the rest's checksums if it is cut.

    Null and empty texts are the end token alone. Each row gives its own parts.
    """
    ship_package(docs.sparkSession)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition)
        for rows in small_batches(batches):
            out = []
            for key, text in zip(rows["doc_id"], rows["text"]):
                ids = tokenizer.encode(text).tobytes() + end
                total = len(ids) // 4
                for i, start in enumerate(range(0, total, length)):
                    part, checks, at = ids[4 * start : 4 * (start + length)], [], 0
                    for size in powers(len(part) // 4):
                        checks.append(zlib.crc32(part[at : at + 4 * size]))
                        at += 4 * size
                    out.append((key, i, start, len(part) // 4, zlib.crc32(part), total, checks))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    kind = id_type(docs, "doc_id")
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "doc_tokens", "cut_crc32"]
    types = [{"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string()), pa.int32(), *[pa.int64()] * 4, pa.list_(pa.int64())]
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, doc_tokens long, cut_crc32 array<long>"
    return docs.select("doc_id", "text").mapInArrow(without_collector(run), schema)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 0, length: int = LENGTH) -> DataFrame:
    """Where every token of every document goes: one row per piece.

    Returns ``doc_id``, ``start`` and ``length`` of the piece, ``ids_crc32``
    of its ids as little-endian 32-bit numbers, ``doc_tokens``,
    ``sequence_id`` and ``offset``. Every sequence is ``length`` tokens long or
    a power of two, so none needs padding if ``length`` is a power of two too.
    An empty table gives no pieces.
    """
    found = stored(parts(docs, tokenizer_path, end_id, length))
    counts = {row["length"]: row["count"] for row in found.groupBy("length").count().collect()}
    shared = docs.sparkSession.sparkContext.broadcast(plan(counts, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where = shared.value
        key = where.slots[:, 0] << 40 | where.slots[:, 1]
        for batch in batches:
            size, number, start = [batch[name].to_numpy() for name in ("length", "number", "start")]
            whole = number < where.used[size]
            _, first, each, sequence, at = where.slots[np.searchsorted(key, size[whole] << 40 | number[whole], "right") - 1].T
            turn, side = np.divmod(number[whole] - first, each)
            cut = [
                (row, start[row] + done, piece, check, *_cut_place(int(where.starts[bit] + (where.ranks[bit][size[row]] + number[row] - where.used[size[row]]) * piece), where, length))
                for row in np.flatnonzero(~whole)
                for done, piece, check in zip(np.cumsum([0, *powers(int(size[row]))]), powers(int(size[row])), batch["cut_crc32"][row].as_py())
                for bit in [piece.bit_length() - 1]
            ]
            rows, *cut = np.array(cut, np.int64).reshape(-1, 6).T
            uncut = batch.filter(pa.array(whole))
            columns = [uncut["start"].to_numpy(), uncut["length"].to_numpy(), uncut["ids_crc32"].to_numpy(), sequence + turn, at + side * size[whole]]
            starts, lengths, checks, sequences, offsets = [pa.array(np.concatenate(pair)) for pair in zip(columns, cut)]
            owner = pa.array(np.concatenate([np.flatnonzero(whole), rows]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(owner), starts, lengths, checks, batch["doc_tokens"].take(owner), sequences, offsets], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = f"doc_id {id_type(docs, 'doc_id')}, " + ", ".join(f"{name} long" for name in names[1:])
    return numbered(found, sum(counts.values())).mapInArrow(run, schema)
