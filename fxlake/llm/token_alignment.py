"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text into tokens that end at certain bytes. Where both
end a token, the text falls into groups: the smallest parts that either
vocabulary can spell by itself. The common ends are found by a galloping
intersection: the shorter list of ends drives an exponential, then binary,
search through the longer one. Inside a group, the ranks of a token's start
and end in the other list give the tokens that overlap it.

How often two ids overlap in the whole corpus tells which id of one vocabulary
stands for which of the other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fxlake.llm.byte_tokens import ByteTokenizer
from fxlake.llm.texts import id_type, small_batches, stored, without_collector
from fxlake.llm.word_counts import most_frequent
from fxlake.session import ship_package

FREQUENT_PAIRS = 500_000
LEAD = 16
SLICE = 500_000  # characters that are aligned at once
# Neither tokenizer has a token that goes on over a space after a visible character.
CUT = re.compile(r"(?<=\S)(?= )")


def ranks(values: np.ndarray, among: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Place of the first number in ``among`` that is not below each value, searched from ``start`` on.

    All values gallop together: in doubling steps until one is passed, then by
    halving the last step. Every ``LEAD``-th value goes first, and those after
    it start where it ended. Both arrays ascend; ``among`` ends at the largest value.
    """
    if len(values) > LEAD:
        start = np.maximum(start, np.repeat(ranks(values[::LEAD], among, start[::LEAD]), LEAD)[: len(values)])
    low, high, step = start.copy(), start.copy(), 1
    ahead = np.flatnonzero(among[high] < values)
    while len(ahead):
        low[ahead] = high[ahead] + 1
        high[ahead] = np.minimum(high[ahead] + step, len(among) - 1)
        ahead, step = ahead[among[high[ahead]] < values[ahead]], 2 * step
    while (between := np.flatnonzero(low < high)).size:
        middle = (low[between] + high[between]) // 2
        below = among[middle] < values[between]
        low[between[below]], high[between[~below]] = middle[below] + 1, middle[~below]
    return low


def slices(text: str) -> Iterator[str]:
    """A text in parts of about ``SLICE`` characters that both tokenizers encode as if they stood alone; each comes after a space."""
    start = 0
    while len(text) - start > SLICE and (cut := CUT.search(text, start + SLICE)):
        yield text[start : cut.start()]
        start = cut.start() + 1
    yield text[start:]


class Aligned(NamedTuple):
    """Tokens of A and of B, groups, codes of all linked pairs, and the groups in writing."""

    n_a: int
    n_b: int
    n_groups: int
    links: np.ndarray
    groups: str


class Aligner:
    """Aligned tokens of whole texts by a byte-level tokenizer file (A) and a sentence-piece model (B).

    Both see a text after one space. A's tokens always spell the whole text.
    """

    def __init__(self, definition: str, model: bytes):
        self.a = ByteTokenizer(definition, plain=True)
        self.b = SentencePieceProcessor(model_proto=model)
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.space = [self.b.piece_to_id("▁")]
        self.a_sizes = np.zeros(max(self.a.bytes_of) + 1, np.int64)
        self.a_sizes[list(self.a.bytes_of)] = list(map(len, self.a.bytes_of.values()))
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        # Ids in writing, each with what follows it: the last A id of a group, and the last B id, end in their own signs.
        self.written = [f"{i}{sign}" for sizes, signs in ((self.a_sizes, ",|"), (self.b_sizes, ",;")) for sign in signs for i in range(len(sizes))]

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str | None]) -> Iterator[Aligned]:
        """The alignment of each text, worked out for about ``SLICE`` characters at once, so a very long text takes several steps."""
        found: list[list[Aligned | None]] = [[] for _ in texts]
        waiting, size = [], 0
        for row, text in enumerate(texts):
            for part in slices(text) if text else []:
                waiting.append((found[row], part))
                size += len(part)
                if size >= SLICE:
                    self._align(waiting)
                    waiting, size = [], 0
        self._align(waiting)
        for parts in found:
            if not parts or any(part is None for part in parts):
                yield Aligned(0, 0, 0, np.empty(0, np.int64), "")
            elif len(parts) == 1:
                yield parts[0]
            else:
                n_a, n_b, n_groups, links, groups = zip(*parts)
                yield Aligned(sum(n_a), sum(n_b), sum(n_groups), np.concatenate(links), ";".join(groups))

    def _align(self, waiting: list[tuple[list, str]]) -> None:
        """Add the alignment of each part to the list beside it, or none if B's tokens spell another text."""
        targets, a_ids, b_ids = [], [], []
        for (target, part), b in zip(waiting, self.b.encode([part for _, part in waiting], num_threads=1)):
            b = b or self.space
            if b"".join(map(self.b_bytes.__getitem__, b)) != b" " + part.encode():
                target.append(None)
                continue
            targets.append(target)
            a_ids.append(self.a.encode(" " + part))
            b_ids.append(b)
        if not targets:
            return
        ids = [np.concatenate(a_ids).astype(np.int64), np.fromiter(chain.from_iterable(b_ids), np.int64)]
        ends = [np.cumsum(sizes[each]) for sizes, each in zip((self.a_sizes, self.b_sizes), ids)]
        first = [np.cumsum([0, *map(len, lists)]) for lists in (a_ids, b_ids)]  # where each part's tokens begin

        # The shorter list leads. Both start each part at the same byte, so a value is searched from there.
        short, long = (0, 1) if len(ids[0]) <= len(ids[1]) else (1, 0)
        place = ranks(ends[short], ends[long], np.repeat(first[long][:-1], np.diff(first[short])))
        common = [None, None]
        common[short] = ends[long][place] == ends[short]
        common[long] = np.zeros(len(ids[long]), bool)
        common[long][place[common[short]]] = True

        # A token overlaps all from where the one before it ended up to its own rank.
        begin = np.concatenate([[0], (place + common[short])[:-1]])
        count = place - begin + 1
        until = np.cumsum(count)
        linked = [None, None]
        linked[short] = np.repeat(ids[short], count)
        linked[long] = ids[long][np.arange(until[-1]) + np.repeat(begin - until + count, count)]
        links = linked[0] * len(self.b_sizes) + linked[1]
        link_ends = np.concatenate([[0], until])[first[short]]

        # In writing, a group's A tokens stand behind all earlier groups' B tokens, and its B tokens behind its A tokens.
        group = [np.cumsum(c) - c for c in common]
        group_ends = [np.concatenate([[0], np.flatnonzero(c) + 1]) for c in common]
        order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        order[np.arange(len(ids[0])) + group_ends[1][group[0]]] = ids[0] + common[0] * len(self.a_sizes)
        order[np.arange(len(ids[1])) + group_ends[0][group[1] + 1]] = ids[1] + common[1] * len(self.b_sizes) + 2 * len(self.a_sizes)
        written = list(map(self.written.__getitem__, order.tolist()))
        groups = np.concatenate([[0], np.cumsum(common[0])])[first[0]]
        for i, target in enumerate(targets):
            (a, a_end), (b, b_end) = first[0][i : i + 2].tolist(), first[1][i : i + 2].tolist()
            target.append(Aligned(
                a_end - a, b_end - b, int(groups[i + 1] - groups[i]), links[link_ends[i] : link_ends[i + 1]], "".join(written[a + b : a_end + b_end])[:-1]))


@lru_cache(1)
def shared_aligner(definition: str, model: bytes) -> Aligner:
    """One aligner for all tasks of a Python process."""
    return Aligner(definition, model)


def aligned(docs: DataFrame, a_path: str, b_path: str, keep_groups: bool = False) -> DataFrame:
    """Tokens, groups and links of every text, each text by itself.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256``,
    ``links`` (an A id times the size of B's vocabulary, plus a B id) and, if
    asked, ``groups``, written as ``a1,a2|b1;a3|b2,b3``. Null and empty texts
    have no tokens, and neither has a text that one of the tokenizers changes.
    """
    ship_package(docs.sparkSession)
    definition, model = Path(a_path).read_text(encoding="utf-8"), Path(b_path).read_bytes()
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links", *["groups"] * keep_groups]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(definition, model)
        for rows in small_batches(batches):
            n_a, n_b, n_groups, links, groups = zip(*aligner.align(rows["text"]))
            pairs = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, links)]), pa.int32()), pa.array(np.concatenate(links)))
            digests = [hashlib.sha256(each.encode()).hexdigest() if each else "" for each in groups]
            counts = [pa.array(column, pa.int64()) for column in (n_a, n_b, n_groups)]
            yield pa.RecordBatch.from_arrays([pa.array(rows["doc_id"], key), *counts, pa.array(digests), pairs, *[pa.array(groups)] * keep_groups], names)

    kind = id_type(docs, "doc_id")
    key = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>" + ", groups string" * keep_groups
    return docs.select("doc_id", "text").mapInArrow(without_collector(run), schema)


def pair_counts(links: DataFrame, b_size: int) -> DataFrame:
    """``pair``, how many links hold it (``n``), and whether no pair of its B id has more (``best``)."""
    counts = stored(links.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).withColumn("b", F.col("pair") % b_size))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align(docs: DataFrame, a_path: str, b_path: str, keep_groups: bool = False) -> DataFrame:
    """``aligned`` texts with what the whole corpus says about their links.

    Adds ``n_links``; ``n_best``, links whose pair is the most frequent one of
    its B id, ties included; and ``count_sum``, how often the pairs of all
    links occur in the corpus. Rows may repeat; each counts.

    Frequent pairs, never more than ``FREQUENT_PAIRS``, are sent to every task.
    Any others, whose number grows with the corpus, are joined with the stored counts.
    """
    b_size = SentencePieceProcessor(model_file=b_path).get_piece_size()
    texts = stored(aligned(docs, a_path, b_path, keep_groups).withColumn("row", F.monotonically_increasing_id()))
    counts = stored(pair_counts(texts, b_size))
    frequent = F.broadcast(most_frequent(counts, FREQUENT_PAIRS))
    links = texts.select("row", F.explode("links").alias("pair"))
    known = links.join(frequent, "pair").union(links.join(frequent, "pair", "left_anti").join(counts, "pair").select("pair", "row", "n", "best"))
    sums = known.groupBy("row").agg(F.count("*").alias("n_links"), F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    found = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_links", "n_best", "count_sum")]
    return texts.drop("links").join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *found, "groups_sha256", *["groups"] * keep_groups)
