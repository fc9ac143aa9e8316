"""Prefix trie of conversations: which of them start alike, and what a shared start saves.

A node is a distinct sequence of first turns. Its key is a running hash of
those turns, so nodes form by grouping and no sequence is ever compared.
Along a conversation, nodes with equal members and the same smallest one form
a chain; a chain's sums come from running totals, however long it is.

Totals of subtrees travel from the leaves to the root by time-forward
processing. Chains are sorted from the deepest to the highest, and each
sends its total ahead to its parent through a priority queue that spills to
disk. Subtrees of at most ``SHARD`` conversations do this side by side, each
whole in one shard; the few chains above them then receive the totals of the
shards' roots in the same way.
"""

from __future__ import annotations

import heapq
import os
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.texts import stored
from fxlake.session import ship_package

SHARD = 10_000  # most conversations of a subtree that stays in one task
BLOCK = 10_000  # most turns of a conversation that are added up in one group
KEY = ["depth", "hi", "lo"]


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``room`` in memory and the rest as sorted runs on disk.

    Runs are nameless files in the folders that Spark gives its tasks for
    spilling, and vanish with the task.
    """

    def __init__(self, room: int = 500_000):
        self.room, self.heap, self.runs = room, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.room:
            file = tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
            self.heap.sort()
            for start in range(0, len(self.heap), 1000):
                pickle.dump(self.heap[start : start + 1000], file)
            size = file.tell()
            file.seek(0)
            self.heap = []
            self._next(self._read(file, size))

    @staticmethod
    def _read(file, size: int) -> Iterator[tuple]:
        with file:
            while file.tell() < size:
                yield from pickle.load(file)

    def _next(self, run: Iterator[tuple]) -> None:
        for item in run:
            heapq.heappush(self.runs, (item, id(run), run))
            break

    def take(self, address: tuple) -> Iterator[tuple]:
        """Remove and return all items that start with ``address``, which must be the smallest ones."""
        size = len(address)
        while self.heap and self.heap[0][:size] == address:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][:size] == address:
            item, _, run = heapq.heappop(self.runs)
            self._next(run)
            yield item


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``children``, ``leaves`` and ``below`` (saved characters of all subtrees) to chains sorted deepest first."""
    queue = SpillingQueue()
    for batch in batches:
        rows = zip(*[batch[name].to_pylist() for name in (
            "bottom", "hi", "lo", "top", "parent_hi", "parent_lo", "own", "is_root", "root_children", "root_leaves", "root_saved")])
        found = []
        for bottom, hi, lo, top, parent_hi, parent_lo, own, is_root, children, leaves, below in rows:
            for *_, its_leaves, its_saved in queue.take((-bottom, hi, lo)):
                children, leaves, below = children + 1, leaves + its_leaves, below + its_saved
            leaves = leaves or 1
            if not is_root:
                queue.push((1 - top, parent_hi, parent_lo, leaves, own + below))
            found.append((children, leaves, below))
        columns = [pa.array(column, pa.int64()) for column in (zip(*found) if found else [[]] * 3)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "children", "leaves", "below"])


def _totals(chains: DataFrame) -> DataFrame:
    fields = ", ".join(f"{name} {kind}" for name, kind in chains.dtypes)
    return chains.mapInArrow(_pass_up, f"{fields}, children long, leaves long, below long")


def numbered(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``role`` and ``text`` of every turn.

    Turns are ordered by ``turn``, null first, then by role and text. Null
    roles and texts become empty; repeated rows are turns of their own. A
    conversation may be longer than a task can hold: turns are sorted as one
    table, and each part of it is numbered on from where the one before ends.
    """
    words = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    rows = turns.select("conv_id", "turn", *words, F.monotonically_increasing_id().alias("row"))
    in_order = stored(
        rows.orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text", "row")
        .select("conv_id", "role", "text", F.monotonically_increasing_id().alias("at"))
    ).withColumn("part", F.shiftright("at", 33))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("part")) - F.col("n")
    parts = in_order.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    parts = parts.select("conv_id", "part", (before - F.col("first") + 1).alias("shift"))
    return in_order.join(parts, ["conv_id", "part"]).select("conv_id", (F.col("at") + F.col("shift")).alias("position"), "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """The node that each turn leads to: ``depth``, running hashes ``hi`` and ``lo``, those of its parent, and characters so far."""
    step = lambda seed: F.xxhash64(F.lit(seed), "position", "role", "text")
    steps = stored(turns.select(
        "conv_id", "position", F.floor(F.col("position") / BLOCK).alias("block"),
        F.length("text").cast("long").alias("chars"), step(1).alias("hi_step"), step(2).alias("lo_step"),
    ))
    sums = lambda: {"chars_sum": F.sum("chars"), "hi_sum": F.bit_xor("hi_step"), "lo_sum": F.bit_xor("lo_step")}
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = steps.groupBy("conv_id", "block").agg(*[c.alias(name) for name, c in sums().items()])
    blocks = blocks.select(
        "conv_id", "block", F.coalesce(F.sum("chars_sum").over(earlier), F.lit(0)).alias("chars_before"),
        *[F.coalesce(F.bit_xor(f"{name}_sum").over(earlier), F.lit(0)).alias(f"{name}_before") for name in ("hi", "lo")],
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    running = steps.select("*", *[c.over(so_far).alias(name) for name, c in sums().items()]).join(blocks, ["conv_id", "block"])
    whole = lambda name: F.col(f"{name}_sum").bitwiseXOR(F.col(f"{name}_before"))
    return running.select(
        "conv_id", F.col("position").alias("depth"), whole("hi").alias("hi"), whole("lo").alias("lo"),
        whole("hi").bitwiseXOR(F.col("hi_step")).alias("parent_hi"), whole("lo").bitwiseXOR(F.col("lo_step")).alias("parent_lo"),
        "chars", (F.col("chars_sum") + F.col("chars_before")).alias("chars_so_far"),
    )


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of each node as pieces of text, so a node with very many ids becomes few rows."""
    for batch in batches:
        pieces: dict[tuple, list] = {}
        for *key, conv_id in zip(*[column.to_pylist() for column in batch.columns]):
            pieces.setdefault(tuple(key), []).append(conv_id)
        columns = [*zip(*pieces), [ids[0] for ids in pieces.values()], [",".join(map(str, ids)) for ids in pieces.values()]]
        if pieces:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*KEY, "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, read piece by piece."""
    import hashlib

    key, digest = None, None
    for batch in batches:
        done = []
        for *node, ids in zip(*[batch[name].to_pylist() for name in (*KEY, "ids")]):
            if node == key:
                digest.update(b"," + ids.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = node, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*KEY, "ends_sha256"])
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*key, digest.hexdigest())], [*KEY, "ends_sha256"])


def _ends(nodes_of: DataFrame) -> DataFrame:
    """For each node where conversations end, the digest of their ids in ascending order."""
    last = nodes_of.groupBy("conv_id").agg(F.max("depth").alias("depth"), *[F.max_by(name, "depth").alias(name) for name in ("hi", "lo")])
    pieces = (
        last.select(*KEY, "conv_id").orderBy(*KEY, "conv_id")
        .mapInArrow(_joined_ids, "depth long, hi long, lo long, first long, ids string")
    )
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(_hashed_ids, "depth long, hi long, lo long, ends_sha256 string")


def _chains(nodes: DataFrame) -> DataFrame:
    """Runs of nodes with the same members: where they start and end, and what they save themselves."""
    at_top = lambda value: F.min_by(value, "depth")
    own = (F.col("n_convs") - 1) * (F.max("chars_so_far") - at_top(F.col("chars_so_far") - F.col("chars")))
    return nodes.groupBy("conv_id", "n_convs").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.max_by("hi", "depth").alias("hi"), F.max_by("lo", "depth").alias("lo"),
        at_top("parent_hi").alias("parent_hi"), at_top("parent_lo").alias("parent_lo"),
        F.max("chars_so_far").alias("chars_at_bottom"), own.alias("own"),
    )


def _with_parents(chains: DataFrame, parents: DataFrame) -> DataFrame:
    parents = parents.select((F.col("bottom") + 1).alias("top"), F.col("hi").alias("parent_hi"), F.col("lo").alias("parent_lo"), F.col("conv_id").alias("parent_conv_id"))
    return chains.join(parents, ["top", "parent_hi", "parent_lo"], "left").select(*chains.columns, "parent_conv_id")


def trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row per node of the trie over the ``numbered`` turns of whole-number ``conv_id``.

    ``conversations`` may list all ``conv_id``, so that those without turns
    are members of the root. Returns ``conv_id``, the smallest member;
    ``depth``; ``parent_conv_id``, null for the root; ``n_convs``, members;
    ``n_children``; ``n_leaves`` in the subtree; ``saved_tokens``, the
    characters that need no second reading when each node of the subtree is
    read once for all its members; and ``ends_sha256`` of the ids of members
    that end here, in ascending order and joined by commas. Without any
    conversation there is no node.
    """
    ship_package(turns.sparkSession)
    zero = lambda *names: [F.lit(0).cast("long").alias(name) for name in names]
    conversations = turns if conversations is None else conversations
    roots = conversations.select("conv_id").distinct().select("conv_id", *zero("depth", "hi", "lo", "parent_hi", "parent_lo", "chars", "chars_so_far"))
    nodes_of = stored(_prefixes(turns).union(roots))
    nodes = stored(nodes_of.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.min(name).alias(name) for name in ("parent_hi", "parent_lo", "chars", "chars_so_far")],
    ))
    chains = stored(_chains(nodes))

    # A subtree that fits a shard hangs below a larger node, or is the whole trie.
    above = nodes.filter(F.col("n_convs") > shard).select(*KEY)
    above = stored(above.union(turns.sparkSession.range(1).select(F.lit(-1).cast("long"), *zero("hi", "lo"))))
    parent = [(F.col("depth") + 1).alias("depth"), F.col("hi").alias("parent_hi"), F.col("lo").alias("parent_lo")]
    shard_of = (
        nodes_of.join(above.select(*parent), ["depth", "parent_hi", "parent_lo"], "left_semi").join(above, KEY, "left_anti")
        .select("conv_id", F.col("depth").alias("root_depth"), F.col("hi").alias("root_hi"), F.col("lo").alias("root_lo"))
    )
    from_roots = ["root_children", "root_leaves", "root_saved"]
    deepest_first = [F.desc("bottom"), "hi", "lo"]
    small = (
        chains.filter(F.col("n_convs") <= shard).join(shard_of, "conv_id")
        .repartition("root_hi", "root_lo").sortWithinPartitions(*deepest_first)
        .select(*chains.columns, (F.col("top") == F.col("root_depth")).alias("is_root"), *zero(*from_roots))
    )
    small = stored(_totals(small))
    received = small.filter("is_root").groupBy((F.col("top") - 1).alias("bottom"), F.col("parent_hi").alias("hi"), F.col("parent_lo").alias("lo")).agg(
        F.count("*").alias("root_children"), F.sum("leaves").alias("root_leaves"), F.sum(F.col("own") + F.col("below")).alias("root_saved"))
    # Every node up here has more members than a shard holds, so there are fewer of them than turns / SHARD.
    large = (
        chains.filter(F.col("n_convs") > shard).join(received, ["bottom", "hi", "lo"], "left")
        .select(*chains.columns, (F.col("top") == 0).alias("is_root"), *[F.coalesce(name, F.lit(0)).alias(name) for name in from_roots])
        .repartition(1).sortWithinPartitions(*deepest_first)
    )
    large = stored(_totals(large))

    # Only a large node can have very many children, and those are looked up in the small table of large nodes.
    known = _with_parents(small.filter("not is_root"), small).union(_with_parents(small.filter("is_root").union(large), large))
    blocks = F.explode(F.sequence(F.floor(F.col("top") / BLOCK), F.floor(F.col("bottom") / BLOCK))).alias("block")
    known = known.select("conv_id", "n_convs", blocks, "top", "bottom", "chars_at_bottom", "children", "leaves", "below", "parent_conv_id")
    at = lambda edge: F.col("depth") == F.col(edge)
    rest = F.col("chars_at_bottom") - F.col("chars_so_far") + F.col("chars")
    return (
        nodes.withColumn("block", F.floor(F.col("depth") / BLOCK)).join(known, ["conv_id", "n_convs", "block"]).join(_ends(nodes_of), KEY, "left")
        .select(
            "conv_id", "depth", F.when(at("top"), F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
            F.when(at("bottom"), F.col("children")).otherwise(1).alias("n_children"), F.col("leaves").alias("n_leaves"),
            ((F.col("n_convs") - 1) * rest + F.col("below")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
