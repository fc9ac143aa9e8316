"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.texts import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node with an edge.

    ``edges`` has columns ``a`` and ``b`` in any order; edges of a node with
    itself are ignored. Each turn first moves every node's larger neighbours to
    its smallest neighbour, then its smaller ones, which halves long chains
    until every component is a star around its smallest node. Minima are
    formed before each shuffle, so a hub with very many neighbours is no large
    group; the turns end when nothing moves. Edges are merged, never broadcast:
    a small file can hold very many of them.
    """
    current = stored(_down(edges.select("a", "b")))
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = _down(both.join(least.hint("merge"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least.hint("merge"), "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e")).select("e.a", F.col("e.least").alias("b"))
        following = stored(_down(small))
        if _same(current, following):
            return following.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                following.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        current = following


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _same(x: DataFrame, y: DataFrame) -> bool:
    mark = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
    return mark(x) == mark(y)
