"""Corpus-wide counts of words and other keys, and the part of them small enough to send everywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLUSH = 400_000


def most_frequent(counts: DataFrame, bound: int, count: str = "n") -> DataFrame:
    """The rows of ``counts`` with the highest counts, never more than ``bound``.

    The cut is between two counts: how many rows have each count is a small
    table, and all rows from the lowest count that still fits are kept. Ties
    therefore stay together, and no rows are sorted.
    """
    sizes = counts.groupBy(F.col(count).alias("c")).agg(F.count("*").alias("rows")).orderBy(F.desc("c"))
    least, total = None, 0
    for row in sizes.toLocalIterator():
        total += row["rows"]
        if total > bound:
            break
        least = row["c"]
    return counts.filter(F.lit(False) if least is None else F.col(count) >= least)
