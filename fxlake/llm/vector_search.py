"""Exact search for the highest inner products, in three phases with one threshold for all parts.

Each vector is cut into parts of a few dimensions, and a score is the sum of
its parts. First, every part lists its best candidates; their full scores give
a cutoff that at least k candidates reach. A candidate whose parts all stay
below the cutoff divided by the number of parts can't reach it, so next only
the others are collected, and last their missing parts are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.texts import stored
from fxlake.session import ship_package

PARTS = 4
BLOCK = 4096
EXACT = 2**53  # up to here doubles hold every whole number


def whole_numbers(vectors: DataFrame, column: str, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``, each component as floor(scale * x).

    Rows without an id, and vectors that are null or hold a null or non-finite
    component, are left out.
    """
    value = lambda x: x.cast("double")
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) < float("inf")))
    return (
        vectors.filter(F.col("vec_id").isNotNull() & F.col(column).isNotNull() & finite)
        .select("vec_id", F.transform(column, lambda x: F.floor(value(x) * scale)).alias("v"))
    )


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _products(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """All inner products of two sets of vectors, by the faster arithmetic wherever that is exact."""
    if float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * max(1, q.shape[1]) < EXACT:
        return (q.astype(float) @ c.T.astype(float)).astype(np.int64)
    return q @ c.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _compare(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best candidates of one block for each query of one block.

    A query without a cutoff gets the best of what its parts list; one with a
    cutoff gets the best of all candidates that can reach it.
    """
    out: list[tuple[int, int, int, int]] = []
    ids = candidates["vec_id"].to_numpy()
    size = max(map(len, [*queries["v"], *candidates["v"]]), default=0)
    c = _matrix(candidates["v"], size)
    for at in range(0, len(queries) if len(ids) else 0, 256):
        some = queries.iloc[at : at + 256]
        q = _matrix(some["v"], size)
        parts = np.stack([_products(q[:, d], c[:, d]) for d in np.array_split(np.arange(size), PARTS)])
        for i, (query, own, cutoff) in enumerate(zip(some["query"], some["vec_id"], some["cutoff"])):
            others = np.flatnonzero(ids != own)
            if pd.isna(cutoff):
                chosen = np.unique(np.concatenate([others[_best(part[others], ids[others], k)] for part in parts[:, i]]))
            else:
                chosen = others[parts[:, i, others].max(0) * PARTS >= int(cutoff)]
            scores = parts[:, i, chosen].sum(0)
            if not pd.isna(cutoff):
                chosen, scores = chosen[scores >= int(cutoff)], scores[scores >= int(cutoff)]
            best = _best(scores, ids[chosen], k)
            out += [(query, own, int(x), int(s)) for x, s in zip(ids[chosen][best], scores[best])]
    return pd.DataFrame(out, columns=["query", "query_id", "vec_id", "score"]).astype("int64")


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, by (``rank``, ``vec_id``, ``score``).

    Both tables hold ``vec_id`` and ``v``, an array of whole numbers; see
    ``whole_numbers``. A query never finds its own id. With fewer than ``k``
    other vectors all are returned; ties go to the smaller id. A shorter
    vector counts as zero in its missing components. Scores must fit a long.

    Rows that repeat both id and vector count once, in either table. An id
    with several vectors is a query, and a possible neighbour, with each.

    Blocks of queries meet blocks of vectors, so each task holds two blocks
    whatever the number of either, and sends on at most ``k`` rows a query.
    """
    ship_package(vectors.sparkSession)
    queries, vectors = stored(queries.select("vec_id", "v").distinct().withColumn("query", F.monotonically_increasing_id())), stored(vectors.select("vec_id", "v").distinct())
    n_queries, n_vectors = (max(1, -(-df.count() // BLOCK)) for df in (queries, vectors))

    def blocks(df: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<bigint>")))

    keys = ["query_block", "vector_block"]
    candidates = blocks(vectors, "vector_block", n_vectors, "query_block", n_queries).groupBy(*keys)

    def best(asked: DataFrame) -> DataFrame:
        def compare(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
            return _compare(q, c, k)

        grouped = blocks(asked, "query_block", n_queries, "vector_block", n_vectors).groupBy(*keys)
        return _ranked(grouped.cogroup(candidates).applyInPandas(compare, "query long, query_id long, vec_id long, score long"), k)

    listed = best(queries.withColumn("cutoff", F.lit(None).cast("string")))
    cutoffs = listed.filter(F.col("rank") == k).select("query", F.col("score").cast("string").alias("cutoff"))
    return best(queries.join(cutoffs, "query", "left")).select("query_id", "rank", "vec_id", "score")
