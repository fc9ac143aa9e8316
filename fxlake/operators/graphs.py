"""Currency graphs per date: connected components, fewest-hop conversion paths
and profitable conversion cycles.

Each date's graph has the currencies quoted that day as nodes and the
consensus rates as edges, so it is bounded by the currency master (tens of
nodes) while the number of dates grows with history. Components and paths are
iterative DataFrame joins over all dates at once; each round is checkpointed
to cut the lineage, and the number of rounds is bounded by the graph
diameter. Cycle detection is a per-date grouped pandas step, because a
negative-cycle search needs as many relaxation rounds as there are nodes and
one date's edge list is small by the bound above.
"""

from __future__ import annotations

import math
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.session import ship_package


def _stable(df: DataFrame) -> DataFrame:
    """Materialise one round to the session's checkpoint folder, cutting the lineage."""
    return df.checkpoint(eager=True)


def quoted_edges(consensus_rows: DataFrame) -> DataFrame:
    """Directed quoted edges (date, src, dst, rate)."""
    return consensus_rows.select(
        "date", F.col("base").alias("src"), F.col("quote").alias("dst"), F.col("consensus_rate").alias("rate")
    )


def conversion_edges(consensus_rows: DataFrame) -> DataFrame:
    """Quoted edges plus the inverse of every edge whose reverse direction is not quoted itself."""
    quoted = quoted_edges(consensus_rows).where(F.col("src") != F.col("dst"))
    reverse = quoted.select("date", F.col("dst").alias("src"), F.col("src").alias("dst"), (1 / F.col("rate")).alias("rate"))
    inverse_only = reverse.join(quoted.select("date", "src", "dst"), ["date", "src", "dst"], "left_anti")
    return quoted.unionByName(inverse_only)


def components(consensus_rows: DataFrame) -> DataFrame:
    """Per date, each currency's component (smallest code linked to it) and the component size."""
    edges = quoted_edges(consensus_rows).select("date", "src", "dst")
    links = edges.unionByName(edges.select("date", F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    links = _stable(links)
    labels = _stable(links.select("date", F.col("src").alias("currency")).distinct().withColumn("component", F.col("currency")))
    while True:
        offered = labels.join(links, (labels["date"] == links["date"]) & (labels["currency"] == links["src"])).select(
            labels["date"], F.col("dst").alias("currency"), F.col("component").alias("offer")
        )
        best = offered.groupBy("date", "currency").agg(F.min("offer").alias("offer"))
        updated = labels.join(best, ["date", "currency"], "left").select(
            "date", "currency", F.least("component", "offer").alias("component"),
            (F.col("offer") < F.col("component")).alias("_changed"),
        )
        updated = _stable(updated)
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("date", "component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["date", "component"]).select("date", "currency", "component", "component_size")


def conversion_paths(consensus_rows: DataFrame) -> DataFrame:
    """Per date and ordered pair, the fewest-hop path, its least list of intermediate codes and its rate.

    Breadth-first over all dates at once: each round extends the newest
    paths by one edge and keeps, for pairs not reached before, the
    lexicographically least list of intermediates. A least list at one length
    extends to a least list at the next, so keeping one path per pair is exact.
    """
    edges = _stable(conversion_edges(consensus_rows))
    frontier = edges.select(
        "date", F.col("src").alias("from_ccy"), F.col("dst").alias("to_ccy"), F.lit(1).alias("hops"),
        F.array().cast("array<string>").alias("via"), F.col("rate").alias("path_rate"),
    )
    frontier = _stable(frontier)
    reached = frontier
    for hop in count(2):
        step = frontier.join(
            edges.select("date", F.col("src").alias("to_ccy"), F.col("dst").alias("next"), F.col("rate").alias("edge_rate")),
            ["date", "to_ccy"],
        ).where(F.col("next") != F.col("from_ccy"))
        candidates = step.select(
            "date", "from_ccy", F.col("next").alias("to_ccy"),
            F.concat("via", F.array("to_ccy")).alias("via"), (F.col("path_rate") * F.col("edge_rate")).alias("path_rate"),
        )
        fresh = candidates.join(reached.select("date", "from_ccy", "to_ccy"), ["date", "from_ccy", "to_ccy"], "left_anti")
        best = fresh.groupBy("date", "from_ccy", "to_ccy").agg(F.min(F.struct("via", "path_rate")).alias("_b"))
        frontier = _stable(best.select(
            "date", "from_ccy", "to_ccy", F.lit(hop).alias("hops"), F.col("_b.via").alias("via"),
            F.col("_b.path_rate").alias("path_rate"),
        ))
        if frontier.limit(1).count() == 0:
            break
        # Every part is already checkpointed, so the union's lineage stays one level deep.
        reached = reached.unionByName(frontier)
    return reached


def _has_profitable_cycle(pdf: pd.DataFrame, fee: float) -> pd.DataFrame:
    import numpy as np

    nodes = sorted(set(pdf["src"]).union(pdf["dst"]))
    index = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    best = np.full((n, n), -np.inf)
    weights = np.log(pdf["rate"].to_numpy(dtype=float) * (1.0 - fee))
    for s, d, w in zip(pdf["src"], pdf["dst"], weights):
        i, j = index[s], index[d]
        best[i, j] = max(best[i, j], w)
    # Max-plus closure: best[i, j] becomes the largest log-product of a walk i -> j.
    for k in range(n):
        best = np.maximum(best, best[:, k:k + 1] + best[k:k + 1, :])
    cycle = bool(n and np.any(np.diag(best) > 1e-12))
    return pd.DataFrame({
        "date": [pdf["date"].iloc[0]], "currencies": [n], "edges": [len(pdf)], "has_cycle": [cycle],
    })


def arbitrage_dates(consensus_rows: DataFrame, fee: float = 0.001) -> DataFrame:
    """Per date: currencies, quoted edges, and whether a directed cycle pays after the fee."""
    if not (0 <= fee < 1) or math.isnan(fee):
        raise ValueError("fee must lie in [0, 1)")
    ship_package(consensus_rows.sparkSession)
    edges = quoted_edges(consensus_rows)
    return edges.groupBy("date").applyInPandas(
        lambda pdf: _has_profitable_cycle(pdf, fee),
        schema="date date, currencies bigint, edges bigint, has_cycle boolean",
    )
