"""Currency graph operators against brute force on small made-up days."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import deque

import pytest

from fxlake.operators import consensus, graphs

D1, D2 = dt.date(2025, 1, 6), dt.date(2025, 1, 7)
# Made-up consensus rates: day 1 has a profitable cycle, two components and a
# pair quoted both ways; day 2 is a chain.
EDGES = [
    (D1, "EUR", "USD", 1.10), (D1, "USD", "JPY", 150.0), (D1, "JPY", "EUR", 0.0065),
    (D1, "USD", "EUR", 0.90), (D1, "GBP", "CHF", 1.15), (D1, "EUR", "CAD", 1.5),
    (D2, "AUD", "NZD", 1.1), (D2, "NZD", "SGD", 0.8), (D2, "SGD", "HKD", 5.8), (D2, "EUR", "AUD", 1.6),
]


@pytest.fixture(scope="module")
def cons(spark):
    rows = [(b, q, d, 1, r, r, r) for d, b, q, r in EDGES]
    return spark.createDataFrame(rows, "base string, quote string, date date, providers bigint, consensus_rate double, min_rate double, max_rate double")


def brute_paths(edges):
    """Fewest hops, least intermediate list and rate, by breadth-first search from every node."""
    quoted = {(b, q): r for b, q, r in edges}
    out_edges = dict(quoted)
    for (b, q), r in quoted.items():
        if (q, b) not in quoted:
            out_edges[(q, b)] = 1 / r
    nodes = sorted({n for e in out_edges for n in e})
    result = {}
    for src in nodes:
        best = {src: ([], 1.0, 0)}
        frontier = deque([src])
        while frontier:
            node = frontier.popleft()
            via, rate, hops = best[node]
            for (a, b), r in sorted(out_edges.items()):
                if a != node or b == src:
                    continue
                cand = (via + ([node] if node != src else []), rate * r, hops + 1)
                if b not in best:
                    best[b] = cand
                    frontier.append(b)
                elif best[b][2] == hops + 1 and cand[0] < best[b][0]:
                    best[b] = cand
        for dst, (via, rate, hops) in best.items():
            if dst != src:
                result[(src, dst)] = (hops, via, rate)
    return result


def test_paths_match_brute_force(spark, cons):
    got = {(r.date, r.from_ccy, r.to_ccy): (r.hops, list(r.via), r.path_rate) for r in graphs.conversion_paths(cons).collect()}
    for day in (D1, D2):
        want = brute_paths([(b, q, r) for d, b, q, r in EDGES if d == day])
        mine = {k[1:]: v for k, v in got.items() if k[0] == day}
        assert mine.keys() == want.keys()
        for k, (hops, via, rate) in want.items():
            assert mine[k][0] == hops and mine[k][1] == via and math.isclose(mine[k][2], rate, rel_tol=1e-12), k


def test_components(spark, cons):
    got = {(r.date, r.currency): (r.component, r.component_size) for r in graphs.components(cons).collect()}
    assert got[(D1, "JPY")] == ("CAD", 4) and got[(D1, "GBP")] == ("CHF", 2)
    assert got[(D2, "HKD")] == ("AUD", 5)


def brute_cycle(edges, fee):
    nodes = sorted({n for b, q, _ in edges for n in (b, q)})
    w = {(b, q): r * (1 - fee) for b, q, r in edges}
    for k in range(2, len(nodes) + 1):
        for cyc in itertools.permutations(nodes, k):
            prod = 1.0
            ok = True
            for a, b in zip(cyc, cyc[1:] + cyc[:1]):
                if (a, b) not in w:
                    ok = False
                    break
                prod *= w[(a, b)]
            if ok and prod > 1 + 1e-12:
                return True
    return False


def test_cycles_match_brute_force(spark, cons):
    for fee in (0.0, 0.001, 0.2):
        got = {r.date: r.has_cycle for r in graphs.arbitrage_dates(cons, fee).collect()}
        for day in (D1, D2):
            assert got[day] == brute_cycle([(b, q, r) for d, b, q, r in EDGES if d == day], fee), (day, fee)


def test_triangles(spark, cons):
    rows = consensus.triangular_arbitrage(cons, 0.005).collect()
    assert [(r.a, r.b, r.c) for r in rows] == [("EUR", "USD", "JPY")]
    assert math.isclose(rows[0].product, 1.10 * 150.0 * 0.0065)
