"""Connected components against a plain union-find on built graphs."""

from __future__ import annotations

import random

from coinmill.operators.components import component_roots


def _expected(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def _roots(spark, edges):
    rows = component_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    found = {r["node"]: r["root"] for r in rows}
    assert len(found) == len(rows)
    return found | {root: root for root in found.values()}


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(3).shuffle(order)
    chain = list(zip(order, order[1:]))
    assert set(_roots(spark, chain).values()) == {0}


def test_random_graph_with_odd_edges(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges += edges[:20] + [(7, 7), (None, 3), (4, None)]
    assert _roots(spark, edges) == _expected(edges)


def test_no_edges(spark):
    assert _roots(spark, []) == {}
