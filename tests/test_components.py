from __future__ import annotations

import random

from clinical_lake.operators import components as CC


def _union_find(edges):
    parent: dict = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            ra, rb = sorted((root(a), root(b)))
            parent[rb] = ra
    return {x: root(x) for x in parent}


def test_random_graph_with_odd_edges(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(7, 7), (None, 3), (4, None), edges[0]] + [(1000, n) for n in range(1001, 1200)]
    got = {r.node: r.component for r in CC.connected_components(spark.createDataFrame(edges, "u long, v long"), "u", "v").collect()}
    assert got == _union_find(edges)


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    rounds = []
    count = CC._fingerprint
    monkeypatch.setattr(CC, "_fingerprint", lambda e: rounds.append(1) or count(e))
    names = list(range(500))
    random.Random(1).shuffle(names)
    chain = spark.createDataFrame(list(zip(names, names[1:])), "u long, v long")
    got = CC.connected_components(chain, "u", "v").collect()
    assert len(got) == 500 and {r.component for r in got} == {0}
    assert len(rounds) <= 14


def test_no_edges(spark):
    assert CC.connected_components(spark.createDataFrame([], "u long, v long"), "u", "v").count() == 0
