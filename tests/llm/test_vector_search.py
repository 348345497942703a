from __future__ import annotations

import math
import random

import numpy as np

from clinical_lake.llm import vector_search as V

VECTORS = "vec_id long, embedding array<float>, row string, label int"


def _brute_force(rows, every, k, scale):
    usable = [
        (i, [math.floor(scale * float(np.float32(x))) for x in v])
        for i, v, *_ in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    result = []
    for at, (query, q) in enumerate(usable):
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for n, (i, v) in enumerate(usable) if n != at)
            result += [(query, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(result)


def _rows():
    rng = random.Random(5)
    near = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(near)], "r", 1) for i in range(900)]
    rows += [(1000 + i, near[0], "r", 1) for i in range(300)]  # equal vectors tie
    rows += [(50, near[1], "r", 1), (50, near[1], "r", 1)]  # ids and whole rows may repeat
    odd = [None, [], [1.0, None], [math.nan], [math.inf, 1.0], [1.5], [0.0] * 9]
    return rows + [(2000 + i, v, "r", 1) for i, v in enumerate(odd)] + [(None, near[0], "r", 1)]


def test_equal_to_scoring_every_pair(spark):
    rows = _rows()
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = V.top_k(vectors, lambda i: i % 25 == 0, k=4, scale=256.0).collect()
    assert sorted(map(tuple, got)) == _brute_force(rows, 25, 4, 256.0)


def test_large_components_are_scored_exactly(spark):
    rows = [(i, [1e8 + 8.0 * i, -1e8], "r", 1) for i in range(9)]
    got = V.top_k(spark.createDataFrame(rows, VECTORS), lambda i: i % 3 == 0, k=2).collect()
    assert sorted(map(tuple, got)) == _brute_force(rows, 3, 2, 1)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0], "r", 1)], VECTORS)
    assert V.top_k(one, lambda i: i % 50 == 0).count() == 0
    assert V.top_k(one.limit(0), lambda i: i % 50 == 0).count() == 0


def test_blocks_below_the_best_scores_are_not_visited(monkeypatch):
    values = np.repeat(np.array([[5.0, 0.0], [1.0, 0.0], [-3.0, 2.0]]), V.BLOCK, axis=0)
    index = V.BlockIndex(np.arange(len(values)), np.arange(len(values)), values)
    visited = []
    score = index._score
    monkeypatch.setattr(index, "_score", lambda block, *rest: (visited.append(int(block)), score(block, *rest)))
    best = index.search(np.array([-1]), np.array([[1.0, 0.0]]), np.array([-np.inf]), 3)
    assert visited == [0] and best == [[(-5, 0), (-5, 1), (-5, 2)]]
