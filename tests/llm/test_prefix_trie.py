from __future__ import annotations

import random
from collections import defaultdict

import pytest

from clinical_lake.llm.prefix_trie import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, path string, N int"


def _tree(turns, ids):
    """Every node of the tree by listing all prefixes."""
    held = defaultdict(list)
    for conv_id, turn, role, text, *_ in turns:
        held[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(held.get(c, []))) for c in ids}
    members = defaultdict(list)
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members[paths[c][:d]].append(c)
    nodes = {}
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        nodes[convs[0], len(path)] = (
            members[path[:-1]][0] if path else None,
            len(convs),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p for q in members if q) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            sorted(c for c in convs if len(paths[c]) == len(path)),
        )
    return nodes


def _got(nodes, ends):
    ending = defaultdict(list)
    for r in ends.collect():
        ending[bytes(r.ends)].append(r.conv_id)
    rows = nodes.collect()
    found = {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, sorted(ending[bytes(r.ends)]) if r.ends else [])
        for r in rows
    }
    assert len(found) == len(rows)
    return found


# Chat turns made up for the test.
def _made_up(rng):
    texts = ["hi", "", None, "été", "what now?", "x" * 50]
    turns = []
    for c in range(60):
        first = [("user", t) for t in texts[:4]] if c % 3 == 0 else []  # a third share a long beginning
        own = [(rng.choice(["user", "bot", None]), rng.choice(texts)) for _ in range(rng.randint(0, 4))]
        turns += [(c, i or None, role, text, "p", 1) for i, (role, text) in enumerate(first + own)]
    return turns


@pytest.mark.parametrize("most_turns", [1, 12, None])
def test_nodes_equal_a_listing_of_all_prefixes(spark, most_turns):
    turns = _made_up(random.Random(1))
    ids = list(range(62))  # some have no turns
    conversations = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    got = _got(*prefix_tree(spark.createDataFrame(turns, TURNS), conversations, most_turns=most_turns))
    assert got == _tree(turns, ids)


def test_repeated_turns_stay_and_unnamed_ones_do_not_count(spark):
    turns = [(7, 1, "user", "a", "", 1), (7, 1, "user", "a", "", 1), (None, 1, "user", "lost", "", 1)]
    got = _got(*prefix_tree(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(7,)], "conv_id long")))
    assert got == _tree(turns[:2], [7]) and (7, 2) in got


def test_without_conversations_there_is_no_node(spark):
    nodes, ends = prefix_tree(spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv_id long"))
    assert nodes.count() == 0 and ends.count() == 0
