"""Prefix tree of conversations, built as burst tries.

A conversation is the sequence of its turn ids. Equal sequences are merged first, so copies cost
nothing later. Containers hold the sequences below a trie head; one that is too large bursts:
its head moves past the turns that all of its sequences share, and the next turn id deals them
into new containers. The rest are sorted and swept into nodes, each by one task. A container that
burst gets its nodes from the totals of the containers below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinical_lake.llm.frames import batches_of, pick
from clinical_lake.operators.materialize import materialize

# A turn in a sequence: 16 bytes of digest and the length of its text in 4 bytes.
UNIT = 20
# Turns that a container may hold: about 20 MB of sequences.
CONTAINER_TURNS = 1_000_000

NODES = pa.schema(
    [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
     ("n_leaves", pa.int64()), ("saved_bytes", pa.int64()), ("ends", pa.binary()), ("above", pa.binary())]
)
NODES_DDL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends binary, above binary"
)


def sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, path): each conversation as the joined units of its turns, in order."""
    text = lambda c: F.coalesce(F.col(c).cast("binary"), F.lit(b""))
    size = F.lpad(F.hex(F.octet_length(text("text"))), 8, "0")
    unit = F.concat(F.md5(F.concat(F.md5(text("role")), F.md5(text("text")))), size)
    units = pick(turns, "conv_id", "turn", "role", "text").select(F.col("conv_id").cast("long"), "turn", F.unhex(unit).alias("unit"))
    every = units.select("conv_id", F.struct("turn", "unit").alias("t")).unionByName(
        pick(conversations, "conv_id").select(F.col("conv_id").cast("long"), F.lit(None).alias("t"))
    )
    listed = every.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    return listed.select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["unit"])), "")).alias("path"))


class _Node:
    """An open node; `waiting` holds its closed children, whose rows still need its smallest member."""

    __slots__ = ("depth", "size", "conv_id", "n", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, depth: int, size: int):
        self.depth, self.size, self.conv_id, self.ends = depth, size, None, None
        self.n = self.children = self.leaves = self.saved = 0
        self.waiting: list[_Node] = []

    def count(self, n: int, conv_id: int) -> None:
        self.n += n
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)

    def row(self, parent: int | None, above: bytes | None = None) -> tuple:
        return self.conv_id, self.depth, parent, self.n, self.children, self.leaves or 1, self.saved, self.ends, above


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two sequences share."""
    low, high = 0, min(len(a), len(b)) // UNIT
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * UNIT] == b[: middle * UNIT] else (low, middle - 1)
    return low


def _text_bytes(path: bytes, depth: int) -> int:
    """Length of the text of the turn at `depth`; the root has none."""
    return int.from_bytes(path[depth * UNIT - 4 : depth * UNIT], "big") if depth else 0


def _close(stack: list[_Node], keep: int) -> Iterator[tuple]:
    """Close all but the first `keep` nodes; rows come out once the parent's smallest member is known."""
    while len(stack) > keep:
        node = stack.pop()
        node.saved += (node.n - 1) * node.size
        yield from (child.row(node.conv_id) for child in node.waiting)
        node.waiting = []
        if stack:
            up = stack[-1]
            up.waiting.append(node)
            up.count(node.n, node.conv_id)
            up.children += 1
            up.leaves += node.leaves or 1
            up.saved += node.saved


def sweep(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Nodes of containers: rows (head, head_depth, above, parent, path, ends, n, conv_id) by head, then path."""
    for (_, top, above, parent), group in groupby(rows, key=lambda row: row[:4]):
        stack: list[_Node] = []
        last = None
        for *_, path, ends, n, conv_id in group:
            if last is not None:
                yield from _close(stack, shared_turns(last, path) - top + 1)
            stack += [_Node(d, _text_bytes(path, d)) for d in range(top + len(stack), len(path) // UNIT + 1)]
            stack[-1].ends = ends
            stack[-1].count(n, conv_id)
            last = path
        head = stack[0]
        yield from _close(stack, 0)
        yield head.row(parent, above)


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))


def _sweep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from batches_of(sweep(_tuples(batches)), NODES)


def _find_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each container the depth up to which all its sequences agree, as its first and last one do."""
    for batch in batches:
        depths = [shared_turns(a, b) for a, b in zip(batch.column("low").to_pylist(), batch.column("high").to_pylist())]
        yield batch.append_column("stem_depth", pa.array(depths, pa.int32()))


def _burst(held: DataFrame, most_turns: int | None) -> tuple[DataFrame, list[DataFrame]]:
    """Burst containers until none holds more than `most_turns`; also returns what burst, level by level."""
    levels: list[DataFrame] = []
    while True:
        sizes = held.where(F.col("level") == len(levels)).groupBy("head", "head_depth", "above", "parent").agg(
            F.sum("n").alias("n"), F.min("conv_id").alias("conv_id"), F.min("path").alias("low"), F.max("path").alias("high"),
            F.sum((F.octet_length("path") / UNIT).cast("long") + 1).alias("turns"),
        )
        if most_turns is None:  # small inputs still give every core some containers
            total = sizes.agg(F.sum("turns").alias("n")).first()["n"] or 0
            most_turns = min(CONTAINER_TURNS, total // (4 * held.sparkSession.sparkContext.defaultParallelism) + 1)
        large = sizes.where((F.col("turns") > most_turns) & (F.col("low") != F.col("high")))
        kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in large.schema)
        large = materialize(large.mapInArrow(_find_stems, f"{kind}, stem_depth int"))
        if large.isEmpty():
            return held, levels
        levels.append(large)
        joined = held.join(large.select("head", "stem_depth", F.col("conv_id").alias("stem_conv")), "head", "left")
        # The one sequence that ends at the stem belongs to the stem's own node.
        joined = joined.where(F.col("stem_depth").isNull() | (F.octet_length("path") > F.col("stem_depth") * UNIT))
        head_depth = F.col("stem_depth") + 1
        moved = lambda new, old: F.when(F.col("stem_depth").isNotNull(), new).otherwise(F.col(old)).alias(old)
        held = materialize(
            joined.select(
                moved(F.unhex(F.md5(F.substring("path", F.lit(1), head_depth * UNIT))), "head"), moved(head_depth, "head_depth"),
                moved(F.col("head"), "above"), moved(F.col("stem_conv"), "parent"), moved(F.lit(len(levels)), "level"),
                "path", "ends", "n", "conv_id",
            )
        )


def _stem_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes from the head of a burst container to its stem: all have the same members and leaves."""

    def nodes() -> Iterator[tuple]:
        for top, above, parent, stem, path, n, conv_id, children, leaves, saved in _tuples(batches):
            ends = hashlib.md5(path).digest() if len(path) == stem * UNIT else None
            for depth in range(stem, top - 1, -1):
                saved += (n - 1) * _text_bytes(path, depth)
                last, first = depth == stem, depth == top
                yield (
                    conv_id, depth, parent if first else conv_id, n, children if last else 1, leaves, saved,
                    ends if last else None, above if first else None,
                )

    yield from batches_of(nodes(), NODES)


def _stem_nodes(burst: DataFrame, tops: DataFrame) -> DataFrame:
    below = tops.groupBy(F.col("above").alias("head")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_bytes").alias("saved")
    )
    rows = burst.join(below, "head").select(
        "head_depth", "above", "parent", "stem_depth", "low", "n", "conv_id", "children", "leaves", "saved"
    )
    return rows.mapInArrow(_stem_rows, NODES_DDL)


def prefix_tree(turns: DataFrame, conversations: DataFrame, most_turns: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree of all conversation prefixes, and where each conversation ends.

    `turns` has conv_id, turn, role and text; `conversations` lists the ids, with or without turns.
    Turns go by number, null first, and turns of one number by a digest of their content, so that
    repeated rows stay. A null role or text is empty. Turns without a conv_id belong to no
    conversation. A node is a distinct sequence of first turns, from the empty one on. Returns
    its smallest member conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes
    (text bytes that its subtree stores once instead of once per conversation) and ends, which
    joins it to the second frame: (conv_id, ends) for each conversation. `most_turns` bounds a container.

    One conversation's turns are held at once, with 20 bytes each.
    """
    paths = materialize(sequences(turns, conversations))
    ends = F.unhex(F.md5("path"))
    distinct = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    nothing = F.lit(None).cast("binary")
    held = distinct.select(
        F.lit(b"").alias("head"), F.lit(0).alias("head_depth"), nothing.alias("above"), F.lit(None).cast("long").alias("parent"),
        F.lit(0).alias("level"), "path", ends.alias("ends"), "n", "conv_id",
    )
    held, levels = _burst(materialize(held), most_turns)
    rows = held.select("head", "head_depth", "above", "parent", "path", "ends", "n", "conv_id")
    nodes = materialize(rows.repartition("head").sortWithinPartitions("head", "path").mapInArrow(_sweep_batches, NODES_DDL))
    tops = nodes.where("above IS NOT NULL")
    for burst in reversed(levels):
        stems = materialize(_stem_nodes(burst, tops))
        nodes = nodes.unionByName(stems)
        tops = tops.unionByName(stems.where("above IS NOT NULL"))
    return nodes.drop("above"), paths.select("conv_id", ends.alias("ends"))
