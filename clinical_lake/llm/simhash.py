"""Near-duplicates by SimHash fingerprints that differ in few bits.

A 64-bit fingerprint is eight bytes at fixed positions. Two fingerprints that differ in
at most three bits share at least five of those bytes, and so at least three in the
first or in the second half. The inverted index therefore lists fingerprints under every
three positional bytes of one half. Within a list, pairs are tallied by shared bytes,
those with five or more are kept, and their bits are compared. A list yields links that
connect its near-duplicates, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinical_lake.llm.frames import utf8_texts
from clinical_lake.operators.components import connected_components
from clinical_lake.operators.materialize import materialize

SEED = 42
POSITIONS = tuple(c for half in (range(4), range(4, 8)) for c in combinations(half, 3))
# A list longer than this is split by further shared bytes before pairs are compared.
SPLIT_ABOVE = 2_000
HASHES_AT_ONCE = 1 << 18
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def simhash(text: bytes, words_per_shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half of the shingle hashes.

    A-Z is lower-cased and words are separated by ASCII white space. Repeated shingles
    count each time. A text with fewer words than a shingle has is one shingle; without
    words the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + words_per_shingle]), SEED) for i in range(start, min(n, start + HASHES_AT_ONCE))),
            np.uint64,
        )
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprint(words_per_shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([simhash(t.as_py(), words_per_shingle) for t in batch.column("text")], np.uint64)
            others = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(marks.view(np.int64))], names=[*others, "simhash"])

    return run


def fingerprints(docs: DataFrame, words_per_shingle: int = 3, keyed: bool = False) -> DataFrame:
    """(doc_id, simhash) for each row of `docs`; the fingerprint is a signed long with the same bits."""
    return utf8_texts(docs, keyed).mapInArrow(_fingerprint(words_per_shingle), f"doc_id long, {'text_key binary, ' if keyed else ''}simhash long")


class _Forest:
    """Keeps only links between groups that are not connected yet."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (up := self.parent.get(x, x)) != x:
            self.parent[x] = self.parent.get(up, up)
            x = up
        return x

    def add(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[b] = a
        return a != b


def _close(x: np.ndarray, y: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether fingerprints x and y reach the least number of shared bytes and then differ in at most `max_bits`."""
    differing = x ^ y
    shared = (np.ascontiguousarray(differing).view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    close = shared >= 8 - max_bits
    close[close] = np.bitwise_count(differing[close]) <= max_bits
    return close


def links_in_lists(lists: np.ndarray, marks: np.ndarray, nodes: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links (node, node) that connect all near-duplicates within each run of equal values in `lists`."""
    starts = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]]) if len(lists) else np.array([], int)
    lengths = np.diff(np.r_[starts, len(lists)])
    forest = _Forest()
    for start, length in zip(starts[lengths > SPLIT_ABOVE], lengths[lengths > SPLIT_ABOVE]):
        yield from _links_in_long_list(marks[start : start + length], nodes[start : start + length], max_bits, forest)
    short = np.repeat(lengths <= SPLIT_ABOVE, lengths)
    lists, marks, nodes = lists[short], marks[short], nodes[short]
    yield from _links_by_distance(lists, marks, nodes, max_bits, forest)


def _links_by_distance(lists, marks, nodes, max_bits: int, forest: _Forest) -> Iterator[tuple[int, int]]:
    """Compare each row with the next, then with the one after that, while lists are long enough."""
    at = np.arange(len(lists))
    step = 1
    while len(at := at[at < len(lists) - step]) and len(at := at[lists[at] == lists[at + step]]):
        for i in at[_close(marks[at], marks[at + step], max_bits)].tolist():
            pair = int(nodes[i]), int(nodes[i + step])
            if forest.add(*pair):
                yield pair
        step += 1


def _links_in_long_list(marks, nodes, max_bits: int, forest: _Forest) -> Iterator[tuple[int, int]]:
    """The same for one long list, split by every five positional bytes that a pair may share."""
    as_bytes = np.ascontiguousarray(marks).view(np.uint8).reshape(-1, 8)
    for positions in combinations(range(8), 8 - max_bits):
        key = np.zeros(len(marks), np.uint64)
        for p in positions:
            key = (key << np.uint64(8)) | as_bytes[:, p]
        order = np.argsort(key, kind="stable")
        yield from _links_by_distance(key[order], marks[order], nodes[order], max_bits, forest)


def _link_batches(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            now = [batch.column(n).to_numpy(zero_copy_only=False) for n in ("list", "simhash", "node")]
            held = now if held is None else [np.concatenate(x) for x in zip(held, now)]
            last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if last:  # the last list may go on in the next batch
                yield _links_batch([x[:last] for x in held], max_bits)
                held = [x[last:] for x in held]
        if held is not None:
            yield _links_batch(held, max_bits)

    return run


def _links_batch(held: list[np.ndarray], max_bits: int) -> pa.RecordBatch:
    lists, marks, nodes = held
    found = np.array(list(links_in_lists(lists, marks.view(np.uint64), nodes, max_bits)), np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], schema=LINKS)


def _byte(position: int):
    return F.shiftrightunsigned("simhash", 8 * position).bitwiseAND(F.lit(255))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3, keyed: bool = False) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of `docs` (doc_id, text).

    Fingerprints with at most `max_bits` (0 to 3) differing bits are linked; component_id
    is the smallest doc_id reachable over links. A null text is empty, and texts without
    words share the fingerprint zero. Repeated rows get the same component. A null id
    belongs to the component of its fingerprint, which is null if no id is known. `keyed`
    adds text_key, for rows that share an id, and component_mark, the smallest fingerprint of
    the component, which tells components apart that share their smallest id.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees shared bytes for 0 to 3 differing bits")
    marks = materialize(fingerprints(docs, words_per_shingle, keyed))
    distinct = materialize(marks.groupBy("simhash").agg(F.min("doc_id").alias("smallest_id")))
    keys = [
        sum((_byte(p) * F.lit(1 << 8 * i) for i, p in enumerate(c)), F.lit(n << 24)).cast("long")
        for n, c in enumerate(POSITIONS)
    ]
    listed = distinct.select(F.explode(F.array(*keys)).alias("list"), "simhash", F.col("simhash").alias("node"))
    links = listed.repartition("list").sortWithinPartitions("list").mapInArrow(_link_batches(max_bits), "a long, b long")
    reached = materialize(connected_components(links, "a", "b"))
    linked = distinct.join(reached, F.col("simhash") == F.col("node"), "left")
    linked = materialize(linked.select("simhash", "smallest_id", F.coalesce("component", "simhash").alias("component_mark")))
    ids = materialize(linked.groupBy("component_mark").agg(F.min("smallest_id").alias("component_id")))
    named = linked.join(ids, "component_mark").select("simhash", "component_id", "component_mark")
    return marks.join(materialize(named), "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id", *(["text_key", "component_mark"] if keyed else [])
    )
