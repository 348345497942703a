"""Removal of long repeated passages, found with suffix arrays.

Every string of `length` bytes belongs to the shard named by its smallest k-byte hash (its
minimizer), so equal strings meet in one shard wherever they occur. Neighbouring strings
with one minimizer travel as one passage. A task joins passages that share a minimizer
into texts of bounded size, sorts their suffixes by induced sorting, and reads runs of
equal strings from the permuted common prefixes.

A first pass counts minimizers and marks the repeated ones in a bitmap of fixed size, so
that passages which cannot repeat stay where they are. The bitmap only ever lets too many
through: the more text, the fuller it gets, and the result is the same.

Copies of a whole passage are settled before sorting: in each input task first, so a
passage in a third of all documents leaves one row per task. A minimizer with very many
different passages is dealt out again under another hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinical_lake.llm.frames import batches_of, utf8_texts
from clinical_lake.llm.suffix_array import permuted_common_prefixes, suffix_array
from clinical_lake.operators.materialize import materialize

LENGTH = 100
MAX_HELD = 200_000  # passages a task remembers to settle copies
SHARD_BYTES = 1 << 19
MAX_PASSAGES = 2_000  # of one minimizer, before it is dealt out again
MAX_COMPARED = 8  # bytes compared around minimizers for each byte of their passages
LAST_SEED = 6
PASSAGES = pa.schema([("shard", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()), ("passage", pa.binary())])
PASSAGE_COLUMNS = "shard long, doc_id long, start long, stop long, passage binary"
CUT = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])
STRINGS_AT_ONCE = 1 << 22
FILTER_BITS = 28


def _k(length: int) -> int:
    return max(8, length * 2 // 5 // 8 * 8)


def _minimizers(text: bytes, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all k-byte strings of a text, and the smallest of them within each `length`-byte string."""
    k = _k(length)
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    hashes = np.full(len(text) - k + 1, 0x9E3779B97F4A7C15 * (2 * seed + 1) & 0xFFFFFFFFFFFFFFFF, np.uint64)
    for at in range(0, k, 8):
        hashes = (hashes ^ words[at : at + len(hashes)]) * np.uint64(0xC2B2AE3D27D4EB4F)
        hashes ^= hashes >> np.uint64(31)
    return hashes, _sliding_minimum(hashes, length - k + 1)


def minimizer_places(text: bytes, length: int) -> np.ndarray:
    """The minimizer at each place of a text where one lies; a string that occurs twice has its minimizer at two places."""
    hashes, smallest = _minimizers(text, length, 0)
    around = np.full(length - _k(length), np.iinfo(np.uint64).max, np.uint64)
    largest = ~_sliding_minimum(np.concatenate([around, ~smallest, around]), length - _k(length) + 1)
    return hashes[hashes == largest].view(np.int64)


def _parts(text: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """Parts of a text, with their offsets, that together hold each `length`-byte string once."""
    for offset in range(0, len(text) - length + 1, STRINGS_AT_ONCE):
        yield offset, text[offset : offset + STRINGS_AT_ONCE + length - 1]


def _sliding_minimum(values: np.ndarray, window: int) -> np.ndarray:
    n = len(values) - window + 1
    padded = np.full(-(-len(values) // window) * window, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[window - 1 : window - 1 + n])


def passages(text: bytes, length: int, seed: int = 0, repeated: np.ndarray | None = None) -> Iterator[tuple[int, int, bytes]]:
    """(shard, start, passage) such that each `length`-byte string of the text lies in exactly one passage.

    With a bitmap of `repeated` minimizers, only passages whose minimizer is marked there.
    """
    for offset, part in _parts(text, length):
        shards = _minimizers(part, length, seed)[1].view(np.int64)
        first = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]])
        stop = np.r_[first[1:], len(shards)] + length - 1
        shards = shards[first]
        if repeated is not None:
            bit = shards & ((1 << FILTER_BITS) - 1)
            marked = (repeated[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
            first, stop, shards = first[marked], stop[marked], shards[marked]
        for a, b, shard in zip(first.tolist(), stop.tolist(), shards.tolist()):
            yield shard, offset + a, part[a:b]


def _place_batches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            places = [minimizer_places(part, length) for text in texts for _, part in _parts(text, length)]
            if places:
                shards, counts = np.unique(np.concatenate(places), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shards), pa.array(np.minimum(counts, 2).astype(np.int8))], names=["shard", "n"])

    return run


def repeated_minimizers(texts: DataFrame, length: int) -> np.ndarray:
    """Bitmap of 2 ** FILTER_BITS bits in which every minimizer that lies at two or more places is marked."""
    places = texts.mapInArrow(_place_batches(length), "shard long, n tinyint")
    repeated = places.groupBy("shard").agg(F.sum("n").alias("n")).where("n > 1")
    bit = F.col("shard").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    marks = repeated.select(F.shiftright(bit, 6).alias("word"), F.expr("shiftleft(1L, int(shard & 63))").alias("mark"))
    # At most 2 ** (FILTER_BITS - 6) rows, whatever the input.
    found = marks.groupBy("word").agg(F.bit_or("mark").alias("mark")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[found.column("word").to_numpy()] = found.column("mark").to_numpy()
    return bitmap.view(np.uint8)


def settle_copies(rows: Iterator[tuple], max_held: int = MAX_HELD) -> Iterator[tuple]:
    """Of equal passages among (shard, doc_id, start, passage) pass on the earliest; others become removals.

    A removal has no passage, and any shard. At most `max_held` passages are remembered.
    """
    held: dict[bytes, tuple[int, int, int]] = {}
    for shard, doc_id, start, passage in rows:
        now, before = (doc_id, start, shard), held.get(passage)
        if before is None:
            if len(held) >= max_held:
                yield from ((s, d, a, a + len(p), p) for p, (d, a, s) in held.items())
                held.clear()
            held[passage] = now
        elif now != before:
            first, later = (now, before) if now < before else (before, now)
            held[passage] = first
            yield shard ^ hash(later), later[0], later[1], later[1] + len(passage), None
    yield from ((s, d, a, a + len(p), p) for p, (d, a, s) in held.items())


def _passage_batches(length: int, repeated):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (shard, doc_id, start, passage)
            for batch in batches
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
            if doc_id is not None
            for shard, start, passage in passages(text.as_py(), length, 0, repeated.value)
        )
        yield from batches_of(join_removals(settle_copies(rows)), PASSAGES)

    return run


def repeats(found: list[tuple[int, int, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """(doc_id, start, stop) of the strings in different passages (doc_id, start, bytes) that also start earlier."""
    sizes = np.array([len(p) for _, _, p in found])
    text = np.frombuffer(b"".join(p for _, _, p in found), np.uint8)
    symbols = [*(text.astype(int) + 1).tolist(), 0]
    array = suffix_array(symbols)
    shared = np.array(permuted_common_prefixes(symbols, array))
    order = np.array(array)
    group = np.cumsum(shared[order] < length)
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(found)), sizes)
    repeated = np.bincount(group)[group] > 1
    order, group = order[repeated], group[repeated]
    own = owner[order]
    whole = order - begins[own] <= sizes[own] - length
    order, group, own = order[whole], group[whole], own[whole]
    doc = np.array([d for d, _, _ in found], np.int64)[own]
    start = np.array([s for _, s, _ in found], np.int64)[own] + order - begins[own]
    by_place = np.lexsort((start, doc, group))
    group, doc, start = group[by_place], doc[by_place], start[by_place]
    later = np.r_[False, group[1:] == group[:-1]] if len(group) else np.array([], bool)
    doc, start = doc[later], start[later]
    in_text = np.lexsort((start, doc))
    doc, start = doc[in_text], start[in_text]
    if len(doc):
        new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + length)])
        ends = start[np.r_[new[1:] - 1, len(doc) - 1]] + length
        yield from zip(doc[new].tolist(), start[new].tolist(), ends.tolist())


def _may_repeat_itself(passage: bytes, length: int) -> bool:
    """Whether the passage may hold one string twice: the bytes that all its strings share then occur again."""
    shared = passage[len(passage) - length : length]
    return len(passage) > length and (len(shared) < 16 or passage.find(shared, len(passage) - length + 1) >= 0)


def _reach(parts: list[bytes]) -> list[int]:
    """For each part the longest prefix that it shares with another one, which sorts next to it."""
    order = sorted(range(len(parts)), key=parts.__getitem__)
    reach = [0] * len(parts)
    for a, b in zip(order, order[1:]):
        n = min(len(parts[a]), len(parts[b]))
        differing = int.from_bytes(parts[a][:n], "big") ^ int.from_bytes(parts[b][:n], "big")
        shared = n - (differing.bit_length() + 7) // 8
        reach[a], reach[b] = max(reach[a], shared), max(reach[b], shared)
    return reach


def _places(text: bytes, part: bytes) -> list[int]:
    found, at = [], text.find(part)
    while at >= 0:
        found.append(at)
        at = text.find(part, at + 1)
    return found


def may_match(found: list[bytes], length: int, seed: int) -> Iterator[tuple[bytes, int, int]]:
    """The passages of one minimizer that can hold a repeated `length`-byte string, and from where to where it can lie.

    Such a string lies around the minimizer, so what a passage shares to its left and to
    its right with any others must add up to its length. A passage that has the minimizer
    more than once may also repeat itself and stays whole. Periodic text can have it nearly
    everywhere; then all passages stay whole, as comparing around each place would cost more
    than sorting them.
    """
    if len(found) < 2:
        yield from ((p, 0, len(p)) for p in found if _may_repeat_itself(p, length))
        return
    hashes, _ = _minimizers(found[0][:length], length, seed)
    at = int(hashes.argmin())
    minimizer = found[0][at : at + _k(length)]
    places = [_places(p, minimizer) for p in found]
    if sum(len(p) * len(at) for p, at in zip(found, places)) > MAX_COMPARED * sum(map(len, found)):
        yield from ((p, 0, len(p)) for p in found)
        return
    around = [(p, i) for p, at in zip(found, places) for i in at]
    right = iter(_reach([p[i:] for p, i in around]))
    left = iter(_reach([p[:i][::-1] for p, i in around]))
    for p, at in zip(found, places):
        reach = [(i - next(left), i + next(right)) for i in at]
        if len(reach) != 1:
            yield p, 0, len(p)
        elif reach[0][1] - reach[0][0] >= length:
            yield p, *reach[0]


def join_removals(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The same rows, with removals that follow and overlap each other in a document made one."""
    held = None
    for row in rows:
        if row[4] is not None:
            yield row
        elif held and held[1] == row[1] and held[2] <= row[2] <= held[3]:
            held = (*held[:3], max(held[3], row[3]), None)
        else:
            if held:
                yield held
            held = row
    if held:
        yield held


def _shard_batches(length: int, seed: int):
    """Removals among passages sorted by shard; passages of overfull shards come out again under the next hash."""

    def removals(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        ready: list[tuple[int, int, bytes]] = []
        held: dict[bytes, tuple[int, int]] = {}
        shard, again, size = None, False, 0

        def close() -> int:
            """Make the passages of the shard ready for sorting and return their bytes."""
            added = 0
            for p, a, b in may_match(list(held), length, seed):
                doc_id, start = held[p]
                ready.append((doc_id, start + a, p[a:b]))
                added += b - a
            held.clear()
            return added

        def deal_again() -> Iterator[tuple]:
            for p, (d, s) in held.items():
                for key, at, part in passages(p, length, seed + 1):
                    yield key, d, s + at, s + at + len(part), part
            held.clear()

        for batch in batches:
            for key, doc_id, start, stop, passage in zip(*(column.to_pylist() for column in batch.columns)):
                if key != shard:
                    if again:
                        yield from deal_again()
                    size += close()
                    shard, again = key, False
                    if size >= SHARD_BYTES:
                        yield from ((None, *found, None) for found in repeats(ready, length))
                        ready.clear()
                        size = 0
                if passage is None:
                    yield key, doc_id, start, stop, None
                    continue
                now, before = (doc_id, start), held.get(passage)
                if before is None:
                    held[passage] = now
                    if len(held) > MAX_PASSAGES and seed < LAST_SEED:
                        again = True
                        yield from deal_again()
                elif now != before:
                    held[passage] = min(now, before)
                    d, s = max(now, before)
                    yield None, d, s, s + len(passage), None
        if again:
            yield from deal_again()
        close()
        if ready:
            yield from ((None, *found, None) for found in repeats(ready, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of(removals(batches), PASSAGES)

    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, stop) byte spans, overlapping in part, that cover each `length`-byte string which also starts earlier."""
    texts = utf8_texts(docs)
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_minimizers(texts, length))
    waiting = texts.mapInArrow(_passage_batches(length, repeated), PASSAGE_COLUMNS)
    spans = None
    for seed in range(LAST_SEED + 1):
        dealt = waiting.repartition("shard").sortWithinPartitions("shard")
        found = materialize(dealt.mapInArrow(_shard_batches(length, seed), PASSAGE_COLUMNS))
        settled = found.where(F.col("passage").isNull()).select("doc_id", "start", "stop")
        spans = settled if spans is None else spans.unionByName(settled)
        waiting = found.where(F.col("passage").isNotNull())
        if waiting.isEmpty():
            break
    return spans


def merge_spans(spans: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Maximal spans covered by `spans`, cut at `size`."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        stop = min(stop, size)
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        elif start < stop:
            merged.append((start, stop))
    return merged


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(batch.column("text"), batch.column("found").to_pylist()):
            data = text.as_py()
            merged = merge_spans([(f["start"], f["stop"]) for f in found or ()], len(data))
            edges = [0, *(edge for span in merged for edge in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "stop": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(spans, CUT.field("spans").type)], schema=CUT)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each row of `docs` (doc_id, text) without the bytes of strings that also start earlier in the corpus.

    Texts are taken as UTF-8 bytes; a null text is empty. A string is judged on the input
    and starts earlier if it does so in a smaller doc_id or further left in the same
    document. Returns doc_id, kept (the remaining bytes) and spans (the removed ones, as
    start and stop). Rows repeated under one id count as one document and have the same
    spans; a row without an id is neither cut nor compared.
    """
    found = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    columns = "doc_id long, kept binary, spans array<struct<start: long, stop: long>>"
    return utf8_texts(docs).join(found, "doc_id", "left").mapInArrow(_cut_batches, columns)
