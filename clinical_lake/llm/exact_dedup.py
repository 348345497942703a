"""Exact duplicates through cuckoo-filter indexes of text digests.

Every task folds its rows into an index of live digests. A short fingerprint finds the
candidate slots; a hit counts only if the full digest stored in the slot is the same. A
full index deletes digests again and passes them on, so its memory is bounded. The fold
runs twice: over the input as it lies, which shrinks a text with any number of copies to
one row per task, then over rows sorted by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinical_lake.llm.frames import batches_of, utf8_texts
from clinical_lake.operators.materialize import materialize

SLOTS = 4
MAX_KICKS = 200
MAX_LIVE = 500_000
GROUPS = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


class CuckooIndex:
    """Cuckoo filter whose slots also keep the full entry: a list that starts with its digest.

    A digest lives in one of two buckets, found from its bytes and a 16-bit fingerprint.
    When an insertion finds no room after many moves, the table doubles and is filled
    again from the stored digests.
    """

    def __init__(self, buckets: int = 1024):
        self.size = 0
        self._hand = 0
        self._allocate(buckets)

    def _allocate(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints: list[list[int]] = [[] for _ in range(buckets)]
        self.entries: list[list[list]] = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little")
        first = int.from_bytes(digest[2:10], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark + 1) * 0x5BD1E995 & self.mask)

    def find(self, digest: bytes) -> list | None:
        mark, *places = self._places(digest)
        for bucket in places:
            for slot, seen in enumerate(self.prints[bucket]):
                if seen == mark and self.entries[bucket][slot][0] == digest:
                    return self.entries[bucket][slot]
        return None

    def insert(self, entry: list) -> None:
        """Add an entry whose digest is not in the index yet."""
        self.size += 1
        self._place(entry)

    def _place(self, entry: list) -> None:
        mark, bucket, other = self._places(entry[0])
        if len(self.prints[bucket]) >= SLOTS:
            bucket = other
        for kick in range(MAX_KICKS):
            if len(self.prints[bucket]) < SLOTS:
                self.prints[bucket].append(mark)
                self.entries[bucket].append(entry)
                return
            slot = kick % SLOTS
            self.prints[bucket][slot], mark = mark, self.prints[bucket][slot]
            self.entries[bucket][slot], entry = entry, self.entries[bucket][slot]
            bucket = self._other(bucket, mark)
        stored = [e for held in self.entries for e in held] + [entry]
        self._allocate(2 * len(self.entries))
        for e in stored:
            self._place(e)

    def delete(self, digest: bytes) -> list | None:
        """Take a digest out of the index and return its entry, or None if it is not there."""
        mark, *places = self._places(digest)
        for bucket in places:
            for slot, seen in enumerate(self.prints[bucket]):
                if seen == mark and self.entries[bucket][slot][0] == digest:
                    self.size -= 1
                    del self.prints[bucket][slot]
                    return self.entries[bucket].pop(slot)
        return None

    def delete_any(self) -> list:
        """Take out one entry, going round the buckets."""
        while not self.entries[self._hand & self.mask]:
            self._hand += 1
        return self.delete(self.entries[self._hand & self.mask][0][0])

    def __iter__(self) -> Iterator[list]:
        return (entry for held in self.entries for entry in held)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # bytes.lower() changes A-Z only.
        digests = [hashlib.sha256(text.as_py().lower()).digest() for text in batch.column("text")]
        others = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(digests, pa.binary())], names=[*others, "digest"])


def fold(rows: Iterator[tuple], max_live: int) -> Iterator[list]:
    """Merge (digest, keep_id, group_size) rows that share a digest, holding at most `max_live` digests.

    Sorted rows come out merged completely; from unsorted ones a digest may come out
    more than once. The largest id is kept; an id of None gives way to any other.
    """
    index = CuckooIndex()
    for digest, doc_id, size in rows:
        entry = index.find(digest)
        if entry is None:
            while index.size >= max_live:
                yield index.delete_any()
            index.insert([digest, doc_id, size])
        else:
            entry[2] += size
            if doc_id is not None and (entry[1] is None or doc_id > entry[1]):
                entry[1] = doc_id
    yield from index


def _fold_batches(max_live: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(n).to_pylist() for n in GROUPS.names)))
        yield from batches_of(fold(rows, max_live), GROUPS)

    return run


def exact_duplicates(docs: DataFrame, max_live: int = MAX_LIVE, keyed: bool = False) -> DataFrame:
    """For each row of `docs` (doc_id, text) the document that stays for its text.

    Texts are equal when identical after lower-casing A-Z; a null text is empty. Of equal
    texts the largest doc_id stays. Returns doc_id, keep_id, group_size (rows with the
    text), kept and text_sha256 (of the lower-cased text). Rows repeated under one id
    count one by one in group_size and have the same verdict. A null id stays only if all
    ids of its text are null. `keyed` adds text_key, for rows that share an id.
    """
    kind = "digest binary, keep_id long, group_size long"
    digests = materialize(utf8_texts(docs, keyed).mapInArrow(_digest, f"doc_id long, {'text_key binary, ' if keyed else ''}digest binary"))
    rows = digests.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    partial = rows.mapInArrow(_fold_batches(max_live), kind)
    by_digest = partial.repartition("digest").sortWithinPartitions("digest")
    groups = materialize(by_digest.mapInArrow(_fold_batches(max_live), kind))
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        *(["text_key"] if keyed else []),
    )
