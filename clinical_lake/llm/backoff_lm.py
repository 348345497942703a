"""Document scores under a stupid-backoff language model of the corpus itself.

All counts that the score of an n-gram needs, except those of its last word alone, are
about n-grams that share the word before the last one. The words of the documents are
therefore dealt out once, by the word before each: a shard counts and scores its n-grams
itself and returns one sum per document. Shards travel in compressed blocks in which
common words are small numbers. A word too common for one shard is split by the word
before it; the counts of its pairs, which all of its shards need, are made beforehand.

An occurrence does not vouch for itself: it is taken off every count before scoring. An
n-gram seen nowhere else backs off to the shorter one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinical_lake.llm.frames import utf8_texts
from clinical_lake.operators.materialize import materialize

ORDER = 3
BACKOFF = 0.4
START = 0  # stands before the first word
COMMON_WORDS = 1 << 20
BLOCK_WORDS = 1 << 20
SHARD_WORDS = 1 << 21

COUNTS = pa.schema([("word", pa.int64()), ("n", pa.int64())])
PAIRS = pa.schema([("before", pa.int64()), ("word", pa.int64()), ("n", pa.int64())])
BLOCKS = pa.schema([("shard", pa.int64()), ("size", pa.int64()), ("block", pa.binary())])
SUMS = pa.schema([("scored_id", pa.int64()), ("n", pa.int64()), ("score", pa.float64()), ("rare", pa.int64())])


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words between ASCII white space, with A-Z in lower case."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64).view(np.int64)


def _mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """One 64-bit hash of two numbers."""
    mixed = (a.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(b, np.int64).view(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def _deal(a: np.ndarray, parts: np.ndarray | int) -> np.ndarray:
    return (_mix(a, 1).view(np.uint64) % np.asarray(parts, np.uint64)).astype(np.int64)


def _find(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in the sorted array `known`, and whether it is there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


@dataclass
class Vocabulary:
    """The most common words: sorted hashes, their numbers (from 1, most common first) and counts by number; and the total of all words."""

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    total: int

    def encode(self, words: np.ndarray) -> np.ndarray:
        """Numbers of common words, hashes of the others."""
        at, known = _find(words, self.hashes)
        return np.where(known, self.numbers[at], words) if len(self.hashes) else words


@dataclass
class Shards:
    """Words with shards of their own (sorted), the first and the number of these, and how many shards the others share."""

    words: np.ndarray
    first: np.ndarray
    parts: np.ndarray
    shared: int

    def of(self, before: np.ndarray, split_by: np.ndarray) -> np.ndarray:
        shard = _deal(before, self.shared)
        at, own = _find(before, self.words)
        at = at[own]
        shard[own] = self.first[at] + _deal(split_by[own], self.parts[at])
        return shard


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and words of consecutive documents, about BLOCK_WORDS words at a time; documents without words are left out."""
    for batch in batches:
        rows, words, size = [], [], 0
        for row, text in enumerate(batch.column("text")):
            found = word_hashes(text.as_py())
            if len(found):
                rows.append(row)
                words.append(found)
                size += len(found)
            if size >= BLOCK_WORDS:
                yield batch.column("doc_id").take(pa.array(rows)), words
                rows, words, size = [], [], 0
        if rows:
            yield batch.column("doc_id").take(pa.array(rows)), words


def _grams(words: list[np.ndarray], order: int, encode=lambda w: w) -> list[np.ndarray]:
    """The words of all documents, after arrays of the words before them, furthest first."""
    lengths = np.array([len(w) for w in words])
    row = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    last = encode(np.concatenate(words))
    before = [np.where(row >= i, np.roll(last, i), START) for i in range(order - 1, 0, -1)]
    return [*before, last]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words in _blocks(batches):
        found, n = np.unique(np.concatenate(words), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[START, found]), pa.array(np.r_[len(words), n])], schema=COUNTS)


def _count_pairs(vocabulary, shards):
    """Counts of the pairs that begin with a word that has shards of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _blocks(batches):
            before, last = _grams(words, 2, vocabulary.value.encode)
            own = _find(before, shards.value.words)[1]
            pairs, n = np.unique(np.stack([before[own], last[own]], axis=1), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy()), pa.array(n)], schema=PAIRS)

    return run


def _pack(columns: np.ndarray) -> bytes:
    """Columns of longs, compressed; bytes of equal weight stand together."""
    parts = np.ascontiguousarray(columns).view(np.uint8).reshape(-1, 8)
    planes = np.empty((8, len(parts)), np.uint8)
    for i, plane in enumerate(planes):
        plane[:] = parts[:, i]
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(block: bytes, n_columns: int, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(block, n_columns * size * 8, codec="zstd"), np.uint8).reshape(8, -1)
    parts = np.empty((n_columns * size, 8), np.uint8)
    for i, plane in enumerate(planes):
        parts[:, i] = plane
    return parts.view(np.int64).reshape(n_columns, size)


def _deal_out(order: int, vocabulary, shards):
    """Blocks of (document id, whether it has one, words of the n-gram) for each shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in _blocks(batches):
            grams = _grams(words, order, vocabulary.value.encode)
            lengths = [len(w) for w in words]
            docs = np.repeat(ids.fill_null(0).to_numpy(), lengths)
            has_id = np.repeat(ids.is_valid().to_numpy(zero_copy_only=False), lengths).astype(np.int64)
            shard = shards.value.of(grams[-2], grams[-3] if order > 2 else grams[-1])
            order_of = np.argsort(shard.astype(np.min_scalar_type(shard.max())), kind="stable")
            columns = np.stack([c[order_of] for c in (docs, has_id, *grams)])
            found, sizes = np.unique(shard, return_counts=True)
            blocks = [_pack(part) for part in np.split(columns, np.cumsum(sizes)[:-1], axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sizes), pa.array(blocks, pa.binary())], schema=BLOCKS)

    return run


class Tally:
    """How often each key occurs; holds little more than the distinct keys."""

    def __init__(self) -> None:
        self.keys, self.n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.held: list[np.ndarray] = []
        self.size = 0

    def add(self, keys: np.ndarray) -> None:
        self.held.append(keys)
        self.size += len(keys)
        if self.size > SHARD_WORDS:
            self.settle()

    def add_counts(self, keys: np.ndarray, n: np.ndarray) -> None:
        keys, n = np.r_[self.keys, keys], np.r_[self.n, n]
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        starts = np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])
        self.keys, self.n = keys[starts], np.add.reduceat(n, starts) if len(starts) else n

    def settle(self) -> None:
        if self.held:
            keys, n = np.unique(np.concatenate(self.held), return_counts=True)
            self.held, self.size = [], 0
            if len(self.keys):
                self.add_counts(keys, n)
            else:
                self.keys, self.n = keys, n

    def repeated(self) -> tuple[pd.Index, np.ndarray]:
        """Index of the keys that occur more than once; their counts, and last a 1 for all others."""
        self.settle()
        again = self.n > 1
        return pd.Index(self.keys[again]), np.r_[self.n[again], 1]


def _keys(grams: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the last `n` words and of those without the last one."""
    context = grams[-2]
    for word in grams[-n:-2][::-1]:
        context = _mix(context, word)
    return _mix(context, grams[-1]), context


def _score_shard(order: int, backoff: float, vocabulary):
    """Sums of scores per document; words outside the vocabulary that fall back on their own count are rows of their own."""

    def run(blocks: pa.Table, pairs: pa.Table | None = None) -> pa.Table:
        packed = list(zip(blocks["block"], blocks["size"].to_pylist()))
        unpacked = lambda: (_unpack(block.as_buffer(), max(order, 2) + 2, size) for block, size in packed)
        tallies = {n: (Tally(), Tally()) for n in range(order, 1, -1)}
        told = pairs is not None and len(pairs) > 0 and 2 in tallies
        if told:
            before, word, seen = (pairs[c].to_numpy() for c in PAIRS.names)
            tallies[2][0].add_counts(_mix(before, word), seen)
            tallies[2][1].add_counts(before, seen)
        for block in unpacked():
            for n in range(3 if told else 2, order + 1):
                for tally, keys in zip(tallies[n], _keys(block[2:], n)):
                    tally.add(keys)
        counts = {n: [tally.repeated() for tally in both] for n, both in tallies.items()}
        common = vocabulary.value.counts
        total = max(vocabulary.value.total - 1, 1)
        out = []
        for block in unpacked():
            docs, has_id, *grams = block
            score, left = np.zeros(len(docs)), np.arange(len(docs))
            for size, ((seen, n), (contexts, context_n)) in counts.items():
                key, context = _keys(block[2:], size)
                found = n[seen.get_indexer(key[left])]
                again = left[found > 1]
                score[again] += np.log((found[found > 1] - 1) / (context_n[contexts.get_indexer(context[again])] - 1))
                left = left[found == 1]
                score[left] += np.log(backoff)
            last = grams[-1]
            known = (last[left] > 0) & (last[left] <= len(common))
            own, rare = left[known], np.zeros(len(docs), bool)
            rare[left[~known]] = True
            # A word seen nowhere else counts as half an occurrence.
            score[own] += np.log(np.maximum(common[last[own] - 1] - 1, 0.5))
            score[left] -= np.log(total)
            out.append(_sums(docs, has_id, score, rare, last))
        return pa.Table.from_batches(out, SUMS)

    return run


def _sums(docs: np.ndarray, has_id: np.ndarray, score: np.ndarray, rare: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    """One row for each document, in whose order the words stand, and one for each rare word."""
    starts = np.flatnonzero(np.r_[True, (docs[1:] != docs[:-1]) | (has_id[1:] != has_id[:-1])])
    ids = np.r_[docs[starts], docs[rare]]
    no_id = np.r_[has_id[starts], has_id[rare]] == 0
    n = np.r_[np.add.reduceat((~rare).astype(np.int64), starts), np.ones(rare.sum(), np.int64)]
    sums = np.r_[np.add.reduceat(np.where(rare, 0.0, score), starts), score[rare]]
    words = np.r_[np.zeros(len(starts), np.int64), last[rare]]
    no_word = np.arange(len(words)) < len(starts)
    return pa.RecordBatch.from_arrays([pa.array(ids, mask=no_id), pa.array(n), pa.array(sums), pa.array(words, mask=no_word)], schema=SUMS)


def _vocabulary(counts: DataFrame, most: int) -> Vocabulary:
    """The words that occur at least so often that no more than `most` words do."""
    words = counts.where(F.col("word") != START)
    sizes = words.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toArrow().sort_by([("n", "descending")])
    often = sizes["n"].to_numpy()[np.cumsum(sizes["words"].to_numpy()) <= most]
    common = words.where(F.col("n") >= int(often[-1]) if len(often) else F.lit(False)).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    hashes = common["word"].to_numpy()
    order = np.argsort(hashes)
    total = int(np.dot(sizes["n"].to_numpy(), sizes["words"].to_numpy()))
    return Vocabulary(hashes[order], order + 1, common["n"].to_numpy(), total)


def _shards(counts: DataFrame, vocabulary: Vocabulary, shard_words: int) -> Shards:
    """Shards of about `shard_words` words; few words occur that often."""
    frequent = counts.where(F.col("n") > shard_words).toArrow()
    words = vocabulary.encode(frequent["word"].to_numpy())
    order = np.argsort(words)
    parts = -(-frequent["n"].to_numpy()[order] // shard_words)
    shared = max(2 * counts.sparkSession.sparkContext.defaultParallelism, -(-vocabulary.total // shard_words))
    return Shards(words[order], shared + np.cumsum(parts) - parts, parts, shared)


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "long", pa.float64(): "double", pa.binary(): "binary"}
    return ", ".join(f"{field.name} {kinds[field.type]}" for field in schema)


def backoff_scores(
    docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF, common_words: int = COMMON_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for each document of `docs` (doc_id, text).

    log_score is the natural log of the product of the words' backoff scores given up to
    `order` - 1 words before them; the mean is per word. Documents without words (null,
    empty or blank text) have 0 words, a sum of 0 and no mean. Rows repeated under one id
    add up to one document; rows without an id form one, too. Results do not depend on
    `common_words` and `shard_words`, which bound the words held by every task and by one.
    """
    context = docs.sparkSession.sparkContext
    texts = utf8_texts(docs)
    counts = materialize(texts.mapInArrow(_count_words, _ddl(COUNTS)).groupBy("word").agg(F.sum("n").alias("n")))
    words = _vocabulary(counts, common_words)
    shards = _shards(counts, words, shard_words)
    vocabulary, dealt = context.broadcast(words), context.broadcast(shards)
    blocks = texts.mapInArrow(_deal_out(max(order, 2), vocabulary, dealt), _ddl(BLOCKS)).groupBy("shard")
    score = _score_shard(order, backoff, vocabulary)
    if len(shards.words):
        pairs = texts.mapInArrow(_count_pairs(vocabulary, dealt), _ddl(PAIRS)).groupBy("before", "word").agg(F.sum("n").alias("n"))
        own = [(int(w), int(first + i)) for w, first, n in zip(shards.words, shards.first, shards.parts) for i in range(n)]
        own = docs.sparkSession.createDataFrame(own, "before long, shard long")
        scored = blocks.cogroup(pairs.join(F.broadcast(own), "before").groupBy("shard")).applyInArrow(score, _ddl(SUMS))
    else:
        scored = blocks.applyInArrow(lambda shard: score(shard), _ddl(SUMS))
    total = [F.sum("n").alias("n_words"), F.sum("score").alias("log_score")]
    scored = materialize(scored.groupBy("scored_id", "rare").agg(*total))
    # Scores of rare words still lack the word's own count.
    own_count = F.log(F.greatest(F.col("n") - 1, F.lit(0.5)))
    rare = scored.join(counts, F.col("rare") == F.col("word")).withColumn("log_score", F.col("log_score") + F.col("n_words") * own_count)
    parts = scored.where("rare is null").unionByName(rare.select(*scored.columns))
    sums = parts.groupBy("scored_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
    ids = texts.select("doc_id").distinct()
    return ids.join(sums, F.col("doc_id").eqNullSafe(F.col("scored_id")), "left").select(
        "doc_id",
        F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.coalesce("log_score", F.lit(0.0)).alias("log_score"),
        (F.col("log_score") / F.col("n_words")).alias("mean_log_score"),
    )
