"""Phrases whose words occur together more often than apart, counted over suffix subtrees.

Every word starts a suffix of up to four words. Suffixes are partitioned vertically, by their
first words, into groups that each fit in the memory of a task: a prefix that is too frequent for
one group is extended by further words. Each task builds the subtrees of its group, cut off at
that depth, and reads the count of every phrase from the totals of its leaves.

Two passes read the texts. The first counts words and finds frequent prefixes. As a phrase
is at most as frequent as each of its words, the second pass ends suffixes before rare words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinical_lake.llm.frames import batches_of, pick
from clinical_lake.operators.materialize import materialize

DEPTH = 4
# Words that a task turns into suffixes at once, and suffixes that a group may hold.
WORDS_AT_ONCE = 2_000_000
GROUP_WORDS = 8_000_000
SLICE_BYTES = 1 << 24
# Tasks that share the ranking of one language.
RANKING_PARTS = 64

# "." stands for every separator and becomes a word of its own. Words are joined by a zero byte,
# which sorts first, so that a phrase stands right before its extensions; a comma, which no
# word can hold, takes the place of zero bytes in texts.
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
ENCODE = bytes.maketrans(SEPARATORS + b"\t\x00", b"." * len(SEPARATORS) + b" ,")
DECODE = bytes.maketrans(b"\x00,", b" \x00")
JOINT = b"\x00"

PREFIXES = pa.schema([("lang", pa.string()), ("depth", pa.int32()), ("prefix", pa.int64()), ("n", pa.int64())])
SUFFIXES = pa.schema([("part", pa.int32()), ("lang", pa.string()), ("shared", pa.int32()), ("suffixes", pa.binary()), ("counts", pa.binary())])
PHRASES = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.binary()), ("n", pa.int64())])


def _slices(text: bytes) -> Iterator[bytes]:
    """An encoded text in slices that end where a piece ends."""
    start = 0
    while start < len(text):
        stop = text.find(b".", start + SLICE_BYTES) + 1 or len(text)
        yield text[start:stop]
        start = stop


class _Words(dict):
    """Numbers words in order of appearance; 0 is the end of a piece."""

    def __init__(self) -> None:
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Chunk:
    """Word numbers of some texts in one language, with hashes of the suffixes' first words."""

    def __init__(self, lang: str):
        self.lang, self.words, self.parts, self.size = lang, _Words(), [], 0

    def add(self, text: bytes) -> None:
        tokens = text.replace(b".", b" . ").split()
        self.parts.append(np.fromiter(map(self.words.__getitem__, tokens), np.int32, len(tokens)))
        self.parts.append(np.zeros(1, np.int32))
        self.size += len(tokens)

    def close(self) -> None:
        """Join the parts and hash each word of the vocabulary."""
        self.ids = np.concatenate([*self.parts, np.zeros(DEPTH, np.int32)])
        self.parts = []
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in self.words), np.uint64, len(self.words))
        self.hashes[0] = 0

    def longer(self, prefix: np.ndarray | None, words: np.ndarray) -> np.ndarray:
        """Hashes of prefixes that are one word longer."""
        if prefix is None:
            prefix = np.full(len(words), xxhash.xxh64_intdigest(self.lang), np.uint64)
        mixed = (prefix ^ self.hashes[words]) * np.uint64(0x9E3779B97F4A7C15)
        return mixed ^ (mixed >> np.uint64(29))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """The texts of a task as chunks of one language each, together bounded in size."""
    open_chunks: dict[str, Chunk] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            # bytes.lower() changes A-Z only.
            for piece in _slices(text.as_py().lower().translate(ENCODE)):
                open_chunks.setdefault(lang, Chunk(lang)).add(piece)
                if sum(c.size for c in open_chunks.values()) >= WORDS_AT_ONCE:
                    yield from open_chunks.values()
                    open_chunks = {}
    yield from open_chunks.values()


def _count_prefixes(share: float):
    """Counts of all words, and of longer prefixes that hold at least `share` of a chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            chunk.close()
            at = np.flatnonzero(chunk.ids)
            prefix = None
            for depth in range(1, DEPTH):
                prefix = chunk.longer(prefix, chunk.ids[at + depth - 1])
                found, inverse, n = np.unique(prefix, return_inverse=True, return_counts=True)
                often = n >= max(share * chunk.size, 2)
                told = np.ones(len(found), bool) if depth == 1 else often
                columns = [[chunk.lang] * int(told.sum()), np.full(told.sum(), depth, np.int32), found[told].view(np.int64), n[told]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PREFIXES)], schema=PREFIXES)
                on = often[inverse] & (chunk.ids[at + depth] > 0)
                at, prefix = at[on], prefix[on]
                if not len(at):
                    break

    return run


def _mark(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _cut_suffixes(parts: int, filter_bits: int, frequent, hot):
    """Counted suffixes of each chunk, packed by group; they end before rare words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            chunk.close()
            word = chunk.longer(None, np.arange(len(chunk.words)))
            marks = _mark(word, filter_bits)
            keep = (frequent.value[marks >> 3] >> (marks & 7)) & 1
            keep[0] = 0
            ids = np.where(keep[chunk.ids], chunk.ids, 0)
            columns = [ids[i : len(ids) - DEPTH + 1 + i] for i in range(DEPTH)]
            started = columns[0] > 0
            columns = [c[started].astype(np.int64) for c in columns]
            for i in range(1, DEPTH):
                columns[i][columns[i - 1] == 0] = 0
            if len(columns[0]):
                yield from _packed(chunk, columns, parts, hot.value)

    return run


def _packed(chunk: Chunk, columns: list[np.ndarray], parts: int, hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    first, second = columns[0] << 32 | columns[1], columns[2] << 32 | columns[3]
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    starts = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
    counts = np.diff(np.r_[starts, len(first)])
    columns = [c[order[starts]] for c in columns]
    # A group is named by the shortest prefix that is not too frequent for one group.
    head = chunk.longer(None, columns[0])
    prefix, deeper = head, np.isin(head, hot)
    shared = deeper.astype(np.int64)  # leading words that form prefixes of several groups
    for column in columns[1:]:
        prefix = chunk.longer(prefix, column)
        head = np.where(deeper, prefix, head)
        deeper &= np.isin(prefix, hot)
        shared += deeper
    part = (head >> np.uint64(20)) % np.uint64(parts)
    group = part.astype(np.int64) * (DEPTH + 1) + shared
    vocabulary = pa.array(chunk.words, pa.binary())
    words = [vocabulary.take(pa.array(c, mask=c == 0)) for c in columns]
    suffixes = pc.binary_join_element_wise(*words, JOINT, null_handling="skip")
    order = np.argsort(group, kind="stable")
    rows = []
    for at in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        packed = b"\n".join(suffixes.take(pa.array(at)).to_pylist())
        rows.append((int(part[at[0]]), chunk.lang, int(shared[at[0]]), _press(packed), _press(counts[at].astype("<i8").tobytes())))
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SUFFIXES)], schema=SUFFIXES)


def _press(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpress(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def subtree_counts(suffixes: list[bytes], counts: list[int]) -> Iterator[tuple[int, bytes, int]]:
    """(words, phrase, count) for each node of the tree that sorted, distinct suffixes form."""
    path: list[list] = []  # open nodes: phrase with its joint, phrase, count
    for suffix, n in zip(suffixes, counts):
        while path and not suffix.startswith(path[-1][0]):
            yield len(path), path[-1][1], path.pop()[2]
        at = len(path[-1][0]) if path else 0
        while at <= len(suffix):
            end = suffix.find(JOINT, at)
            end = len(suffix) if end < 0 else end
            path.append([suffix[:end] + JOINT, suffix[:end], 0])
            at = end + 1
        for node in path:
            node[2] += n
    while path:
        yield len(path), path[-1][1], path.pop()[2]


def _group_phrases(lang: str, shared: int, held: list[tuple[bytes, bytes]], least: int) -> Iterator[pa.RecordBatch]:
    columns = {
        "suffix": pa.chunked_array([pa.array(_unpress(s).split(b"\n"), pa.binary()) for s, _ in held]),
        "n": pa.chunked_array([pa.array(np.frombuffer(_unpress(n), "<i8")) for _, n in held]),
    }
    table = pa.table(columns).group_by("suffix").aggregate([("n", "sum")]).sort_by("suffix")
    nodes = subtree_counts(table["suffix"].to_pylist(), table["n_sum"].to_pylist())
    yield from batches_of(((lang, w, p.translate(DECODE), n) for w, p, n in nodes if n >= least or w <= shared), PHRASES)


def _count_phrases(least: int):
    """Phrases of each group with at least `least` occurrences; those shared with other groups always."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (_, lang, shared), group in groupby(rows, key=lambda row: row[:3]):
            yield from _group_phrases(lang, shared, [row[3:] for row in group], least)

    return run


def _bitmap(prefixes: DataFrame, least: int, bits: int) -> np.ndarray:
    """One bit per range of hashes, set if a word in it occurs `least` times; built on Spark, at most 2**bits bits."""
    mark = F.shiftrightunsigned("prefix", 64 - bits)
    marked = prefixes.where((F.col("depth") == 1) & (F.col("n") >= least)).select(mark.alias("mark"))
    words = marked.groupBy(F.shiftright("mark", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 as int))")).alias("bits")
    )
    found = words.toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return bitmap.view(np.uint8)


def phrase_counts(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to four words with at least `least` occurrences, and the number of all words.

    Returns (lang, words, phrase, n) and (lang, n). See `collocations` for words and pieces.
    """
    context = docs.sparkSession.sparkContext
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = pick(docs, "text", "lang").select(F.coalesce("lang", F.lit("und")).alias("lang"), text.alias("text"))
    parts = max(context.defaultParallelism, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # A prefix above a share of all words is found: it has half that share in some chunk, or in all.
    share = 1 / (8 * parts)
    told = texts.mapInArrow(_count_prefixes(share / 2), "lang string, depth int, prefix long, n long")
    prefixes = materialize(told.groupBy("lang", "depth", "prefix").agg(F.sum("n").alias("n")))
    totals = materialize(prefixes.where("depth = 1").groupBy("lang").agg(F.sum("n").alias("n")))
    size = prefixes.where("depth = 1").agg(F.sum("n").alias("words"), F.count(F.lit(1)).alias("distinct")).first()
    words = size["words"] or 0
    # At most 8 * parts prefixes of each depth reach that share.
    hot = [r["prefix"] for r in prefixes.where(F.col("n") > share * words).select("prefix").collect()]
    hot = context.broadcast(np.array(hot, np.int64).view(np.uint64))
    # The filter grows with the vocabulary up to 64 MB; beyond that more rare words pass, at the same results.
    bits = min(29, max(16, math.ceil(math.log2(8 * size["distinct"] + 1))))
    frequent = context.broadcast(_bitmap(prefixes, least, bits))
    groups = max(parts, math.ceil(words / GROUP_WORDS))
    packed = texts.mapInArrow(_cut_suffixes(groups, bits, frequent, hot), "part int, lang string, shared int, suffixes binary, counts binary")
    grouped = packed.repartition(groups, "part").sortWithinPartitions("part", "lang", "shared")
    counted = grouped.mapInArrow(_count_phrases(least), "lang string, words int, phrase binary, n long")
    counts = counted.groupBy("lang", "words", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    return materialize(counts.where(F.col("n") >= least)), totals


def _joined(words, start, length):
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """The `most` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    `docs` has text and lang; a null text is empty and a null lang is `und`. A-Z is
    lower-cased, and texts are split into pieces at `.,;:!?` and line ends, then into words at spaces
    and tabs. A phrase has two to four words of one piece and occurs at least `least` times (a).
    It is cut in two, and the parts' counts l and r give floor(2000000 * a / (l + r)); the
    lowest-scoring cut counts, the first one on ties. A phrase inside a longer one that occurs at
    least 0.8 times as often is left out. n is the number of words in the language.
    """
    counts, totals = phrase_counts(docs, least)
    words = F.split("phrase", " ")
    longer = counts.where("words > 2").select("lang", "words", "n", words.alias("w"))
    inside = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda length: F.transform(F.sequence(F.lit(1), F.col("words") - length + 1), lambda start: _joined(F.col("w"), start, length)),
        )
    )
    covering = longer.select("lang", "n", F.explode(inside).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("cover"))
    kept = counts.where("words > 1").join(covering, ["lang", "phrase"], "left")
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    kept = kept.where(F.col("cover").isNull() | (wide("cover") * 100 < wide("n") * 80))
    cuts = kept.select("lang", "phrase", "words", F.col("n").alias("a"), words.alias("w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut", _joined(F.col("w"), F.lit(1), F.col("cut")).alias("left"),
        _joined(F.col("w"), F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"),
    )
    part = lambda side, n: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    scored = lowest.select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    # Best of each part first, so that the last step sees a bounded number of phrases per language.
    rank = lambda *of: F.row_number().over(Window.partitionBy(*of).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    parts = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS)))
    best = parts.withColumn("rank", rank("lang", "part")).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", rank("lang")).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
