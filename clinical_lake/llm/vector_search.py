"""Exact search for the vectors with the largest inner products, pruned block by block.

Vectors are dealt into shards of similar ones, and each shard into blocks. A block knows the
largest and smallest value of every component, which bounds the score that any of its vectors
can reach for a query. A query visits blocks by falling bound and stops where the bound is below
its k-th best score. It first searches its own shard, next to its own vector, and then visits
only the shards whose bound reaches the k-th score found there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinical_lake.llm.frames import pick
from clinical_lake.operators.materialize import materialize

BLOCK = 256
# Components that one task holds at once: 256 MB as doubles.
SHARD_COMPONENTS = 1 << 25
EXACT_DOUBLE = 2.0**53
LONG = np.iinfo(np.int64)

FOUND = pa.list_(pa.struct([("score", pa.int64()), ("vec_id", pa.int64())]))
LIMITS = pa.list_(pa.struct([("high", pa.float64()), ("low", pa.float64())]))
HOME = pa.schema(
    [("shard", pa.int32()), ("row", pa.int64()), ("vec_id", pa.int64()), ("weights", pa.list_(pa.float64())),
     ("least", pa.float64()), ("found", FOUND), ("limits", LIMITS)]
)
HOME_DDL = (
    "shard int, row long, vec_id long, weights array<double>, least double, "
    "found array<struct<score: long, vec_id: long>>, limits array<struct<high: double, low: double>>"
)
AWAY = pa.schema([("row", pa.int64()), ("vec_id", pa.int64()), ("found", FOUND)])
AWAY_DDL = "row long, vec_id long, found array<struct<score: long, vec_id: long>>"


def _matrix(arrays: pa.Array, scale: float = 1.0) -> np.ndarray:
    """Rows of floor(scale * x); shorter vectors end in zeros."""
    lengths = np.diff(arrays.offsets.to_numpy())
    flat = np.floor(arrays.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(arrays), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out


def _widen(a: np.ndarray, width: int) -> np.ndarray:
    return np.pad(a, ((0, 0), (0, width - a.shape[1]))) if a.shape[1] < width else a


class BlockIndex:
    """Vectors of one shard in blocks, each with the bounds of its components."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, values: np.ndarray):
        self.rows, self.ids, self.values = rows, ids, values
        starts = np.arange(0, len(ids), BLOCK)
        self.highs = np.maximum.reduceat(values, starts) if len(ids) else values
        self.lows = np.minimum.reduceat(values, starts) if len(ids) else values

    def search(self, rows: np.ndarray, weights: np.ndarray, least: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
        """The best (-score, id) pairs of each query, at most `k`; none scores below the query's `least`."""
        width = max(weights.shape[1], self.values.shape[1])
        weights, values, highs, lows = (_widen(a, width) for a in (weights, self.values, self.highs, self.lows))
        if abs(weights).max(initial=0) * abs(values).max(initial=0) * width >= EXACT_DOUBLE:
            whole = np.frompyfunc(int, 1, 1)  # doubles would round: count in Python's integers
            weights, values, highs, lows = (whole(a) for a in (weights, values, highs, lows))
        bounds = np.maximum(weights, 0) @ highs.T + np.minimum(weights, 0) @ lows.T
        order = np.argsort(-bounds, axis=1)
        best: list[list[tuple[int, int]]] = [[] for _ in rows]
        least = least.copy()
        going = np.arange(len(rows))
        for step in range(bounds.shape[1]):
            going = going[(bounds[going, order[going, step]] >= least[going]).astype(bool)]
            if not len(going):
                break
            visited = order[going, step]
            for block in np.unique(visited):
                self._score(block, going[visited == block], rows, weights, values, best, least, k)
        return best

    def _score(self, block, queries, rows, weights, values, best, least, k: int) -> None:
        part = slice(block * BLOCK, (block + 1) * BLOCK)
        scores = weights[queries] @ values[part].T
        others = self.rows[part] != rows[queries][:, None]
        if scores.shape[1] > k:  # one place more than k, as a query's own vector may be among them
            reached = np.sort(np.where(others, scores, scores.min()), axis=1)[:, -k]
            least[queries] = np.maximum(least[queries], reached)
        for q, at in zip(*np.nonzero(others & (scores >= least[queries][:, None]).astype(bool))):
            best[queries[q]].append((-int(scores[q, at]), int(self.ids[part][at])))
        for q in queries:
            if len(best[q]) >= k:
                best[q] = sorted(best[q])[:k]
                least[q] = max(least[q], -best[q][-1][0])


def _found(best: list[list[tuple[int, int]]]) -> pa.Array:
    """Scores beyond 64 bits become the nearest 64-bit number."""
    return pa.array([[{"score": min(max(-s, LONG.min), LONG.max), "vec_id": i} for s, i in b] for b in best], FOUND)


def _search_home(k: int, scale: float):
    """Search each shard for its own queries; one more row tells the bounds of the shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held) if (held := [b for b in batches if len(b)]) else None
        if table is None:
            return
        table = table.combine_chunks()
        values = _matrix(table["embedding"].chunk(0), scale)
        rows, ids = table["row"].to_numpy(), table["vec_id"].to_numpy()
        index = BlockIndex(rows, ids, values)
        shard = table["shard"][0].as_py()
        limits = [{"high": h, "low": l} for h, l in zip(values.max(axis=0), values.min(axis=0))]
        yield pa.RecordBatch.from_pylist([{"shard": shard, "limits": limits}], schema=HOME)
        asking = np.flatnonzero(table["asks"].to_numpy())
        for at in np.array_split(asking, math.ceil(len(asking) / 1000)) if len(asking) else ():
            best = index.search(rows[at], values[at], np.full(len(at), -np.inf), k)
            least = [float(-b[-1][0]) if len(b) == k else None for b in best]
            columns = [[shard] * len(at), rows[at], ids[at], list(values[at]), least, _found(best), [None] * len(at)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, HOME)], schema=HOME)

    return run


def _search_away(k: int, scale: float):
    """Shards one after another: first the vectors of a shard, then its visiting queries as they stream in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, index = None, [], None
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            visits = batch.column("least").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((shards[1:] != shards[:-1]) | (visits[1:] != visits[:-1])) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
                if start == stop:
                    continue
                part = batch.slice(start, stop - start)
                if shards[start] != shard:
                    shard, held, index = shards[start], [], None
                if not visits[start]:
                    held.append(part)
                    continue
                if index is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    held = []
                    index = BlockIndex(table["row"].to_numpy(), table["vec_id"].to_numpy(), _matrix(table["embedding"].chunk(0), scale))
                best = index.search(part.column("row").to_numpy(), _matrix(part.column("weights")), part.column("least").to_numpy(), k)
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("vec_id"), _found(best)], schema=AWAY)

    return run


def _placed(vectors: DataFrame, asks: Callable[[Column], Column]) -> DataFrame:
    """Usable vectors in shards, similar ones together: neighbours share the signs of their first components."""
    infinite = F.lit(float("inf"))
    usable = pick(vectors, "vec_id", "embedding").where(
        F.col("vec_id").isNotNull()
        & F.col("embedding").isNotNull()
        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
    )
    components = usable.agg(F.sum(F.size("embedding")).alias("n")).first()["n"] or 0
    shards = max(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(components / SHARD_COMPONENTS))
    signs = F.aggregate(F.slice("embedding", 1, 16), F.lit(0), lambda code, x: code * 2 + (x > 0).cast("int"))
    by_signs = usable.select(F.col("vec_id").cast("long"), "embedding", signs.alias("signs"))
    dealt = by_signs.repartitionByRange(shards, "signs", "vec_id").sortWithinPartitions("signs", "vec_id")
    return materialize(
        dealt.select(
            F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("row"), "vec_id", "embedding",
            asks(F.col("vec_id")).alias("asks"),
        )
    )


def top_k(vectors: DataFrame, asks: Callable[[Column], Column], k: int = 5, scale: float = 1.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` best vectors for each row of `vectors` whose id `asks` selects.

    `vectors` has vec_id and embedding, a list of numbers. Components count as floor(scale * x), and
    the score is their inner product. All rows but the query's own are candidates; ties go to the
    smaller vec_id. A row without an id, or whose vector is null or has a null or non-finite
    component, takes no part. Shorter vectors count as if they ended in zeros. Repeated rows are
    candidates, and queries, of their own.
    """
    placed = _placed(vectors, asks)
    home = materialize(placed.mapInArrow(_search_home(k, scale), HOME_DDL))
    queries = home.where(F.col("row").isNotNull())
    # One row per shard, a millionth part of the vectors; Spark broadcasts it only if it is small enough.
    limits = home.where(F.col("row").isNull()).select("shard", "limits")
    last = limits.agg(F.max("shard").alias("n")).first()["n"]
    visits = queries.select(
        "row", "vec_id", "weights", F.coalesce("least", F.lit(float("-inf"))).alias("least"), F.col("shard").alias("home"),
        F.explode(F.sequence(F.lit(0), F.lit(last or 0))).alias("shard"),
    ).where("shard != home")
    most = F.zip_with(
        "weights", "limits",
        lambda w, m: F.greatest(F.coalesce(w * m["high"], F.lit(0.0)), F.coalesce(w * m["low"], F.lit(0.0))),
    )
    total = lambda values, of: F.aggregate(values, F.lit(0.0), lambda s, x: s + of(x))
    # The second sum makes up for rounding, so that no shard that could matter is left out.
    reachable = total(most, lambda x: x) + total(most, F.abs) * F.lit(1e-9)
    visits = visits.join(limits, "shard").where(reachable >= F.col("least"))
    vectors_of_shard = placed.select("shard", "row", "vec_id", "embedding", F.lit(None).cast("array<double>").alias("weights"), F.lit(None).cast("double").alias("least"))
    visiting = visits.select("shard", "row", "vec_id", F.lit(None).alias("embedding"), "weights", "least")
    together = vectors_of_shard.union(visiting).repartition((last or 0) + 1, "shard").sortWithinPartitions("shard", F.col("least").isNotNull(), "row")
    away = together.mapInArrow(_search_away(k, scale), AWAY_DDL)
    found = queries.select("row", "vec_id", "found").union(away)
    found = found.select("row", F.col("vec_id").alias("query_id"), F.inline("found"))
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
