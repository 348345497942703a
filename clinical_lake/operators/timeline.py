"""Joins along time: the nearest fact before and after a moment, and overlapping intervals.

Questions and facts are merged into one timeline per key, which is cut into stretches of time.
Within a stretch the nearest fact is carried along the rows; between stretches only one fact
each is handed on. A key that holds a large share of all rows is therefore spread over
many tasks, and no pairs of questions and facts are formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinical_lake.operators.materialize import materialize

STRETCH = "__stretch"


def nearest_facts(questions: DataFrame, facts: DataFrame, keys: Sequence[str], at: str, width: int) -> DataFrame:
    """`questions` with the facts around each: `before` (at or before `at`) and `after` (later than `at`).

    Both frames have the `keys`, never null, and the whole number `at`; `facts` also has a
    struct `fact` that starts with `at`, one per key and moment. `width` is the length of
    a stretch. Questions without a fact on one side get null there; repeated questions stay.
    """
    keys = list(keys)
    columns = [c for c in questions.columns if c not in (*keys, at)]
    asked = F.struct(F.lit(True).alias("asks"), *columns).alias("question")
    kind = facts.schema["fact"].dataType
    rows = questions.select(*keys, at, asked, F.lit(None).cast(kind).alias("fact")).unionByName(
        facts.select(*keys, at, "fact"), allowMissingColumns=True
    )
    rows = materialize(rows.withColumn(STRETCH, F.floor(F.col(at) / width)))
    ends = rows.groupBy(*keys, STRETCH).agg(F.max("fact").alias("last"), F.min("fact").alias("first"))
    by_stretch = Window.partitionBy(*keys)
    handed = ends.select(
        *keys,
        STRETCH,
        F.max("last").over(by_stretch.orderBy(STRETCH).rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.min("first").over(by_stretch.orderBy(F.desc(STRETCH)).rowsBetween(Window.unboundedPreceding, -1)).alias("later"),
    )
    # Later rows come first in a falling order, so both frames only ever grow.
    within = Window.partitionBy(*keys, STRETCH)
    upto = within.orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    beyond = within.orderBy(F.desc(at)).rangeBetween(Window.unboundedPreceding, -1)
    near = rows.join(handed, [*keys, STRETCH]).select(
        *keys, at, "question",
        F.coalesce(F.max("fact").over(upto), "earlier").alias("before"),
        F.coalesce(F.min("fact").over(beyond), "later").alias("after"),
    )
    return near.where("question IS NOT NULL").select(*keys, at, *[F.col(f"question.{c}").alias(c) for c in columns], "before", "after")


def count_overlaps(intervals: DataFrame, keys: Sequence[str], start: str, end: str, name: str) -> DataFrame:
    """`intervals` with `name`: how many other intervals of the same key share a point with each.

    `start` and `end` are whole numbers, both included, with start <= end. An interval meets
    all that start by its end, less those that ended before its start. Starts and ends are counted
    per point first, so a key costs one row per point in time, however many intervals it has.
    Intervals with a null key meet none.

    There are up to twice as many points as intervals, so neither side of the joins is ever broadcast.
    """
    keys = list(keys)
    point = F.inline(F.array(
        F.struct(F.col(start).alias("point"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col(end).alias("point"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    ))
    known = intervals.select(*keys, start, end).dropna(subset=keys)
    points = known.select(*keys, point).groupBy(*keys, "point").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    so_far = Window.partitionBy(*keys).orderBy("point").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = points.select(
        *keys, "point", F.sum("starts").over(so_far).alias("started"), (F.sum("ends").over(so_far) - F.col("ends")).alias("ended")
    )
    at = lambda column, count: counts.select(*keys, F.col("point").alias(column), count).hint("merge")
    met = intervals.join(at(end, "started"), [*keys, end], "left").join(at(start, "ended"), [*keys, start], "left")
    return met.select(*intervals.columns, F.coalesce(F.col("started") - F.col("ended") - 1, F.lit(0)).cast("long").alias(name))
