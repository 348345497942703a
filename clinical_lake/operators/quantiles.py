"""Exact quantiles of groups that no single task could hold.

Equal values are counted first. The counts are dealt out by ranges of (group, value), and each range
learns how many values of its group lie before it; the few values at the wanted ranks are then
picked where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quantiles_from_counts(counts: DataFrame, group: str, value: str, n: str, fractions: Sequence[float]) -> DataFrame:
    """(group, quantiles): one value per fraction, interpolated linearly between the closest ranks.

    `counts` has each value of a group once, with how often it occurs; pass a stored table, as
    it is read several times. The rank of fraction q among N values is q * (N - 1).
    """
    dealt = counts.select(group, value, n).repartitionByRange(group, value).withColumn("part", F.spark_partition_id())
    sizes = dealt.groupBy(group, "part").agg(F.sum(n).alias("size"))
    parts = Window.partitionBy(group).orderBy("part")
    places = sizes.select(
        group, "part", (F.sum("size").over(parts) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy(group)).alias("total"),
    )
    inside = Window.partitionBy(group, "part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = dealt.join(places, [group, "part"]).withColumn("upto", F.col("before") + F.sum(n).over(inside))
    rank = lambda q: F.lit(float(q)) * (F.col("total") - 1)
    holds = lambda at: (at >= F.col("upto") - F.col(n)) & (at < F.col("upto"))
    picked = ranked.groupBy(group).agg(
        F.max("total").alias("total"),
        *[F.max(F.when(holds(f(rank(q))), F.col(value))).alias(f"{side}{i}") for i, q in enumerate(fractions) for side, f in (("low", F.floor), ("high", F.ceil))],
    )
    share = lambda q: rank(q) - F.floor(rank(q))
    blend = [(1 - share(q)) * F.col(f"low{i}") + share(q) * F.col(f"high{i}") for i, q in enumerate(fractions)]
    return picked.select(group, F.array(*blend).alias("quantiles"))
