"""Connected components of a graph given as an edge table.

The graph is rewired towards stars in alternating steps: every node hands its larger
neighbours to the smallest node it knows, then its smaller ones. The number of rounds
grows with the logarithm of the longest chain, not with its length, and the loop ends
only when a round changes nothing. No pairs are formed inside a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinical_lake.operators.materialize import materialize


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free hash sum: equal only for the same set of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _with_smallest(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest neighbour of `a`; both sides are plain tables, so a hub is split."""
    return edges.join(materialize(smallest), "a")


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """(node, component) for every node that has an edge; component is the smallest node it reaches.

    Self-loops, repeated edges and edges with a null end are ignored. The two columns
    must have one type whose values can be ordered.
    """
    a, b = F.col(source), F.col(target)
    edges = materialize(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = _with_smallest(both, low).where(F.col("b") > F.col("a"))
        edges = materialize(larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = _with_smallest(edges, low).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = materialize(smaller.where(F.col("a") != F.col("b")).distinct())
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
