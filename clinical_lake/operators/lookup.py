"""Joins against small reference tables.

A lookup is broadcast only after its size has been checked; above the limit the join
is left to Spark's planner (sort-merge, with AQE able to switch at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped to every executor.
BROADCAST_ROW_LIMIT = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`broadcast(df)` if it has at most `max_rows` rows, else `df` unchanged.

    The check counts at most `max_rows + 1` rows, so it stays cheap for any input.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a frame whose size is bounded by construction (the caller states why)."""
    return F.broadcast(df)
