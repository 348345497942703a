"""Most-complete-record survivorship: one row per key.

Per key, the row with the most non-null cells wins; ties go to the earliest row by an
explicit ordinal. The winner is kept whole. All NULL keys form one group.

The choice is an aggregation, `min(struct(-score, ordinal..., values...))`, rather than a
window: the partial aggregate runs before the shuffle, so a key that holds a third of
all rows still reaches the reducers as one row per map task. The same aggregation also
carries per-key counters (rows, null cells, repaired cells) that the audits need, so the
audit never rescans the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_COLUMN = "__rows"


def non_null_count(columns: Sequence[str]) -> Column:
    """Number of non-null cells among `columns` in each row."""
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNotNull().cast("int")
    return total


def null_count(columns: Sequence[str]) -> Column:
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNull().cast("int")
    return total


def most_complete_per_key(
    df: DataFrame,
    key: str,
    value_columns: Sequence[str],
    order_columns: Sequence[str],
    score_columns: Sequence[str] | None = None,
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep the most complete row per `key`.

    Only `value_columns` are returned, sorted and shuffled; `score_columns`
    (default: `value_columns`) count towards completeness; `order_columns` break ties
    ascending and must make rows unique. `sums` maps output names to numeric columns
    summed per key. The output also has the `order_columns` of the row that stayed and
    `__rows`, the number of input rows of the key.
    """
    score_columns = list(score_columns or value_columns)
    # Scored beforehand, so that columns which only count towards completeness go no further.
    scored = df.withColumn("__neg_score", -non_null_count(score_columns))
    packed = F.struct(
        "__neg_score",
        *[F.col(c).alias(f"__ord{i}") for i, c in enumerate(order_columns)],
        *[F.col(c) for c in value_columns if c != key],
    )
    sums = dict(sums or {})
    grouped = scored.groupBy(F.col(key).alias("__key")).agg(
        F.min(packed).alias("__winner"),
        F.count(F.lit(1)).alias(ROWS_COLUMN),
        *[F.sum(F.col(src)).alias(dst) for dst, src in sums.items()],
    )
    return grouped.select(
        *[F.col("__key" if c == key else f"__winner.{c}").alias(c) for c in value_columns],
        *[F.col(f"__winner.__ord{i}").alias(c) for i, c in enumerate(order_columns) if c not in value_columns],
        F.col(ROWS_COLUMN),
        *[F.col(dst) for dst in sums],
    )
