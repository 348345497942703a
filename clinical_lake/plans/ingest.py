"""Reconciliation of a source folder: what arrived, counted per table and column.

Feeds and lookups may come as CSV, JSON or Parquet, each as one file or a folder of files. Equal
counts for two folders mean that no row, cell or character was lost between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinical_lake.functions.text import clean_text_columns, string_columns
from clinical_lake.plans.cleaning import null_tokens_for
from clinical_lake.sources import feeds as S

# Characters of an MD5 digest; shorter texts can never equal one.
DIGEST_LENGTH = 32


def _leaves(schema: T.StructType) -> list[str]:
    """Top-level columns, and the fields of a struct one by one as 'struct.field'."""
    names = []
    for f in schema.fields:
        nested = f.dataType.fields if isinstance(f.dataType, T.StructType) else []
        names += [f"{f.name}.{sub.name}" for sub in nested] or [f.name]
    return names


def _comparable(df: DataFrame, column: str) -> Column:
    """A cell as text, or as its digest if that is shorter, so that long texts do not travel; NaN counts as null."""
    kind, cell = df.schema[column].dataType, F.col(column)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        cell = F.when(~F.isnan(cell), cell)
    text = F.to_json(cell) if isinstance(kind, T.ArrayType) else cell.cast("string")
    return F.when(F.octet_length(text) < DIGEST_LENGTH, text).otherwise(F.md5(text))


def column_counts(table: DataFrame, clean_as: str | None = None) -> DataFrame:
    """Per leaf column: its place, rows, filled cells and distinct values.

    `clean_as` names the feed whose text cleaning applies first. Distinct values are counted over
    (column, value) pairs, added up before they are shuffled, in one pass for all columns.
    """
    leaves = _leaves(table.schema)
    flat = table.select(*[F.col(name).alias(f"c{i}") for i, name in enumerate(leaves)])
    if clean_as:
        flat = clean_text_columns(flat, string_columns(flat), null_tokens_for(clean_as))
    cells = F.array(*[F.struct(F.lit(i).alias("place"), _comparable(flat, f"c{i}").alias("value")) for i in range(len(leaves))])
    values = flat.select(F.inline(cells)).groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy("place").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("filled_cells"),
        F.count("value").alias("distinct_values"),
    )


def reconcile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per table and column of a source folder, with its format and cell counts.

    Raises `MissingColumnsError` for a feed that lacks a column its cleaner needs.
    """
    names, counts = [], []
    for name in S.FEEDS + S.LOOKUPS:
        is_feed = name in S.FEEDS
        table = S.drop_ordinal((S.validated_feed if is_feed else S.read_lookup)(spark, source_dir, name))
        fmt = S.find_table(spark, source_dir, name).fmt
        names += [(name, column, fmt, place) for place, column in enumerate(_leaves(table.schema))]
        counts.append(column_counts(table, name if is_feed else None).withColumn("table_name", F.lit(name)))
    stacked = counts[0]
    for c in counts[1:]:
        stacked = stacked.unionByName(c)
    listed = spark.createDataFrame(names, "table_name string, column_name string, file_format string, place int")
    none = F.lit(0).cast("long")  # an empty table has columns, but no cells
    return listed.join(stacked, ["table_name", "place"], "left").select(
        "table_name", "column_name", "file_format",
        *[F.coalesce(c, none).alias(c) for c in ("row_count", "filled_cells", "distinct_values")],
    )
