"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick(df: DataFrame, *names: str) -> DataFrame:
    """Only the named columns; others may have any name, also one that differs in case alone."""
    by_position = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    return by_position.select(*(F.col(f"c{df.columns.index(n)}").alias(n) for n in names))


def text_key(text: Column) -> Column:
    """Digest that tells apart the texts of rows that share an id or have none; a null text is empty."""
    return F.unhex(F.md5(F.coalesce(text.cast("binary"), F.lit(b""))))


def utf8_texts(docs: DataFrame, keyed: bool = False) -> DataFrame:
    """(doc_id, text), and text_key if `keyed`, with the text as UTF-8 bytes; a null text is empty."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keys = [text_key(F.col("text")).alias("text_key")] if keyed else []
    return pick(docs, "doc_id", "text").select(F.col("doc_id").cast("long"), text.alias("text"), *keys)


def bind(value: Column, body) -> Column:
    """`body(value)` with `value` evaluated once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def batches_of(rows: Iterable[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most `size` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def keep_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of `docs`, columns unchanged, that `rows` (text_key and columns of `docs`) lists; null matches null."""
    kept = rows.toDF(*(f"__kept_{c}" for c in rows.columns))
    value = lambda c: text_key(docs["text"]) if c == "text_key" else docs[c]
    return docs.join(kept, [value(c).eqNullSafe(kept[f"__kept_{c}"]) for c in rows.columns], "left_semi")
