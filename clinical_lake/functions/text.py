"""Text cleaning of string columns.

The cleaning of one text cell is, in order: Unicode NFKC normalization, trimming of
Unicode white space at both ends, repair of mojibake (UTF-8 bytes that were decoded as
Latin-1), collapsing inner white-space runs to one space, and turning null tokens into
SQL NULL.

Most cells are plain: printable ASCII without outer or double spaces, which all steps but
the last leave as they are. An Arrow UDF finds the others by looking at the bytes of a whole
batch at once, and only those are cleaned one by one.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinical_lake.session import keep_methods_compiled
from clinical_lake.settings import MOJIBAKE_MARKERS, NULL_TOKENS

_SPACE = ord(" ")
_SPACES = re.compile(r"\s+")
_MARKED = re.compile("|".join(map(re.escape, MOJIBAKE_MARKERS)))


def repair_mojibake(text: str) -> str:
    """Re-decode a marked text's Latin-1 bytes as UTF-8, else drop U+FFFD."""
    if not _MARKED.search(text):
        return text
    try:
        return text.encode("latin-1").decode("utf-8")
    except UnicodeError:
        return text.replace("\ufffd", "")


def clean_text(text: str) -> tuple[str, bool]:
    """A text after all steps but the null tokens, and whether its encoding was repaired."""
    stripped = unicodedata.normalize("NFKC", text).strip()
    repaired = repair_mojibake(stripped)
    return _SPACES.sub(" ", repaired), repaired != stripped


def odd_cells(cells: pa.Array) -> np.ndarray:
    """Places of the cells of a string column that may not be plain."""
    if cells.null_count == len(cells):
        return np.empty(0, np.int64)
    size = np.int64 if pa.types.is_large_string(cells.type) else np.int32
    offsets = np.frombuffer(cells.buffers()[1], size)[cells.offset : cells.offset + len(cells) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    if first == last:
        return np.empty(0, np.int64)
    text = np.frombuffer(cells.buffers()[2], np.uint8)[first:last]
    ends = offsets - first
    space = text == _SPACE
    odd = (text < _SPACE) | (text > ord("~"))
    odd[1:] |= space[1:] & space[:-1]
    filled = ends[1:] > ends[:-1]
    for outer in (ends[:-1][filled], ends[1:][filled] - 1):
        odd[outer] |= space[outer]
    places = np.unique(np.searchsorted(ends, np.flatnonzero(odd), side="right") - 1)
    return places[cells.is_valid().to_numpy(zero_copy_only=False)[places]]


def _clean_cells(cells: pa.Array, tokens: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """The cleaned texts of a column, and which of them had their encoding repaired."""
    fixed = np.zeros(len(cells), bool)
    odd = odd_cells(cells)
    if len(odd):
        distinct = cells.take(pa.array(odd)).dictionary_encode()
        cleaned = [clean_text(text) for text in distinct.dictionary.to_pylist()]
        fixed[odd] = np.array([repaired for _, repaired in cleaned])[distinct.indices.to_numpy()]
        mask = np.zeros(len(cells), bool)
        mask[odd] = True
        texts = pa.array([text for text, _ in cleaned], cells.type)
        cells = pc.replace_with_mask(cells, pa.array(mask), texts.take(distinct.indices))
    missing = pc.is_in(pc.utf8_lower(cells), value_set=pa.array(list(tokens), cells.type))
    if pc.any(missing).as_py():
        cells = pc.if_else(missing, pa.scalar(None, cells.type), cells)
    return cells, fixed


def _row_cleaner(width: int, tokens: Sequence[str], flagged: bool) -> Callable[..., Column]:
    """A UDF over `width` string columns: their cleaned texts t0, t1, ... and how many of them were repaired.

    With `flagged` it also tells for each whether it was repaired: f0, f1, ...
    """
    texts, flags = [f"t{i}" for i in range(width)], [f"f{i}" for i in range(width if flagged else 0)]
    kinds = [T.StructField(t, T.StringType()) for t in texts] + [T.StructField("fixes", T.IntegerType())]
    kinds += [T.StructField(f, T.BooleanType()) for f in flags]

    @F.arrow_udf(T.StructType(kinds))
    def clean_row(*columns: pa.Array) -> pa.Array:
        cleaned = [_clean_cells(cells, tokens) for cells in columns]
        fixes = np.sum([fixed for _, fixed in cleaned], axis=0, dtype=np.int32)
        repaired = [pa.array(fixed) for _, fixed in cleaned] if flagged else []
        return pa.StructArray.from_arrays([c for c, _ in cleaned] + [pa.array(fixes)] + repaired, names=[k.name for k in kinds])

    return clean_row


def clean_text_columns(
    df: DataFrame,
    columns: Iterable[str],
    tokens: Sequence[str] = NULL_TOKENS,
    fix_count_column: str | None = None,
    fix_flag_prefix: str | None = None,
) -> DataFrame:
    """Clean the given string columns of `df`.

    When `fix_count_column` is given, a column with the number of repaired cells in the row is
    added; with `fix_flag_prefix`, one boolean flag per cleaned column.

    Cleaning jobs make long generated code, so the session is told to keep it in methods that Java compiles.
    """
    keep_methods_compiled(df.sparkSession)
    columns = [c for c in columns if c in df.columns]
    if not columns:
        extra = [F.lit(0).alias(fix_count_column)] if fix_count_column else []
        return df.select("*", *extra)
    others = [c for c in df.columns if c not in columns]
    rows = df.select(*others, _row_cleaner(len(columns), tokens, fix_flag_prefix is not None)(*columns).alias("__clean"))
    text = {c: F.col("__clean")[f"t{i}"].alias(c) for i, c in enumerate(columns)}
    extra = [F.col("__clean")["fixes"].alias(fix_count_column)] if fix_count_column else []
    if fix_flag_prefix is not None:
        extra.extend(F.col("__clean")[f"f{i}"].alias(f"{fix_flag_prefix}{c}") for i, c in enumerate(columns))
    return rows.select(*[text.get(c, F.col(c)) for c in df.columns], *extra)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
