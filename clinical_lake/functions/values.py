"""Small value conversions shared by the cleaners and the analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinical_lake.settings import FALSE_TOKENS, LIST_SEPARATOR, TRUE_TOKENS

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An ICD-10 category: one letter and two digits.
ICD_CATEGORY = r"^[A-Z][0-9]{2}$"


def parse_boolean(c: Column) -> Column:
    """y/yes/true/1 is true, n/no/false/0 is false, anything else NULL."""
    t = F.lower(F.trim(c))
    return F.when(t.isin(list(TRUE_TOKENS)), F.lit(True)).when(t.isin(list(FALSE_TOKENS)), F.lit(False))


def parse_decimal(c: Column) -> Column:
    """Decimal text to DOUBLE; other text, NaN and infinities are NULL."""
    v = F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def finite_double(c: Column) -> Column:
    """A numeric column as DOUBLE with NaN and infinities turned into NULL."""
    v = c.cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def icd_category(code: Column) -> Column:
    """Upper-case, keep letters and digits, take three characters; NULL unless letter+2 digits."""
    cat = F.substring(F.regexp_replace(F.upper(code), "[^A-Z0-9]", ""), 1, 3)
    return F.when(cat.rlike(ICD_CATEGORY), cat)


def pipe_join_distinct(values: Column) -> Column:
    """Sorted distinct non-blank strings of an array joined by ' | '; NULL when none."""
    kept = F.filter(F.array_distinct(values), lambda v: F.trim(v) != "")
    return F.nullif(F.array_join(F.array_sort(kept), LIST_SEPARATOR), F.lit(""))


def timestamp_ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_of_day(ts: Column) -> Column:
    """Time of day of a timestamp, in seconds."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def age_in_years(birth: Column, as_of: dt.datetime) -> Column:
    """Whole days from birth to `as_of` (floored) divided by 365.25.

    The day count is `datediff` on dates, less one when the birth time of day is later
    than that of `as_of`, which floors the exact difference.
    """
    as_of_col = timestamp_ntz_literal(as_of)
    days = F.datediff(F.to_date(as_of_col), F.to_date(birth))

    days = days - F.when(seconds_of_day(birth) > seconds_of_day(as_of_col), 1).otherwise(0)
    return days.cast("double") / F.lit(365.25)


def whole_days_between(start: Column, end: Column) -> Column:
    """Floored whole days from `start` to `end` (negative when `end` is earlier)."""
    days = F.datediff(F.to_date(end), F.to_date(start))
    return days - F.when(seconds_of_day(start) > seconds_of_day(end), 1).otherwise(0)
