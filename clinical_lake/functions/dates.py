"""Date parsing by text shape.

Each value's shape picks its format; a value that has a known shape but names an
impossible date is NULL, with no second attempt under another format.

| Shape                               | Format                                  |
|-------------------------------------|-----------------------------------------|
| NN/NN/NNNN                          | MM/dd/yyyy (dd/MM/yyyy when day-first)  |
| NN-NN-NNNN                          | MM-dd-yyyy (dd-MM-yyyy when day-first)  |
| yyyy-MM-dd or yyyy/MM/dd [Thh:mm:ss] | ISO date, time of day kept             |
| 'Mon d, yyyy' or 'd Mon yyyy'        | midnight of that day                   |
| anything else                        | NULL                                   |

Results are TIMESTAMP_NTZ and never depend on the session time zone: date-only shapes
go through `try_to_date`, and ISO date-times are assembled from their digits with
`try_make_timestamp_ntz` (an impossible date or time gives NULL).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SLASH_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
DASH_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
ISO_SHAPE = r"^[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}(T.*)?$"
MONTH_NAME_SHAPE = r"^([A-Za-z]{3} [0-9]{1,2}, [0-9]{4}|[0-9]{1,2} [A-Za-z]{3} [0-9]{4})$"

# Finer shapes, so that each value is tried with the one format its shape implies
# (a failed attempt costs a parse exception per cell).
ISO_DATE_ONLY = r"^[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}$"
ISO_SECONDS = r"^[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
MONTH_FIRST_SHORT = r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$"
DAY_FIRST_SHORT = r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$"


@dataclass(frozen=True)
class DateRules:
    """How ambiguous numeric shapes are read for one column."""

    slash_dayfirst: bool = False
    dash_dayfirst: bool = False


MONTH_FIRST = DateRules()
DASH_DAY_FIRST = DateRules(dash_dayfirst=True)


def _date(c: Column, fmt: str) -> Column:
    """Midnight of a date-only text, independent of any time zone."""
    return F.try_to_date(c, fmt).cast("timestamp_ntz")


def _iso_datetime(iso: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss' assembled from its digits; NULL when not a real instant."""
    year, month, day, hour, minute, second = (
        F.substring(iso, start, length).cast("int") for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))
    )
    return F.when(second < 60, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def date_shape(c: Column) -> Column:
    """Name of the text shape of a cleaned date cell."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(SLASH_SHAPE), F.lit("slash"))
        .when(c.rlike(DASH_SHAPE), F.lit("dash"))
        .when(c.rlike(ISO_SHAPE), F.lit("iso"))
        .when(c.rlike(MONTH_NAME_SHAPE), F.lit("month_name"))
        .otherwise(F.lit("other"))
    )


def parse_date(c: Column, rules: DateRules = MONTH_FIRST) -> Column:
    """Parse cleaned date text (or pass through a timestamp truncated to midnight)."""
    slash_fmt = "dd/MM/yyyy" if rules.slash_dayfirst else "MM/dd/yyyy"
    dash_fmt = "dd-MM-yyyy" if rules.dash_dayfirst else "MM-dd-yyyy"
    return (
        F.when(c.rlike(SLASH_SHAPE), _date(c, slash_fmt))
        .when(c.rlike(DASH_SHAPE), _date(c, dash_fmt))
        .when(c.rlike(ISO_DATE_ONLY), _date(F.translate(c, "/", "-"), "yyyy-MM-dd"))
        .when(c.rlike(ISO_SECONDS), _iso_datetime(c))
        .when(c.rlike(MONTH_FIRST_SHORT), _date(c, "MMM d, yyyy"))
        .when(c.rlike(DAY_FIRST_SHORT), _date(c, "d MMM yyyy"))
    )


def midnight(c: Column) -> Column:
    """Truncate a timestamp to the start of its day, keeping TIMESTAMP_NTZ."""
    return F.to_date(c).cast("timestamp_ntz")
