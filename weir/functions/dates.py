"""Date parsing and date ranges as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YMD_PATTERN = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c: Column | str) -> Column:
    """Year-month-day text, zero padded or not, as a DATE; NULL unless it is a real calendar date.

    ``2025-3-7`` and ``2025-03-07`` are the same date; ``2025-02-30``, ``n/a``, blank text and
    NULL give NULL (no rolling over into the next month).
    """
    col = _col(c)
    return F.when(col.rlike(YMD_PATTERN), F.try_to_date(col, "yyyy-M-d"))


def is_blank(c: Column | str) -> Column:
    """NULL, empty, or only spaces."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == "")


def date_range(start: Column | str, end: Column | str) -> Column:
    """All dates from ``start`` to ``end``, both included; empty when ``end`` is before ``start``.

    Both arguments are DATE columns; NULL in either gives NULL. Equal ends give one date.
    """
    s, e = _col(start), _col(end)
    return (
        F.when(s.isNull() | e.isNull(), F.lit(None).cast("array<date>"))
        .when(e < s, F.array().cast("array<date>"))
        .otherwise(F.sequence(s, e, F.expr("INTERVAL 1 DAY")))
    )


def epoch_day(c: Column | str) -> Column:
    """Days since 1970-01-01 of a DATE, as a BIGINT (handy as a numeric ordering key)."""
    return F.unix_date(_col(c)).cast("bigint")
