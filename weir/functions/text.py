"""Tokenising and field splitting as column expressions.

Log lines in these jobs are split the way Java's ``String.split`` does it: empty tokens at the
end are dropped, inner empty tokens are kept, and an empty string gives one empty token. Spark's
``split`` keeps trailing empty tokens, so the separator run at the end is stripped first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(c: Column | str, sep: str) -> Column:
    """Tokens of ``c`` split at the literal ``sep``, trailing empty tokens dropped.

    ``"a  b "`` gives ``["a", "", "b"]``; ``"   "`` gives ``[]``; ``""`` gives ``[""]``;
    NULL gives NULL.
    """
    col = _col(c)
    pattern = re.escape(sep)
    stripped = F.regexp_replace(col, f"(?:{pattern})+\\z", "")
    return (
        F.when(col.isNull(), F.lit(None).cast("array<string>"))
        .when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern))
    )


def words(c: Column | str) -> Column:
    """Space-separated words of a line (U+0020 only; tabs and punctuation stay inside words)."""
    return split_dropping_trailing(c, " ")


def strip_line_end(c: Column | str) -> Column:
    """Remove trailing carriage returns, tabs and spaces from a raw log line."""
    return F.regexp_replace(_col(c), "[\\r\\t ]+\\z", "")


def is_unsigned_int(c: Column | str, type_name: str = "bigint") -> Column:
    """True when the text is a plain unsigned decimal integer that fits ``type_name``."""
    col = _col(c)
    return col.rlike("^[0-9]+\\z") & col.try_cast(type_name).isNotNull()
