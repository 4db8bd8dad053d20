"""Column expressions over text that several operators share. All run inside the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ASCII white space characters that separate words: space, tab, line feeds and returns.
WHITE = " \t\n\x0b\f\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    ``lower`` also changes letters beyond ASCII, so it is used only where the text has none (its
    length in bytes equals its length in characters); it is many times faster than ``translate``.
    """
    slow = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(slow)


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words of a text in order (an empty array for a text without words)."""
    trimmed = F.btrim(text, F.lit(WHITE))
    words = F.split(trimmed, WHITE_RUN)
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(F.transform(words, lambda w: F.xxhash64(w)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside the function of ``transform`` or ``filter`` is otherwise computed
    again for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
