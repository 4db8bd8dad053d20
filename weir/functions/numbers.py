"""Exact numeric helpers: half-up rounding of a ratio of integers, padding and hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column | str, b: Column | str) -> Column:
    """Floor division of non-negative integers, exact at any size (DECIMAL(38,0) arithmetic).

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the decimal quotient has no rounding.
    """
    x = _col(a).cast("decimal(38,0)")
    y = _col(b).cast("decimal(38,0)")
    return ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")


def ratio_half_up(num: Column | str, den: Column | str, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, as DECIMAL(38, digits).

    Computed in integers (``(2 * |num| * 10^d + den) div (2 * den)``), so there is no binary
    floating-point error and no double rounding. NULL when ``den`` is 0 or NULL.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    scale = F.lit(10 ** digits).cast("decimal(38,0)")
    q = int_div(F.lit(2) * F.abs(n) * scale + d, F.lit(2) * d)
    signed = F.when(n < 0, -q).otherwise(q)
    value = (signed / scale).cast(f"decimal(38,{digits})")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(f"decimal(38,{digits})")).otherwise(value)


def percent_text(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` rounded half up to one decimal, written with exactly one decimal."""
    tenths = int_div(F.lit(2000) * _col(part).cast("decimal(38,0)") + _col(whole), F.lit(2) * _col(whole))
    units = int_div(tenths, F.lit(10)).cast("string")
    digit = F.pmod(tenths, F.lit(10).cast("decimal(38,0)")).cast("decimal(38,0)").cast("string")
    return F.concat(units, F.lit("."), digit, F.lit("%"))


def pad_repeat(c: Column | str, width: int = 8, pad: str = "0") -> Column:
    """Prepend ``pad`` once for each character the text is shorter than ``width``; never truncate."""
    text = _col(c).cast("string")
    return F.concat(F.repeat(F.lit(pad), F.greatest(F.lit(0), F.lit(width) - F.length(text))), text)


def fingerprint(*cols: str) -> Column:
    """A stable 64-bit hash of the given columns; NULL is hashed as its own value.

    ``xxhash64`` skips NULL inputs, so a NULL flag per column is hashed along with the values.
    The result is the same in every run and on every cluster.
    """
    parts = []
    for c in cols:
        parts.extend([F.col(c), F.col(c).isNull()])
    return F.xxhash64(*parts)
