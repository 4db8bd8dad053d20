"""Joins: lookups, time-bucketed interval joins and as-of lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join ``fact`` to a lookup table; a miss gives NULLs with ``how='left'``.

    Spark broadcasts the lookup side when its measured size is under the session's limit.
    """
    return fact.join(dim, on=on, how=how)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    left_time: str,
    right_time: str,
    lower_seconds: int,
    upper_seconds: int,
) -> DataFrame:
    """Pairs with equal keys (``left_keys[i] == right_keys[i]``) and ``left_time + lower <= right_time <= left_time + upper``.

    Both times are TIMESTAMP columns. Besides the keys, the join also matches on a time bucket of
    width ``upper - lower``: each right row is copied into the (two or three) left buckets it can
    pair with, so a key with many rows only compares rows that are close in time.
    """
    width = max(1, upper_seconds - lower_seconds)
    lsec = F.unix_seconds(F.col(left_time))
    rsec = F.unix_seconds(F.col(right_time))
    lb = left.withColumn("__lbucket", F.floor(lsec / width))
    first = F.floor((rsec - upper_seconds) / width)
    last = F.floor((rsec - lower_seconds) / width)
    rb = right.withColumn("__rbucket", F.explode(F.sequence(first, last)))
    cond = [F.col(lk) == F.col(rk) for lk, rk in zip(left_keys, right_keys)] + [F.col("__lbucket") == F.col("__rbucket")]
    joined = lb.join(rb, cond, "inner")
    lt, rt = F.unix_seconds(F.col(left_time)), F.unix_seconds(F.col(right_time))
    return joined.where((rt >= lt + lower_seconds) & (rt <= lt + upper_seconds)).drop("__lbucket", "__rbucket")
