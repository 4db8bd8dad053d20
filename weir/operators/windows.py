"""Event-time windows over epoch-second timestamps: tumbling, sliding, sessions and count windows.

Windows are epoch aligned and half open, ``[start, start + size)``. Window arithmetic is done on
BIGINT seconds (cheaper than building window structs) and turned into TIMESTAMP columns at the
end. Sessions and count windows need an order inside each key; they use the blocked running
scans of ``weir.operators.scan`` so a key with many rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weir.operators.scan import BLOCK, running, with_blocks


def tumbling_start(ts: Column | str, size: int) -> Column:
    """Start (epoch seconds) of the ``size``-second tumbling window holding ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return t - F.pmod(t, F.lit(size))


def sliding_starts(ts: Column | str, size: int, slide: int) -> Column:
    """Starts of every ``size``-second window sliding by ``slide`` that holds ``ts`` (``size / slide`` of them)."""
    last = tumbling_start(ts, slide)
    return F.sequence(last - F.lit(size - slide), last, F.lit(slide))


def as_timestamp(seconds: Column | str) -> Column:
    return F.timestamp_seconds(F.col(seconds) if isinstance(seconds, str) else seconds)


def window_aggregate(
    df: DataFrame, keys: Sequence[str], ts: str, aggs: Sequence[Column], size: int, slide: int | None = None
) -> DataFrame:
    """Aggregates per ``keys`` and tumbling (or sliding) window, with ``window_start``/``window_end``.

    Every row counts, whatever its arrival. The aggregation is partial (map-side) per window, so a
    hot key does not meet a single task until its per-window partial results are merged.
    """
    if slide is None or slide == size:
        staged = df.withColumn("__ws", tumbling_start(ts, size))
    else:
        staged = df.withColumn("__ws", F.explode(sliding_starts(ts, size, slide)))
    out = staged.groupBy(*keys, "__ws").agg(*aggs)
    return out.withColumns(
        {"window_start": as_timestamp("__ws"), "window_end": as_timestamp(F.col("__ws") + size)}
    ).drop("__ws")


def sessions(df: DataFrame, key: str, ts: str, gap: Column, value: str = "vc") -> DataFrame:
    """Activity sessions per ``key``: each row covers ``[ts, ts + gap)``; overlapping rows merge.

    A row starts a new session when its ``ts`` is at or after the end of every earlier row of the
    key (rows with equal ``ts`` stay together). With a fixed gap this is "a new session after
    ``gap`` seconds without rows"; ``gap`` may also differ per row. Output per session:
    ``session_start``, ``session_end`` (the largest ``ts + gap``), ``row_count`` and
    ``<value>_sum`` (NULL when all values are NULL). Arrival order is irrelevant.

    Rows are first reduced to one per ``(key, ts)`` (a partial aggregation), so the ordered scans
    in blocks of ``ts`` see each instant once, however many rows share it.
    """
    per_instant = df.groupBy(key, ts).agg(
        F.max(F.col(ts) + gap).alias("__end"), F.count(F.lit(1)).alias("__n"), F.sum(F.col(value).cast("long")).alias("__s")
    )
    staged = with_blocks(per_instant, ts)
    with_prev = running(staged, [key], ts, {"__prev_end": ("max", F.col("__end"))}, inclusive=False)
    starts = with_prev.withColumn("__start_flag", F.col("__prev_end").isNull() | (F.col(ts) >= F.col("__prev_end")))
    tagged = running(starts, [key], ts, {"__sess": ("max", F.when(F.col("__start_flag"), F.col(ts)))}, inclusive=True)
    out = tagged.groupBy(key, "__sess").agg(
        F.max("__end").alias("__send"), F.sum("__n").alias("row_count"), F.sum("__s").alias(f"{value}_sum")
    )
    return out.select(
        key, as_timestamp("__sess").alias("session_start"), as_timestamp("__send").alias("session_end"),
        "row_count", f"{value}_sum",
    )


def arrival_numbers(df: DataFrame, key: str, order: str, out: str = "row_no") -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` (a blocked running count)."""
    blocked = with_blocks(df, order)
    numbered = running(blocked, [key], order, {out: ("count", F.lit(1))}, inclusive=True)
    return numbered.drop(BLOCK)


def count_windows(df: DataFrame, key: str, order: str, size: int, aggs: Sequence[Column]) -> DataFrame:
    """Consecutive blocks of ``size`` rows per key in ``order``; an incomplete last block is left out.

    Output: ``block_no`` (from 1), ``first_<order>``, ``last_<order>`` and ``aggs``.
    """
    numbered = arrival_numbers(df, key, order, "__rn")
    grouped = numbered.withColumn("block_no", F.floor((F.col("__rn") - 1) / size).cast("bigint") + 1)
    out = grouped.groupBy(key, "block_no").agg(
        F.count(F.lit(1)).alias("__n"), F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}"), *aggs
    )
    return out.where(F.col("__n") == size).drop("__n")


def sliding_count_windows(df: DataFrame, key: str, order: str, size: int, slide: int, aggs: Sequence[Column]) -> DataFrame:
    """Every ``slide``-th row of a key fires a window over its last ``size`` rows (fewer at the start).

    Row ``j`` belongs to the firings at rows ``k = j .. j + size - 1`` with ``k`` a multiple of
    ``slide``; a firing exists only when its row ``k`` exists. Output: ``fire_no = k / slide``,
    ``last_<order>``, ``row_count`` and ``aggs``.
    """
    numbered = arrival_numbers(df, key, order, "__rn")
    ks = F.filter(F.sequence(F.col("__rn"), F.col("__rn") + size - 1), lambda k: F.pmod(k, F.lit(slide)) == 0)
    exploded = numbered.withColumn("__k", F.explode(ks))
    out = exploded.groupBy(key, "__k").agg(
        F.max("__rn").alias("__maxrn"), F.max(order).alias(f"last_{order}"),
        F.count(F.lit(1)).cast("int").alias("row_count"), *aggs,
    )
    out = out.where(F.col("__maxrn") == F.col("__k"))
    return out.withColumn("fire_no", (F.col("__k") / slide).cast("bigint")).drop("__k", "__maxrn")
