"""Ranking, top-k and sorted positions.

A position over a whole table (row 1, 2, 3 ... in sorted order) is usually written as
``row_number() over (order by ...)``, which Spark runs in a single task. ``sorted_positions``
instead range-partitions the rows, numbers them inside each sorted partition, and adds the row
counts of earlier partitions, which come from a small per-partition count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weir.session import work_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sorted_positions(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    out: str = "position",
) -> DataFrame:
    """Add ``out``: 1, 2, ... in ``order`` within each value of ``groups``.

    ``groups`` are a few route or bucket columns. Rows are range-partitioned on
    ``groups + order`` and sorted inside each partition; a row's position is its index in the
    partition plus the number of rows of its group in earlier partitions. Rows that tie on every
    ordering column get consecutive positions in an unspecified order.
    """
    keys = _cols([*groups]) + _cols(order)
    work_root(df.sparkSession)
    # Written once to the shared checkpoint folder: both passes below (row counts per partition,
    # then positions) read these files instead of recomputing the input and its shuffle.
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumns(
        {"__pid": F.spark_partition_id(), "__idx": mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))}
    )
    counts = tagged.groupBy("__pid", *groups).agg(F.count(F.lit(1)).alias("__n"))
    # One row per (partition, group): bounded by the partition count times the group count.
    w_grp = (Window.partitionBy(*groups) if groups else Window).orderBy("__pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    w_part = Window.partitionBy("__pid").orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1) if groups else None
    offsets = counts.withColumn("__before_grp", F.coalesce(F.sum("__n").over(w_grp), F.lit(0)))
    if w_part is not None:
        offsets = offsets.withColumn("__before_part", F.coalesce(F.sum("__n").over(w_part), F.lit(0)))
    else:
        offsets = offsets.withColumn("__before_part", F.lit(0))
    offsets = F.broadcast(offsets.select("__pid", *groups, "__before_grp", "__before_part"))
    joined = tagged.join(offsets, on=["__pid", *groups], how="left")
    pos = F.col("__before_grp") + F.col("__idx") - F.col("__before_part") + 1
    return joined.withColumn(out, pos.cast("bigint")).drop("__pid", "__idx", "__before_grp", "__before_part")


def top_n_with_ties(df: DataFrame, value: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``value`` is at least the n-th largest; ties at the cutoff are all kept.

    The cutoff comes from a distributed top-n (``orderBy().limit(n)``), then the table is
    filtered by it. ``rank`` is 1 + the number of rows with a larger value: at most ``n`` distinct
    values reach the cutoff, so ranks are computed on that small table and broadcast back, even
    when very many rows tie at the cutoff.
    """
    cutoff = df.select(value).orderBy(F.col(value).desc()).limit(n).agg(F.min(value).alias("__cut"))
    kept = df.join(F.broadcast(cutoff), F.col(value) >= F.col("__cut")).drop("__cut")
    # At most n distinct values reach the cutoff: rank them on that small table, then join back.
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(value, (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("bigint").alias(rank_col))
    return kept.join(F.broadcast(ranks), on=value, how="inner")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n in ``order`` (ties cut by ``order``'s last column).

    ``row_number() <= n`` is planned as a group limit that also runs before the shuffle, so a hot
    group sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n (a distributed take-ordered)."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
