"""Running (prefix) aggregates that stay parallel when one key holds a large share of the rows.

A running aggregate ``agg(v) over (partition by key order by seq)`` puts every row of a key into
one task. When one sensor holds a third of all readings, or when the prefix runs over the whole
stream (a watermark is the maximum event time seen so far), that task holds a third of the data
or all of it.

The operators here range-partition the rows by ``order`` once, write them to the shared checkpoint
folder, and call each partition a block (equal values share one). Each prefix is then computed in
two levels:

1. within ``(key, block)``: an ordinary running window, one bounded partition per task;
2. per ``(key, block)``: the block's total; a running aggregate over blocks gives the carry-in
   from all earlier blocks of the key. This table has one row per non-empty ``(key, block)``.

The result is the carry-in combined with the local prefix. It is exact for associative
aggregates: sums, counts, maxima and minima (of numbers or of structs, which gives
"value of the latest row" and "row of the largest value").
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weir.session import default_parallelism, materialize

BLOCK = "_blk"

_AGG: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "count": F.count,
    "max": F.max,
    "min": F.min,
}
# How block totals of each kind combine across blocks.
_MERGE: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "count": F.sum,
    "max": F.max,
    "min": F.min,
}


def with_blocks(df: DataFrame, order: str, n_blocks: int | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once, with ``_blk``: the number of the contiguous ``order`` range the row falls in.

    Blocks hold about equal row counts, rows with equal ``order`` share a block, and a larger
    ``order`` never has a smaller block number (NULL comes first). There are as many blocks as
    shuffle partitions unless ``n_blocks`` says otherwise; adaptive execution joins small ones.
    Every pass over the blocks reads the written rows, so ``df`` itself is computed once.

    With ``within``, blocks are ranges of those columns and then of ``order``: most groups lie in one
    block, and the border between two blocks cuts one group at most.
    """
    if BLOCK in df.columns:
        return df
    ranged = df.repartitionByRange(n_blocks, *within, order) if n_blocks else df.repartitionByRange(*within, order)
    return materialize(ranged.withColumn(BLOCK, F.spark_partition_id()))


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    aggs: Mapping[str, tuple[str, Column]],
    inclusive: bool = True,
    n_blocks: int | None = None,
) -> DataFrame:
    """Add one column per entry of ``aggs``: a running aggregate per ``keys`` in ``order``.

    ``aggs`` maps an output name to ``(kind, expression)`` with kind ``sum``, ``count``, ``max``
    or ``min``. With ``inclusive`` the frame is every row of the key whose ``order`` is at most
    the row's own (peers included); otherwise only rows with a strictly smaller ``order``.
    ``order`` must be an integral column. An existing ``_blk`` column is reused and kept, so
    several passes can share one block layout; otherwise blocks are made and dropped.
    """
    keep_blocks = BLOCK in df.columns
    blocked = with_blocks(df, order, n_blocks)
    # Keys as non-NULL values plus NULL flags, so that rows with a NULL key form one group in the
    # windows and still meet their carry-in in the (plain equality) join.
    surrogate = {}
    for k in keys:
        dtype = blocked.schema[k].dataType.simpleString()
        filler = F.lit(0).cast(dtype) if dtype in ("tinyint", "smallint", "int", "bigint", "float", "double") else F.lit("")
        value = F.col(k) if dtype in ("tinyint", "smallint", "int", "bigint", "float", "double", "string") else F.col(k).cast("string")
        surrogate[f"__kv_{k}"] = F.coalesce(value, filler)
        surrogate[f"__kn_{k}"] = F.col(k).isNull()
    skeys = list(surrogate)
    part = [*skeys, BLOCK]
    names = list(aggs)
    # The original key columns are dropped (and restored at the end) so keys are shuffled once.
    staged = blocked.withColumns({**surrogate, **{f"__in_{n}": aggs[n][1] for n in names}}).drop(*keys)
    restore = {
        k: F.when(F.col(f"__kn_{k}"), F.lit(None)).otherwise(F.col(f"__kv_{k}")).cast(blocked.schema[k].dataType) for k in keys
    }

    upper = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*part).orderBy(order).rangeBetween(Window.unboundedPreceding, upper)
    local = staged.withColumns({f"__loc_{n}": _AGG[aggs[n][0]](F.col(f"__in_{n}")).over(local_w) for n in names})

    totals = staged.groupBy(*part).agg(*[_AGG[aggs[n][0]](F.col(f"__in_{n}")).alias(f"__tot_{n}") for n in names])
    carry_w = (Window.partitionBy(*skeys) if skeys else Window).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *part, *[_MERGE[aggs[n][0]](F.col(f"__tot_{n}")).over(carry_w).alias(f"__pre_{n}") for n in names]
    )
    if not keys:
        # One row per block: the block count bounds its size.
        carry = F.broadcast(carry)
    joined = local.join(carry, on=part, how="left")

    out = {}
    for n in names:
        kind = aggs[n][0]
        pre, loc = F.col(f"__pre_{n}"), F.col(f"__loc_{n}")
        if kind == "count":
            out[n] = F.coalesce(pre, F.lit(0)) + F.coalesce(loc, F.lit(0))
        elif kind == "sum":
            out[n] = F.when(pre.isNull() & loc.isNull(), F.lit(None)).otherwise(
                F.coalesce(pre, F.lit(0)) + F.coalesce(loc, F.lit(0))
            )
        elif kind == "max":
            out[n] = F.greatest(pre, loc)
        else:
            out[n] = F.least(pre, loc)
    result = joined.withColumns({**out, **restore})
    columns = [c for c in blocked.columns if keep_blocks or c != BLOCK]
    return result.select(*columns, *[n for n in names if n not in columns])


def prior_max(df: DataFrame, value: str, order: str, out: str = "prior_max", n_blocks: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among all rows with a smaller ``order`` (NULL for the first).

    Over a whole stream this is the event-time high-water mark each row met on arrival. It is
    computed in blocks, so no task sees more than one block of rows.
    """
    return running(df, [], order, {out: ("max", F.col(value))}, inclusive=False, n_blocks=n_blocks)


def seeded_stream(df: DataFrame, seeds: DataFrame, keys: Sequence[str], order: str, partitions: int | None = None) -> DataFrame:
    """Rows of ``df`` and their groups' seed rows, laid out for a sequential fold per partition.

    ``df`` and ``seeds`` both carry ``keys`` and ``_blk``; ``seeds`` has any number of rows per
    ``(keys, block)`` group and its own payload columns. The result holds both, flagged by
    ``__seed``, hash-partitioned by ``(keys, block)`` into an explicit number of partitions and
    sorted so that each group's seed rows come first, followed by its rows in ``order``. A
    ``mapInPandas`` function can then fold every group in one pass over its partition, carrying
    state across Arrow batches; each group is one block of one key, so a hot key is spread over
    as many tasks as there are blocks.
    """
    part = [*keys, BLOCK]
    n = partitions or default_parallelism(df.sparkSession)
    rows = df.withColumn("__seed", F.lit(False))
    marks = seeds.withColumn("__seed", F.lit(True))
    merged = rows.unionByName(marks, allowMissingColumns=True)
    return merged.repartition(n, *part).sortWithinPartitions(*part, F.col("__seed").desc(), order)
