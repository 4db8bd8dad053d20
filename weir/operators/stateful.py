"""Per-row stateful folds in arrival order, in batch form.

Each operator emits one result per input row: the state of the row's key after (or before) the
row. Associative folds (sums, counts, maxima, "latest value") are blocked running scans, and
running top-k lists are ``k`` running maxima. Full histograms have no built-in window aggregate,
so each ``(key, block)`` group is folded in pandas. Where a key goes on from an earlier block, the fold
is seeded with the state at the end of that block, from the small per-block summaries.
"""

from __future__ import annotations

import bisect
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weir.operators.ranking import top_n_per_group
from weir.operators.scan import BLOCK, running, seeded_stream, with_blocks


def _groups(pdf: pd.DataFrame, keys: list[str]):
    """Group identity of each row of a batch, as tuples."""
    return list(zip(*(pdf[k].tolist() for k in keys)))


def _largest_so_far(df: DataFrame, part: list[str], order: list[str], value: str, k: int, out: str) -> DataFrame:
    """Add ``out``: the ``k`` largest non-NULL values up to each row of its partition, descending.

    The smaller of each value and the maximum before it is passed on to the next running maximum:
    what is passed on, together with the maximum, is always all values so far.
    """
    earlier = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    levels = df.withColumn("__v", F.col(value))
    for i in range(k):
        both = F.col("__v").isNotNull() & F.col("__before").isNotNull()
        levels = (
            levels.withColumn("__before", F.max("__v").over(earlier))
            .withColumn(f"__top{i}", F.greatest("__v", "__before"))
            .withColumn("__v", F.when(both, F.least("__v", "__before")))
        )
    tops = [f"__top{i}" for i in range(k)]
    return levels.withColumn(out, F.array_compact(F.array(*tops))).drop("__v", "__before", *tops)


def running_top_k(df: DataFrame, key: str, value: str, order: str, k: int = 3, out: str = "top") -> DataFrame:
    """``(order, key, out)``: after each row, the ``k`` largest non-NULL values of its key so far,
    descending, duplicates kept.

    Each block's rows get the largest values within the block. What a key's earlier blocks add
    comes from a table of at most ``k`` values per (key, block), each block's own top ``k``.
    """
    blocked = with_blocks(df.select(key, value, order), order)
    here = _largest_so_far(blocked, [key, BLOCK], [order], value, k, "__here")
    tops = top_n_per_group(blocked.where(F.col(value).isNotNull()), [key, BLOCK], [F.col(value).desc(), F.col(order).asc()], k, "__r")
    # A row without a value ahead of each block's values meets exactly those of earlier blocks.
    heads = blocked.select(key, BLOCK).distinct().withColumn("__r", F.lit(0))
    summary = tops.select(key, BLOCK, value, "__r").unionByName(heads, allowMissingColumns=True)
    carried = _largest_so_far(summary, [key], [BLOCK, "__r"], value, k, "__carried").where(F.col("__r") == 0)
    same = F.col(f"h.{key}").eqNullSafe(F.col(f"c.{key}")) & (F.col(f"h.{BLOCK}") == F.col(f"c.{BLOCK}"))
    joined = here.alias("h").join(carried.select(key, BLOCK, "__carried").alias("c"), same)
    merged = F.slice(F.sort_array(F.concat("__here", "__carried"), asc=False), 1, k)
    return joined.select(f"h.{order}", f"h.{key}", merged.alias(out))


def running_histogram(df: DataFrame, key: str, value: str, order: str, out: str = "histogram") -> DataFrame:
    """``(order, key, out)``: after each row, how often each non-NULL value has occurred so far for
    its key, as a map (a NULL value leaves the map unchanged).

    Blocks are ranges of key and order, so most keys lie in one block and are folded where they are.
    Only the rows with which a key goes on in a further block are shuffled again, to meet their seed:
    the counts of the key's earlier blocks (one small row per block and value, folded per key). The
    output itself holds one map per row.
    """
    blocked = with_blocks(df.select(key, value, order), order, within=[key])
    spans = blocked.groupBy(F.col(key).alias("__key")).agg(F.min(BLOCK).alias("__first"), F.max(BLOCK).alias("__last"))
    cut = F.broadcast(spans.where("__first < __last"))  # fewer keys than blocks
    is_cut = F.col(key).eqNullSafe(F.col("__key"))
    goes_on = is_cut & (F.col(BLOCK) > F.col("__first"))
    summary = blocked.join(cut, is_cut, "left_semi").groupBy(key, BLOCK, value).agg(F.count(F.lit(1)).alias("__c"))

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        acc: Counter = Counter()
        rows = []
        for blk, part in pdf.groupby(BLOCK, sort=True):
            rows += [(pdf[key].iloc[0], int(blk), v, c) for v, c in acc.items()]
            for v, c in zip(part[value], part["__c"]):
                if not pd.isna(v):
                    acc[int(v)] += int(c)
        return pd.DataFrame(rows, columns=[key, BLOCK, value, "__count"])

    seeds = summary.groupBy(key).applyInPandas(carry, f"{key} string, {BLOCK} int, {value} int, __count bigint")
    seeded = seeded_stream(blocked.join(cut, goes_on, "left_semi"), seeds, [key], order)
    in_place = blocked.join(cut, goes_on, "left_anti").sortWithinPartitions(key, order).withColumn("__seed", F.lit(False))
    stream = in_place.unionByName(seeded, allowMissingColumns=True)

    def fold(batches):
        current = None
        acc: dict = {}
        keys_sorted: list = []
        for pdf in batches:
            groups = _groups(pdf, [key, BLOCK])
            is_seed = pdf["__seed"].tolist()
            vals, counts = pdf[value].tolist(), pdf["__count"].tolist()
            seqs = pdf[order].tolist()
            orders, ids, ks, cs = [], [], [], []
            for i, g in enumerate(groups):
                if g != current:
                    current, acc, keys_sorted = g, {}, []
                v = vals[i]
                if is_seed[i]:
                    acc[int(v)] = int(counts[i])
                    bisect.insort(keys_sorted, int(v))
                    continue
                if v is not None and v == v:
                    v = int(v)
                    if v in acc:
                        acc[v] += 1
                    else:
                        acc[v] = 1
                        bisect.insort(keys_sorted, v)
                orders.append(seqs[i])
                ids.append(g[0])
                ks.append(list(keys_sorted))
                cs.append([acc[x] for x in keys_sorted])
            if orders:  # a batch can hold seeds alone
                yield pd.DataFrame({order: pd.Series(orders, dtype="int64"), key: ids, "__keys": ks, "__counts": cs})

    folded = stream.mapInPandas(fold, f"{order} bigint, {key} string, __keys array<int>, __counts array<bigint>")
    return folded.select(order, key, F.map_from_arrays("__keys", "__counts").alias(out))


def last_value_with_ttl(
    df: DataFrame, key: str, value: str, ts: str, order: str, ttl_seconds: int = 5, store_above: int = 10, out: str = "last_value"
) -> DataFrame:
    """Per row: the key's stored value before the row, if it has not expired; then store the row's
    value if it is above ``store_above``. Reading or writing the value renews its time to live.

    Because every access renews the value, it survives exactly while consecutive rows of the key
    are at most ``ttl`` seconds apart. So the value seen by a row is the latest value above
    ``store_above`` among earlier rows of the same *run* (a run breaks where the gap to the
    previous row exceeds the TTL). That is three blocked running maxima: the previous row's time,
    the start of the current run, and the latest stored value.
    """
    blocked = with_blocks(df, order)
    s1 = running(
        blocked, [key], order,
        {
            "__prev": ("max", F.struct(F.col(order).alias("o"), F.col(ts).alias("t"))),
            "__hi": ("max", F.when(F.col(value) > store_above, F.struct(F.col(order).alias("o"), F.col(value).alias("v")))),
        },
        inclusive=False,
    )
    brk = F.col("__prev").isNull() | (F.col(ts) - F.col("__prev")["t"] > ttl_seconds)
    s2 = running(s1.withColumn("__brk", brk), [key], order, {"__run": ("max", F.when(F.col("__brk"), F.col(order)))}, inclusive=True)
    alive = F.col("__hi").isNotNull() & (F.col("__hi")["o"] >= F.col("__run"))
    return s2.withColumn(out, F.when(alive, F.col("__hi")["v"])).drop("__prev", "__hi", "__brk", "__run", BLOCK)


def sum_changelog(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """A running per-key sum as changelog rows: ``+I`` for the first value, then ``-U`` (old sum,
    step 1) and ``+U`` (new sum, step 2) for each later one. NULL values give nothing."""
    nn = df.where(F.col(value).isNotNull())
    r = running(
        nn, [key], order,
        {"__s": ("sum", F.col(value).cast("long")), "__c": ("count", F.lit(1))},
        inclusive=True,
    )
    first = F.array(F.struct(F.lit(1).alias("step"), F.lit("+I").alias("op"), F.col("__s").alias("vc_sum")))
    later = F.array(
        F.struct(F.lit(1).alias("step"), F.lit("-U").alias("op"), (F.col("__s") - F.col(value)).alias("vc_sum")),
        F.struct(F.lit(2).alias("step"), F.lit("+U").alias("op"), F.col("__s").alias("vc_sum")),
    )
    rows = r.select(order, key, F.explode(F.when(F.col("__c") == 1, first).otherwise(later)).alias("__e"))
    return rows.select(order, F.col("__e.step").cast("int").alias("step"), key, F.col("__e.op").alias("op"), F.col("__e.vc_sum").cast("bigint").alias("vc_sum"))
