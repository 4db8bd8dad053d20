"""Data layout: which rows land in which output, and how outputs are balanced.

Outputs are folders (``write.partitionBy``) or shuffle partitions; the rule that assigns a row is
a column expression, so it is evaluated inside generated code and is the same on every retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weir.session import work_root


def bucket_by_prefix(c: str, prefixes: Sequence[str], out: str = "bucket") -> Column:
    """Bucket ``i`` for the ``i``-th prefix the text starts with; ``len(prefixes)`` for any other."""
    expr = F.lit(len(prefixes))
    for i in reversed(range(len(prefixes))):
        expr = F.when(F.col(c).startswith(prefixes[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int").alias(out)


def bucket_by_modulo(c: str, n: int, out: str = "bucket") -> Column:
    """Non-negative remainder of an integer key modulo ``n`` (negative keys too)."""
    return F.pmod(F.col(c), F.lit(n)).cast("int").alias(out)


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str = "main", out: str = "route") -> DataFrame:
    """Exclusive first-match routing: the first rule whose condition holds names the row's output."""
    expr = F.lit(default)
    for name, cond in reversed(list(rules)):
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return df.withColumn(out, expr)


def split_by_filter(df: DataFrame, predicates: dict[str, Column]) -> dict[str, DataFrame]:
    """Independent filters on one input: a row may be in several outputs, or in none."""
    return {name: df.where(cond) for name, cond in predicates.items()}


def cluster_by_key(df: DataFrame, keys: Sequence[str], n: int | None = None, how: str = "hash") -> DataFrame:
    """Put all rows with equal keys in one partition, by hash or by key range."""
    cols = [F.col(k) for k in keys]
    if how == "range":
        return df.repartitionByRange(n, *cols) if n else df.repartitionByRange(*cols)
    return df.repartition(n, *cols) if n else df.repartition(*cols)


def rebalance(df: DataFrame, n: int | None = None) -> DataFrame:
    """Even out skewed partitions (round robin; adaptive execution splits large ones), or gather
    into ``n`` outputs."""
    return df.repartition(n) if n else df.hint("rebalance")


def map_lookup(c: str, mapping: dict, out: str | None = None) -> Column:
    """Translate values through a small literal dictionary; a miss gives NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    expr = F.try_element_at(F.create_map(*pairs), F.col(c))
    return expr.alias(out) if out else expr


def fan_out(df: DataFrame, branches: dict, checkpoint: bool = True) -> dict[str, DataFrame]:
    """Several results from one materialised intermediate.

    With ``checkpoint`` the intermediate is written once to the shared checkpoint folder and every
    branch reads it, so the work before it is not repeated per branch.
    """
    base = df
    if checkpoint:
        work_root(df.sparkSession)
        base = df.checkpoint(eager=True)
    return {name: fn(base) for name, fn in branches.items()}
