"""Mixing sources to target weights.

Every source gets a share of the mix in proportion to its weight, but is repeated at most
``max_epochs`` times. Capped water-filling finds the shares: sources whose share exceeds their cap
are clamped to it, and what they leave is shared among the others by weight until none is above.
A source is then sampled as whole repetitions of all its documents and one repetition of a seeded
part of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of a source are dealt over this many ranges of their random tickets.
_RANGE_BITS = 12
#: Tasks that the documents of one source meet its plan in, so that a large source is no hot key.
_SPREAD = 64


def ticket(id_col: str, seed: int) -> Column:
    """The random number of a document: the same for the same id and seed in every run."""
    return F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"))


def water_level(sources: DataFrame, budget: float, max_epochs: float) -> float:
    """The level ``x`` at which the targets ``min(x * weight, max_epochs * source_size)`` add up to ``budget``.

    Infinite if all sources together hold less. Each round asks Spark for two sums over the
    sources, so their number is not limited.
    """
    cap = max_epochs * F.col("source_size")
    level = 0.0
    while True:
        clamped = F.col("weight") * level >= cap
        full, free = sources.agg(F.sum(F.when(clamped, cap)), F.sum(F.when(~clamped, F.col("weight")))).first()
        if not free:
            return math.inf
        raised = (budget - (full or 0.0)) / free
        if raised <= level:
            return level
        level = raised


def plan_mix(sizes: DataFrame, weights: DataFrame, budget_share: float = 1.0, max_epochs: float = 2.0, id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """One row per source: ``source, source_size, target, copies, last_ticket``.

    ``sizes`` has one row per document (id, ``source``, ``size``) and is read several times;
    ``weights`` has ``source`` and ``weight`` (> 0). The mix holds ``budget_share`` times the size
    of all documents. ``copies`` is the number of whole repetitions; documents whose ticket is below
    ``last_ticket`` are taken once more. These are chosen so that the taken size differs from the
    target by half a document at most. NULL is a source like any other; sources without size or
    weight get the target 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = totals.join(weights.withColumnRenamed("source", "__s"), F.col("source").eqNullSafe(F.col("__s")), "left").select(
        "source", "source_size", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")
    ).where("source_size is not null").checkpoint()
    everything = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources.where("weight > 0 and source_size > 0"), budget_share * everything, max_epochs)
    cap = max_epochs * F.col("source_size")
    filled = F.when(F.col("weight") > 0, cap if math.isinf(level) else F.least(cap, F.col("weight") * level)).otherwise(0.0)
    planned = sources.withColumn("target", filled).withColumn(
        "copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("part", F.col("target") - F.col("copies") * F.col("source_size"))

    # Find the ticket up to which a source's documents fill its part: first the range of tickets in
    # which that happens, from sums per range, then the place among the documents of that range.
    ranged = sizes.select("source", "size", ticket(id_col, seed).alias("ticket")).withColumn("range", F.shiftright("ticket", 64 - _RANGE_BITS))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    same_source = F.col("p.source").eqNullSafe(F.col("r.source"))
    crossing = (
        ranged.groupBy("source", "range").agg(F.sum("size").alias("held"))
        .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0))).alias("r")
        .join(planned.where("part > 0").alias("p"), same_source)
        .where("before <= part and part < before + held")
        .select("r.source", "range", "before", "part")
    )
    so_far = Window.partitionBy("r.source").orderBy("ticket").rowsBetween(Window.unboundedPreceding, -1)
    # The first document with more than half of its size beyond the part is the first not taken.
    cut = (
        ranged.alias("r").join(crossing.alias("p"), same_source & (F.col("r.range") == F.col("p.range")))
        .select("r.source", "r.range", "size", "ticket", "part", (F.col("before") + F.coalesce(F.sum("size").over(so_far), F.lit(0))).alias("before"))
        .groupBy("source", "range")
        .agg(F.min(F.when(F.col("before") + F.col("size") / 2 > F.col("part"), F.col("ticket"))).alias("first_left"), F.max("ticket").alias("last"))
        .select(F.col("source").alias("__s"), F.coalesce("first_left", F.col("last") + F.when(F.col("last") < (1 << 63) - 1, 1).otherwise(0)).alias("last_ticket"))
    )
    return planned.join(cut, F.col("source").eqNullSafe(F.col("__s")), "left").select("source", "source_size", "target", "copies", "last_ticket")


def copies_taken(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``n_copies`` (how often the mix holds the row) to ``docs``.

    The plan has one row per source, which is repeated ``_SPREAD`` times so that the documents of a
    large source meet it in many tasks. Rows with the same id are taken equally often.
    """
    columns = [c for c in docs.columns if c not in ("source_size", "target", "n_copies")]
    extra = F.when(ticket(id_col, seed) < F.col("last_ticket"), 1).otherwise(0)
    dealt = docs.select(*[F.col(f"`{c}`") for c in columns], F.pmod(ticket(id_col, seed), F.lit(_SPREAD)).alias("__part"))
    repeated = plan.withColumnRenamed("source", "__s").withColumn("__p", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    matched = dealt.join(repeated, F.col("source").eqNullSafe(F.col("__s")) & (F.col("__part") == F.col("__p")), "left")
    return matched.select(
        *[F.col(f"`{c}`") for c in columns], "source_size", "target", (F.coalesce("copies", F.lit(0)) + extra).cast("bigint").alias("n_copies")
    )
