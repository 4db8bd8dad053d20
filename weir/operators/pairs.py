"""Pairs of members that share a group, with popular groups split over many tasks.

The pairs of a group with ``d`` members are ``d(d-1)/2`` rows. A plain self-join on the group
puts all of them in one task. Here a group with more than ``max_group_rows`` members is cut into
``s = ceil(d / max_group_rows)`` slices by a hash of the member; each ordered pair of slices
``(x, y)`` is one join key, so the group's pairs are produced by ``s * s`` tasks of bounded size.
Each pair is produced exactly once: member ``a`` joins on ``(x_a, *)`` from the left and ``b`` on
``(*, x_b)`` from the right, and only ``a < b`` is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def pairs_sharing_group(edges: DataFrame, group: str, member: str, max_group_rows: int = 2000) -> DataFrame:
    """``(person_a, person_b, group)`` for every two distinct members ``a < b`` of a group.

    ``edges`` holds distinct ``(member, group)`` rows.
    """
    sizes = edges.groupBy(group).agg(F.count(F.lit(1)).alias("__deg"))
    slices = sizes.select(group, F.greatest(F.lit(1), F.ceil(F.col("__deg") / F.lit(max_group_rows))).cast("int").alias("__s"))
    tagged = edges.join(slices, on=group, how="inner")
    tagged = tagged.withColumn("__x", F.pmod(F.xxhash64(F.col(member)), F.col("__s")).cast("int"))
    others = F.sequence(F.lit(0), F.col("__s") - 1)
    left = tagged.select(
        F.col(group), F.col(member).alias("person_a"), F.col("__x").alias("__cx"), F.explode(others).alias("__cy")
    )
    right = tagged.select(
        F.col(group), F.col(member).alias("person_b"), F.explode(others).alias("__cx"), F.col("__x").alias("__cy")
    )
    joined = left.join(right, on=[group, "__cx", "__cy"], how="inner").where(F.col("person_a") < F.col("person_b"))
    return joined.select("person_a", "person_b", group)
