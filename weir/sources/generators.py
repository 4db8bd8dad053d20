"""Generated tables: index sequences and seeded pseudo-random columns.

Values depend only on the row index and the seed (a hash of both), never on how the rows are
partitioned, so a generated table is the same on any cluster and under task retries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_sequence(spark: SparkSession, n: int = 100, value: Column | None = None, partitions: int | None = None) -> DataFrame:
    """Rows ``0 .. n-1`` as ``id``, plus ``value`` computed from ``id`` when given."""
    df = spark.range(0, n, 1, partitions)
    return df.withColumn("value", value) if value is not None else df


def seeded_int(index: Column, seed: int, low: int, high: int) -> Column:
    """A pseudo-random integer in ``[low, high]`` from the index and seed."""
    span = high - low + 1
    return (F.pmod(F.xxhash64(index, F.lit(seed)), F.lit(span)) + low).cast("long")


def generate_table(spark: SparkSession, n: int, fields: Mapping[str, tuple], seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` rows; each field is ``("sequence", start)`` or ``("random", low, high)``.

    Random fields hash the row index with the seed and the field name, so fields are independent
    and the table does not change with the number of partitions.
    """
    df = spark.range(0, n, 1, partitions)
    cols = []
    for i, (name, spec) in enumerate(fields.items()):
        if spec[0] == "sequence":
            cols.append((F.col("id") + spec[1]).alias(name))
        elif spec[0] == "random":
            cols.append(seeded_int(F.col("id"), seed * 1000 + i, spec[1], spec[2]).alias(name))
        else:
            raise ValueError(f"unknown field kind {spec[0]!r}")
    return df.select(*cols)


def rate_stream(spark: SparkSession, rows_per_second: int = 1000, value: Column | None = None) -> DataFrame:
    """An unbounded generated stream (``timestamp``, ``value``) at a fixed rate."""
    df = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return df.withColumn("value", value) if value is not None else df
