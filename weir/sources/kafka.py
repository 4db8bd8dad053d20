"""Message-queue source: string records from Kafka topics (needs Spark's Kafka connector)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_kafka(
    spark: SparkSession, servers: str, topics: Sequence[str], start: str = "earliest", committed_only: bool = True
) -> DataFrame:
    """A stream of ``(key, value, topic, partition, offset, timestamp)`` with text key and value.

    ``start`` is ``earliest`` or ``latest``. With ``committed_only`` the consumer skips records of
    aborted or open transactions (read-committed isolation).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", start)
    )
    if committed_only:
        reader = reader.option("kafka.isolation.level", "read_committed")
    raw = reader.load()
    return raw.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )
