"""Message-queue sink: records to a Kafka topic (needs Spark's Kafka connector).

Spark's Kafka sink delivers at least once; records carry a stable id in a header so readers can
drop the duplicates a retried micro-batch may produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def to_kafka_records(df: DataFrame, key: str | None, value: str, record_id: str | None = None) -> DataFrame:
    """Shape rows as Kafka records: binary ``key`` and ``value``, and a ``record_id`` header."""
    cols = [F.col(value).cast("binary").alias("value")]
    if key is not None:
        cols.append(F.col(key).cast("binary").alias("key"))
    if record_id is not None:
        header = F.struct(F.lit("record_id").alias("key"), F.col(record_id).cast("string").cast("binary").alias("value"))
        cols.append(F.array(header).alias("headers"))
    return df.select(*cols)


def write_kafka(records: DataFrame, servers: str, topic: str, checkpoint: str | None = None) -> StreamingQuery | None:
    """Write shaped records to ``topic``; a stream starts a query, a table is written once."""
    if records.isStreaming:
        return (
            records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("includeHeaders", "true")
            .option("checkpointLocation", checkpoint).start()
        )
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).option("includeHeaders", "true").save()
    return None
