"""User-defined sinks: open, write and close per partition (batch) or per micro-batch partition.

``writer_factory()`` must return an object with ``open(partition_id, epoch_id) -> bool``,
``process(row)`` and ``close(error)``, the protocol of Spark's ``foreach`` sink, so one writer
class serves both batch and streaming writes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_custom(df: DataFrame, writer_factory: Callable[[], object]) -> None:
    """Run the writer over every partition of a table (one writer instance per partition)."""
    def run(rows):
        from pyspark import TaskContext

        writer = writer_factory()
        ctx = TaskContext.get()
        error = None
        if writer.open(ctx.partitionId() if ctx else 0, 0):
            try:
                for row in rows:
                    writer.process(row)
            except Exception as exc:
                error = exc
                raise
            finally:
                writer.close(error)

    df.foreachPartition(run)


def stream_custom(stream: DataFrame, writer_factory: Callable[[], object], checkpoint: str) -> StreamingQuery:
    """Run the writer over every partition of every micro-batch of a stream."""
    return stream.writeStream.foreach(writer_factory()).option("checkpointLocation", checkpoint).start()
