"""Rows in chunks that one task can hold, compressed for as long as they wait between stages.

Operators that read the texts of a chunk more than once shuffle them once, with ``in_chunks``, and
group the result by ``chunk``; ``rows_of`` gives back the rows of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of rows that are compressed together: enough to compress well, few enough for even chunks.
SLICE_BYTES = 128_000


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, sorted by significance so that small numbers take little."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def slices(rows: pa.Array | pa.RecordBatch, size: int = 1_000_000) -> Iterator:
    """The rows in slices of about ``size`` bytes.

    What is computed from a text can take many times its size, and a batch can hold many texts.
    """
    step = max(1, len(rows) * size // max(1, rows.nbytes))
    for start in range(0, len(rows), step):
        yield rows.slice(start, step)


def _packed_slices(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The rows of a batch in slices of about equal size, each as a compressed Arrow stream."""
    for part in slices(batch, SLICE_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(part)
        yield sink.getvalue().to_pybytes()


def in_chunks(rows: DataFrame, parts: int) -> DataFrame:
    """``chunk, rows``: all ``rows`` dealt evenly to ``parts`` chunks, in compressed slices."""
    # In a fixed order, so that a task that is run again deals its rows to the same chunks. Maps have no hash.
    hashed = [f"`{f.name}`" for f in rows.schema if "map<" not in f.dataType.simpleString()]

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            for packed in _packed_slices(batch):
                at = crc32(packed) if at is None else at + 1
                yield pa.RecordBatch.from_arrays([pa.array([at % parts], pa.int32()), pa.array([packed], pa.binary())], ["chunk", "rows"])

    return rows.sortWithinPartitions(F.xxhash64(*hashed)).mapInArrow(deal, "chunk int, rows binary").repartition(parts, "chunk")


def rows_of(chunk: pa.Table) -> pa.Table:
    """The rows of a group of ``in_chunks``, in the same order every time."""
    slices = sorted(chunk["rows"].to_pylist())
    return pa.concat_tables([pa.ipc.open_stream(s).read_all() for s in slices]).combine_chunks()
