"""Per-reading keyed folds on a stream, with the key's state kept in the checkpoint.

Each fold emits one row per input row, in arrival order within a key. Rows of a key that arrive
in one micro-batch are sorted by the order column before folding, so the result does not depend
on how the stream is cut into micro-batches as long as the order column rises from one batch to
the next. The batch forms in ``weir.plans.sensors`` give the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout


class Fold:
    """A keyed fold: ``state`` is a tuple matching ``state_schema``; ``step`` returns the new
    state and the output tuple (or None to emit nothing) for one row."""

    state_schema = ""
    output_schema = ""

    def initial(self) -> tuple:
        raise NotImplementedError

    def step(self, state: tuple, key: str, row) -> tuple[tuple, tuple | None]:
        raise NotImplementedError


class RunningSum(Fold):
    """Cumulative level sum (NULL adds 0): ``(seq, id, vc, running_sum)``."""

    state_schema = "total long"
    output_schema = "seq long, id string, vc int, running_sum long"

    def initial(self) -> tuple:
        return (0,)

    def step(self, state, key, row):
        total = state[0] + (0 if pd.isna(row.vc) else int(row.vc))
        return (total,), (int(row.seq), key, None if pd.isna(row.vc) else int(row.vc), total)


class JumpAlerts(Fold):
    """Alert when a level differs by more than ``limit`` from the previous non-NULL level (0 first)."""

    state_schema = "previous int"
    output_schema = "seq long, id string, vc int, previous_vc int"

    def __init__(self, limit: int = 10):
        self.limit = limit

    def initial(self) -> tuple:
        return (0,)

    def step(self, state, key, row):
        if pd.isna(row.vc):
            return state, None
        vc, prev = int(row.vc), state[0]
        out = (int(row.seq), key, vc, prev) if abs(vc - prev) > self.limit else None
        return (vc,), out


class TopK(Fold):
    """The ``k`` largest levels so far, descending, duplicates kept."""

    state_schema = "top array<int>"
    output_schema = "seq long, id string, top3 array<int>"

    def __init__(self, k: int = 3):
        self.k = k

    def initial(self) -> tuple:
        return ([],)

    def step(self, state, key, row):
        top = list(state[0])
        if not pd.isna(row.vc):
            top = sorted(top + [int(row.vc)], reverse=True)[: self.k]
        return (top,), (int(row.seq), key, list(top))


class ValueWithTtl(Fold):
    """Emit the stored high level if it has not expired, then store the row's level if above
    ``store_above``; every access renews the time to live (the row's event time is the clock)."""

    state_schema = "value int, last_access long"
    output_schema = "seq long, id string, last_value int"

    def __init__(self, ttl_seconds: int = 5, store_above: int = 10):
        self.ttl, self.above = ttl_seconds, store_above

    def initial(self) -> tuple:
        return (None, None)

    def step(self, state, key, row):
        value, last = state
        ts = int(row.ts)
        emitted = None
        if value is not None and ts - last <= self.ttl:
            emitted, last = value, ts
        else:
            value, last = None, None
        if not pd.isna(row.vc) and int(row.vc) > self.above:
            value, last = int(row.vc), ts
        return (value, last), (int(row.seq), key, emitted)


def _sum(levels: list) -> int | None:
    """Sum of the levels that are not NULL; None if there are none."""
    known = [v for v in levels if v is not None]
    return sum(known) if known else None


class CountWindows(Fold):
    """One row for every ``size`` rows of a key; the state holds the rows of the block that is filling."""

    state_schema = "blocks long, first_seq long, levels array<int>"
    output_schema = "id string, block_no long, first_seq long, last_seq long, vc_sum long"

    def __init__(self, size: int = 5):
        self.size = size

    def initial(self) -> tuple:
        return (0, None, [])

    def step(self, state, key, row):
        blocks, first, levels = state
        first = int(row.seq) if first is None else first
        levels = [*levels, None if pd.isna(row.vc) else int(row.vc)]
        if len(levels) < self.size:
            return (blocks, first, levels), None
        return (blocks + 1, None, []), (key, blocks + 1, first, int(row.seq), _sum(levels))


class SlidingCountWindows(Fold):
    """At every ``slide``-th row of a key, the sum over its last ``size`` rows, which are the state."""

    state_schema = "rows_seen long, levels array<int>"
    output_schema = "id string, fire_no long, last_seq long, row_count int, vc_sum long"

    def __init__(self, size: int = 5, slide: int = 2):
        self.size, self.slide = size, slide

    def initial(self) -> tuple:
        return (0, [])

    def step(self, state, key, row):
        seen = state[0] + 1
        levels = [*state[1], None if pd.isna(row.vc) else int(row.vc)][-self.size :]
        fires = seen % self.slide == 0
        return (seen, levels), (key, seen // self.slide, int(row.seq), len(levels), _sum(levels)) if fires else None


def _apply(fold: Fold, order: str):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        current = tuple(state.get) if state.exists else fold.initial()
        out = []
        for row in rows.itertuples(index=False):
            current, emitted = fold.step(current, key[0], row)
            if emitted is not None:
                out.append(emitted)
        state.update(current)
        names = [f.split()[0] for f in fold.output_schema.split(", ")]
        yield pd.DataFrame(out, columns=names)

    return run


def start_keyed_fold(
    stream: DataFrame, key: str, order: str, fold: Fold, out: str, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Run ``fold`` per ``key`` over a stream; output rows are appended to a Parquet file sink."""
    folded = stream.groupBy(key).applyInPandasWithState(
        _apply(fold, order),
        outputStructType=fold.output_schema,
        stateStructType=fold.state_schema,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    writer = folded.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
