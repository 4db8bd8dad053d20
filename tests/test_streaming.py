"""Streaming jobs: each equals its batch form, also across a stop and a restart from the checkpoint."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from weir.plans import sensors, text
from weir.sources.tables import load
from weir.streaming import jobs
from tests.oracle import assert_same


def _parts(spark, base, name, n, order):
    """Split a table into n files by ranges of ``order`` (arrival order), in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="run-")
    df = load(spark, base, name)
    bounds = df.approxQuantile(order, [i / n for i in range(1, n)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(n):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order) <= edges[i + 1])
        p = os.path.join(folder, f"part{i}")
        df.where(cond).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(src_dir, part_path, i):
    for f in os.listdir(part_path):
        if f.endswith(".parquet"):
            os.link(os.path.join(part_path, f), os.path.join(src_dir, f"{i:03d}-{f}"))


def test_lines_are_counted_in_the_five_seconds_they_arrive_in(spark, sf001):
    got = jobs.micro_batch_word_count(spark, sf001)
    assert got.select("batch_id").distinct().count() > 1
    batch = "epoch_us(received_at) // 5000000"
    tokens = "CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END"
    assert_same(got, f"SELECT batch_id, word, count(*) AS count FROM (SELECT {batch} AS batch_id, unnest({tokens}) AS word FROM text_lines) GROUP BY ALL", sf001)


from weir.streaming.stateful import CountWindows, JumpAlerts, RunningSum, SlidingCountWindows, TopK, ValueWithTtl

FOLDS = [
    (RunningSum(), sensors.SENSOR_RUNNING_SUM_SQL),
    (JumpAlerts(10), sensors.WATER_LEVEL_JUMP_ALERTS_SQL),
    (TopK(3), sensors.SENSOR_RUNNING_TOP3_SQL),
    (ValueWithTtl(5, 10), sensors.SENSOR_LAST_VALUE_TTL_SQL),
    (CountWindows(5), sensors.SENSOR_COUNT_WINDOWS_SQL),
    (SlidingCountWindows(5, 2), sensors.SENSOR_SLIDING_COUNT_WINDOWS_SQL),
]
