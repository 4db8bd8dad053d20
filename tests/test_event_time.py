"""Streams that wait for event time, cut into micro-batches and restarted: each equals its batch form."""

import os
import re

import pytest

from tests.oracle import assert_same
from weir.plans import sensors
from weir.session import STATE_STORE
from weir.sources.tables import load
from weir.streaming import event_time


def test_deadlines_in_a_session_with_another_state_store(spark, sf001):
    before = spark.conf.get(STATE_STORE)
    other = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(STATE_STORE, other)
    try:
        assert_same(event_time.sensor_deadline_stream(spark, sf001), event_time.SENSOR_DEADLINE_STREAM_SQL, sf001)
        assert spark.conf.get(STATE_STORE) == other
    finally:
        spark.conf.set(STATE_STORE, before)


def test_a_long_session_is_joined_period_by_period(spark, tmp_path, capsys):
    event_time.join_on_time(spark, str(tmp_path)).explain()
    keys = re.search(r"StreamingSymmetricHashJoin \[(.*?)\]", capsys.readouterr().out)[1]
    assert "session_id" in keys and "period" in keys


@pytest.mark.parametrize(("job", "sql"), [
    (event_time.interval_join_with_late_outputs, event_time.INTERVAL_JOIN_WITH_LATE_OUTPUTS_SQL),
    (event_time.sensor_processing_time_windows, event_time.SENSOR_PROCESSING_TIME_WINDOWS_SQL),
    (event_time.sensor_session_stream, event_time.SENSOR_SESSION_STREAM_SQL),
    (event_time.sensor_deadline_stream, event_time.SENSOR_DEADLINE_STREAM_SQL),
])
def test_jobs_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_threshold_stream_equals_batch_when_rules_came_first(spark, sf001):
    assert_same(event_time.threshold_alert_stream(spark, sf001), sensors.DYNAMIC_THRESHOLD_ALERTS_SQL, sf001)
