"""Physical plans: the shapes the jobs rely on for large inputs."""

import contextlib
import io

import pytest

from weir.plans import logs, sensors, text


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_running_scans_partition_by_key_and_block(spark, sf001):
    plan = plan_of(sensors.sensor_running_sum(spark, sf001))
    marker = "hashpartitioning(__kv_id#"
    assert marker in plan and "_blk#" in plan.split(marker, 1)[1].split(")", 1)[0]



def test_aggregations_are_partial_before_the_shuffle(spark, sf001):
    from weir.sources.tables import load

    plan = plan_of(logs.phone_totals(load(spark, sf001, "flow_log_lines")))
    assert plan.count("HashAggregate") >= 2
