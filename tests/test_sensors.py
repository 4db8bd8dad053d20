"""Sensor jobs against SQL statements of the same results, plus hand-built examples with known answers."""

import pytest
from pyspark.sql import functions as F

from weir.operators import lateness, stateful
from weir.operators.windows import count_windows, sliding_count_windows
from weir.plans import sensors as S
from tests.oracle import assert_same

CASES = [
    (S.sensor_flat_map, S.SENSOR_FLAT_MAP_SQL),
    (S.sensor_even_odd_split, S.SENSOR_EVEN_ODD_SPLIT_SQL),
    (S.sensor_side_outputs, S.SENSOR_SIDE_OUTPUTS_SQL),
    (S.water_level_alerts, S.WATER_LEVEL_ALERTS_SQL),
    (S.sensor_event_time_text, S.SENSOR_EVENT_TIME_TEXT_SQL),
    (S.sensor_tagged_union, S.SENSOR_TAGGED_UNION_SQL),
    (S.sensor_level_totals, S.SENSOR_LEVEL_TOTALS_SQL),
    (S.redelivery_dedupe_batch, S.REDELIVERY_DEDUPE_STREAM_SQL),
    (S.sensor_to_queue_records, S.SENSOR_TO_QUEUE_KEYED_SQL),
    (S.sensor_running_sum, S.SENSOR_RUNNING_SUM_SQL),
    (S.sensor_running_avg, S.SENSOR_RUNNING_AVG_SQL),
    (S.sensor_running_reduce, S.SENSOR_RUNNING_REDUCE_SQL),
    (S.sensor_running_max_row, S.SENSOR_RUNNING_MAX_ROW_SQL),
    (S.water_level_jump_alerts, S.WATER_LEVEL_JUMP_ALERTS_SQL),
    (S.sensor_running_top3, S.SENSOR_RUNNING_TOP3_SQL),
    (S.sensor_running_histogram, S.SENSOR_RUNNING_HISTOGRAM_SQL),
    (S.sensor_last_value_ttl, S.SENSOR_LAST_VALUE_TTL_SQL),
    (S.sensor_sum_changelog, S.SENSOR_SUM_CHANGELOG_SQL),
    (S.sensor_extreme_rows, S.SENSOR_EXTREME_ROWS_SQL),
    (S.top_two_levels_per_sensor, S.TOP_TWO_LEVELS_PER_SENSOR_SQL),
    (S.sensor_tumbling_stats, S.SENSOR_TUMBLING_STATS_SQL),
    (S.sensor_window_reduce, S.SENSOR_WINDOW_REDUCE_SQL),
    (S.sensor_window_contents, S.SENSOR_WINDOW_CONTENTS_SQL),
    (S.sensor_sliding_stats, S.SENSOR_SLIDING_STATS_SQL),
    (S.sensor_sessions, S.SENSOR_SESSIONS_SQL),
    (S.sensor_dynamic_sessions, S.SENSOR_DYNAMIC_SESSIONS_SQL),
    (S.sensor_count_windows, S.SENSOR_COUNT_WINDOWS_SQL),
    (S.sensor_sliding_count_windows, S.SENSOR_SLIDING_COUNT_WINDOWS_SQL),
    (S.sensor_watermark_audit, S.SENSOR_WATERMARK_AUDIT_SQL),
    (S.sensor_delayed_windows, S.SENSOR_DELAYED_WINDOWS_SQL),
    (S.sensor_late_rows, S.SENSOR_LATE_ROWS_SQL),
    (S.sensor_windows_with_lateness, S.SENSOR_WINDOWS_WITH_LATENESS_SQL),
    (S.sensor_window_top_values, S.SENSOR_WINDOW_TOP_VALUES_SQL),
    (S.sensor_deadline_alerts, S.SENSOR_DEADLINE_ALERTS_SQL),
    (S.dynamic_threshold_alerts, S.DYNAMIC_THRESHOLD_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sensor_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sensor_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def _readings(spark, rows):
    return spark.createDataFrame(rows, "id string, ts long, vc int, seq long")


def test_ttl_example(spark):
    df = _readings(spark, [("a", 0, 20, 1), ("a", 4, 1, 2), ("a", 8, 1, 3), ("a", 14, 1, 4)])
    got = [r.last_value for r in stateful.last_value_with_ttl(df, "id", "vc", "ts", "seq").orderBy("seq").collect()]
    assert got == [None, 20, 20, None]


def test_changelog_example(spark):
    df = _readings(spark, [("a", 0, 1, 1), ("a", 1, None, 2), ("a", 2, 2, 3)])
    got = sorted((r.seq, r.step, r.op, r.vc_sum) for r in stateful.sum_changelog(df, "id", "vc", "seq").collect())
    assert got == [(1, 1, "+I", 1), (3, 1, "-U", 1), (3, 2, "+U", 3)]


def test_count_windows_example(spark):
    df = _readings(spark, [("a", i, i, i) for i in range(1, 8)])
    full = count_windows(df, "id", "seq", 5, [F.sum("vc").alias("s")]).collect()
    assert [(r.first_seq, r.last_seq, r.s) for r in full] == [(1, 5, 15)]
    fires = sliding_count_windows(df, "id", "seq", 5, 2, [F.min("seq").alias("lo")]).orderBy("fire_no").collect()
    assert [(r.lo, r.last_seq, r.row_count) for r in fires] == [(1, 2, 2), (1, 4, 4), (2, 6, 5)]


def test_windows_with_lateness_example(spark):
    # Arrivals (seq 1..7) with event seconds 1, 12, 2, 13, 3, 15, 4.
    df = _readings(spark, [("a", t, 1, i + 1) for i, t in enumerate([1, 12, 2, 13, 3, 15, 4])])
    fires = lateness.windows_with_lateness(df).where(F.col("window_start") == F.timestamp_seconds(F.lit(0))).orderBy("fire_no").collect()
    assert [(r.fire_no, r.fired_seq, r.row_count) for r in fires] == [(1, 4, 2), (2, 5, 3)]
    rejected = [r.ts for r in lateness.rejected_rows(df).collect()]
    assert rejected == [4]


def test_jump_alerts_example(spark, tmp_path):
    df = _readings(spark, [("a", 1, 11, 1), ("a", 2, 21, 2), ("a", 3, None, 3), ("a", 4, 32, 4)])
    from weir.operators.scan import running
    prev = running(df.where("vc is not null"), ["id"], "seq", {"p": ("max", F.struct("seq", "vc"))}, inclusive=False)
    got = [r.seq for r in prev.where(F.abs(F.col("vc") - F.coalesce(F.col("p.vc"), F.lit(0))) > 10).orderBy("seq").collect()]
    assert got == [1, 4]


def test_running_results_do_not_depend_on_block_count(spark, sf001):
    from weir.operators.scan import running
    from weir.sources.tables import load
    df = load(spark, sf001, "sensor_readings")
    spec = {"s": ("sum", F.col("vc").cast("long")), "m": ("max", F.struct("vc", "seq"))}
    one = running(df, ["id"], "seq", spec, n_blocks=1)
    many = running(df, ["id"], "seq", spec, n_blocks=37)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_histograms_move_only_rows_that_go_on_in_another_block(spark, monkeypatch):
    # Two sensors with a quarter of the readings each, one of them without levels, and many small ones, one without a name.
    names = ["hot", "quiet", None, *(f"s{i}" for i in range(40))]
    ids = [names[i % 4 if i % 4 < 2 else 2 + i * 7 % 41] for i in range(3000)]
    rows = [(name, i, None if name == "quiet" or i % 11 == 0 else i % 5, i) for i, name in enumerate(ids)]
    want, counts = {}, {}
    for name, _, level, seq in rows:
        held = counts.setdefault(name, {})
        if level is not None:
            held[level] = held.get(level, 0) + 1
        want[seq] = (name, dict(held))
    moved = []
    seeded = stateful.seeded_stream
    monkeypatch.setattr(stateful, "seeded_stream", lambda df, *rest: moved.append(df.count()) or seeded(df, *rest))
    monkeypatch.setattr(stateful, "with_blocks", lambda *a, f=stateful.with_blocks, **b: f(*a, **b, n_blocks=8))
    found = stateful.running_histogram(_readings(spark, rows), "id", "vc", "seq").collect()
    assert len(found) == len(rows) and {r.seq: (r.id, r.histogram) for r in found} == want
    assert 0 < moved[0] < len(rows) / 2


def test_deadline_alerts_follow_the_watermark(spark, tmp_path):
    # seq 4 is the first with an event time 9 s (5 + 3 and a millisecond) after a's first reading; b
    # comes after its own deadline has passed, and c's never does.
    rows = [("a", 100, 1, 1), ("a", 108, 1, 2), ("a", 103, 1, 3), ("a", 109, 1, 4), ("b", 90, 1, 5), ("c", 109, 1, 6)]
    spark.createDataFrame(rows, "id string, ts bigint, vc int, seq bigint").write.parquet(str(tmp_path / "sensor_readings.parquet"))
    assert {r.id: r.fired_seq for r in S.sensor_deadline_alerts(spark, str(tmp_path)).collect()} == {"a": 4, "b": 5}


def test_dynamic_session_gaps_have_no_upper_limit(spark, tmp_path):
    rows = [("a", 0, 70, 1), ("a", 65, 2, 2), ("a", 70, 1, 3)]
    spark.createDataFrame(rows, "id string, ts bigint, vc int, seq bigint").write.parquet(str(tmp_path / "sensor_readings.parquet"))
    assert sorted(r.row_count for r in S.sensor_dynamic_sessions(spark, str(tmp_path)).collect()) == [1, 2]
