"""Streaming jobs that wait for event time: deadlines, sessions, and a join that keeps its late rows.

Spark's watermark says how far event time has come: the largest event time of earlier micro-batches
minus a delay. Spark drops rows behind it, so a delay must cover how late rows arrive; the join with
late outputs instead splits late rows off itself, row by row in order of arrival.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from weir.operators.lateness import joint_watermark_lateness
from weir.plans.sensors import above_threshold
from weir.session import fresh_dir, path_exists, state_in_rocksdb
from weir.sources.tables import SCHEMAS
from weir.streaming.io import changes_writer, drain, latest_rows, stream_table


def start_files(stream: DataFrame, out: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Append ``stream`` to Parquet files in ``out``, each row once, also after a restart."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


# ---------------------------------------------------------------- deadlines

class DeadlineAfterFirst(StatefulProcessor):
    """Sets a timer when a key is first seen and reports the key when event time reaches it."""

    def __init__(self, after_seconds: int) -> None:
        self.after = after_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.deadline = handle.getValueState("deadline", "at long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        if not self.deadline.exists():
            first = min((batch.loc[batch["seq"].idxmin()] for batch in rows), key=lambda row: row["seq"])
            at = int(first["ts"]) + self.after
            self.deadline.update((at,))
            self.handle.registerTimer(at * 1000)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"id": [key[0]], "deadline": pd.to_datetime([self.deadline.get()[0]], unit="s", utc=True)})


def deadline_alerts(readings: DataFrame, after_seconds: int = 5, delay_seconds: int = 3) -> DataFrame:
    """``id, deadline``: one alert per sensor once event time passes its first reading by ``after_seconds``.

    The state of a sensor is its deadline; it stays, so that a sensor alerts once. Event time is the
    largest one of earlier micro-batches minus ``delay_seconds`` and a millisecond. Timers need the
    RocksDB state store (``weir.session.state_in_rocksdb``).
    """
    timed = readings.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", f"{delay_seconds * 1000 + 1} milliseconds")
    return timed.groupBy("id").transformWithStateInPandas(
        DeadlineAfterFirst(after_seconds), outputStructType="id string, deadline timestamp", outputMode="Append", timeMode="EventTime"
    )


def sensor_deadline_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deadline alerts of all sensors, by timers on the stream of readings."""
    run = fresh_dir(spark, "sensor_deadline_stream")
    with state_in_rocksdb(spark):
        query = start_files(deadline_alerts(stream_table(spark, base_dir, "sensor_readings")), f"{run}/out", f"{run}/checkpoint")
    drain(query)
    return spark.read.parquet(f"{run}/out")


# ---------------------------------------------------------------- sessions and arrival windows

def closed_sessions(readings: DataFrame, gap: Column | int = 5, delay: str = "3 hours") -> DataFrame:
    """Activity sessions per sensor, each reported once event time has passed its end.

    A reading keeps its session open for ``gap`` seconds (1 or more); a column gives each reading a gap
    of its own. Readings that come later than ``delay`` are dropped, and sessions stay in state that long.
    """
    # Spark also joins sessions that only touch, so each reading covers a microsecond less than its gap.
    covers = F.concat(((F.lit(gap) if isinstance(gap, int) else gap) - 1).cast("string"), F.lit(" seconds 999999 microseconds"))
    timed = readings.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    sessions = timed.groupBy("id", F.session_window("event_time", covers).alias("s")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")
    )
    return sessions.select("id", F.col("s.start").alias("session_start"), (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"), "row_count", "vc_sum")


def sensor_session_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sessions of each sensor that are over, from the stream of readings."""
    run = fresh_dir(spark, "sensor_session_stream")
    drain(start_files(closed_sessions(stream_table(spark, base_dir, "sensor_readings")), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def arrival_windows(arrivals: DataFrame, size: str = "10 seconds", delay: str = "1 second") -> DataFrame:
    """Per sensor, count and level sum over windows of the time at which readings arrived.

    The clock is that of the gateway, kept with each reading, so a rerun gives the same windows. A
    window is reported once arrivals have passed its end by ``delay``.
    """
    windows = arrivals.withWatermark("arrived_at", delay).groupBy("id", F.window("arrived_at", size).alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")
    )
    return windows.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "row_count", "vc_sum")


def sensor_processing_time_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-second windows of arrival time per sensor, without the last one, which is still open."""
    run = fresh_dir(spark, "sensor_processing_time_windows")
    drain(start_files(arrival_windows(stream_table(spark, base_dir, "sensor_arrivals")), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


# ---------------------------------------------------------------- rules that change on a stream

def start_threshold_alerts(readings: DataFrame, rules: DataFrame, out: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Alerts for readings of a stream, by threshold rules that arrive on a second stream.

    A reading meets the rules that arrived in its micro-batch or before; a rule that arrives later
    changes no alert already given. Of several rules for one effective time the last to arrive
    counts. The rules known so far are kept under ``out/_rules`` by batch id, so a replayed batch
    meets the same ones and overwrites its own alerts.
    """
    known = f"{out}/_rules"
    keep_rules = changes_writer(known, ["rule_ts"])
    tagged = rules.where("threshold IS NOT NULL AND rule_ts IS NOT NULL").withColumn("is_rule", F.lit(True))
    both = readings.withColumn("is_rule", F.lit(False)).unionByName(tagged, allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = F.max_by(F.col("threshold"), F.col("seq")).alias("threshold")
        keep_rules(batch.where("is_rule").groupBy("rule_ts").agg(latest, F.max("seq").alias("seq")), batch_id)
        arrived = latest_rows(batch.sparkSession, known, ["rule_ts"])
        alerts = above_threshold(batch.where("NOT is_rule").select("seq", "id", "ts", "vc"), arrived)
        alerts.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def threshold_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_dir(spark, "threshold_alert_stream")
    readings, rules = (stream_table(spark, base_dir, name) for name in ("sensor_readings", "threshold_rules"))
    drain(start_threshold_alerts(readings, rules, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out").drop("batch_id")


# ---------------------------------------------------------------- a join that keeps its late rows

def start_late_split(events: DataFrame, out: str, checkpoint: str, delay_seconds: int = 15, processing_time: str | None = None) -> StreamingQuery:
    """Write clicks and payments to ``out/on_time``, or to ``out/late`` if behind the joint watermark on arrival.

    Every row is judged by the rows that arrived before it, so the split does not depend on how the
    stream is cut into micro-batches. What a batch carries over, the largest event time of each side,
    is kept in ``out/carried``. A batch becomes visible at once, by a rename, and one that runs again
    after a failure is not written twice.
    """
    spark = events.sparkSession
    is_click = F.col("stream") == "click"
    largest = {"click": F.max(F.when(is_click, F.col("event_ts"))), "pay": F.max(F.when(~is_click, F.col("event_ts")))}

    def publish(source: str, target: str) -> None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(path(target).getParent())
        if not files.rename(path(source), path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def write(batch: DataFrame, batch_id: int) -> None:
        carried = (None, None)
        if batch_id:
            carried = tuple(spark.read.parquet(f"{out}/carried/{batch_id - 1}").select("click", "pay").first())
        seen = Observation()
        flagged = joint_watermark_lateness(batch, is_click, "event_ts", "seq", delay_seconds, carried)
        flagged.observe(seen, *[value.alias(name) for name, value in largest.items()]).write.mode("overwrite").parquet(f"{out}/split/{batch_id}")
        tops = [max((x for x in (seen.get[name], before) if x is not None), default=None) for name, before in zip(largest, carried)]
        spark.createDataFrame([tuple(tops)], "click long, pay long").coalesce(1).write.mode("overwrite").parquet(f"{out}/carried/{batch_id}")
        rows = spark.read.parquet(f"{out}/split/{batch_id}")
        for name, part in (("late", rows.where("late")), ("on_time", rows.where("not late"))):
            if not path_exists(spark, f"{out}/{name}/{batch_id}"):
                part.drop("late").write.mode("overwrite").parquet(f"{out}/written/{name}-{batch_id}")
                publish(f"{out}/written/{name}-{batch_id}", f"{out}/{name}/{batch_id}")

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def join_on_time(spark: SparkSession, path: str, bound_seconds: int = 600, delay_seconds: int = 15) -> DataFrame:
    """Stream of the clicks and payments of one session at most ``bound_seconds`` apart, from files of rows on time.

    Both sides have a watermark, so Spark forgets a row once no partner on time can come any more.
    Time is cut into periods as long as the bound, and a payment meets only the clicks of its own
    period and the two beside it, however long a session is.
    """
    events = spark.readStream.schema(SCHEMAS["session_events"]).option("recursiveFileLookup", "true").parquet(path)
    own = F.floor(F.col("event_ts") / F.lit(max(bound_seconds, 1)))
    # A second more than the split allows: Spark also drops rows exactly at the watermark.
    side = lambda name, period, kept: (
        events.where(F.col("stream") == name)
        .select("session_id", F.col("seq").alias(f"{name}_seq"), F.timestamp_seconds("event_ts").alias(f"{name}_time"), period.alias("period"), *kept)
        .withWatermark(f"{name}_time", f"{delay_seconds + 1} seconds")
    )
    apart = f"INTERVAL {bound_seconds} SECONDS"
    near = F.expr(f"c.session_id = p.session_id AND c.period = p.period AND pay_time BETWEEN click_time - {apart} AND click_time + {apart}")
    joined = side("click", own, []).alias("c").join(side("pay", F.explode(F.sequence(own - 1, own + 1)), ["amount"]).alias("p"), near)
    return joined.select("c.session_id", "click_seq", "click_time", "pay_seq", "pay_time", "amount")


def interval_join_with_late_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks joined with payments within ten minutes, and the rows of both that came too late.

    ``output`` is ``joined``, ``late_click`` or ``late_pay``; a late row has NULL on the other side.
    """
    run = fresh_dir(spark, "interval_join_with_late_outputs")
    drain(start_late_split(stream_table(spark, base_dir, "session_events"), f"{run}/events", f"{run}/split"))
    drain(start_files(join_on_time(spark, f"{run}/events/on_time"), f"{run}/joined", f"{run}/join"))
    joined = spark.read.parquet(f"{run}/joined").withColumn("output", F.lit("joined"))
    late = spark.read.schema(SCHEMAS["session_events"]).option("recursiveFileLookup", "true").parquet(f"{run}/events/late")
    of = lambda name, column: F.when(F.col("stream") == name, column)
    time = F.timestamp_seconds("event_ts")
    return joined.unionByName(late.select(
        F.concat(F.lit("late_"), "stream").alias("output"), "session_id", of("click", F.col("seq")).alias("click_seq"), of("click", time).alias("click_time"),
        of("pay", F.col("seq")).alias("pay_seq"), of("pay", time).alias("pay_time"), "amount",
    )).select("output", *joined.drop("output").columns)


# ---------------------------------------------------------------- the same results as SQL (DuckDB), for tests

SENSOR_DEADLINE_STREAM_SQL = """
WITH deadlines AS (SELECT id, arg_min(ts, seq) + 5 AS due FROM sensor_readings GROUP BY id)
SELECT id, make_timestamp(due * 1000000) AS deadline FROM deadlines WHERE due + 3 < (SELECT max(ts) FROM sensor_readings)
"""

#: Sessions that event time, three hours behind the largest, has passed.
SENSOR_SESSION_STREAM_SQL = """
WITH gaps AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) >= 5, true)::INT AS starts FROM sensor_readings
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY ts) AS session FROM gaps
)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp((max(ts) + 5) * 1000000) AS session_end,
  count(*) AS row_count, sum(vc)::BIGINT AS vc_sum
FROM numbered GROUP BY id, session HAVING max(ts) + 5 <= (SELECT max(ts) FROM sensor_readings) - 3 * 3600
"""

SENSOR_PROCESSING_TIME_WINDOWS_SQL = """
WITH placed AS (
  SELECT id, vc, time_bucket(INTERVAL 10 SECONDS, arrived_at AT TIME ZONE 'UTC') AS window_start FROM sensor_arrivals
)
SELECT id, window_start, window_start + INTERVAL 10 SECONDS AS window_end, count(*) AS row_count, sum(vc)::BIGINT AS vc_sum
FROM placed GROUP BY id, window_start
HAVING window_start + INTERVAL 10 SECONDS <= (SELECT max(arrived_at) AT TIME ZONE 'UTC' - INTERVAL 1 SECOND FROM sensor_arrivals)
"""

INTERVAL_JOIN_WITH_LATE_OUTPUTS_SQL = """
WITH marks AS (
  SELECT *, max(event_ts) FILTER (stream = 'click') OVER before AS clicks, max(event_ts) FILTER (stream = 'pay') OVER before AS pays
  FROM session_events WINDOW before AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), flagged AS (
  SELECT *, make_timestamp(event_ts * 1000000) AS event_time,
    clicks IS NOT NULL AND pays IS NOT NULL AND event_ts < least(clicks, pays) - 15 AS late
  FROM marks
)
SELECT 'joined' AS output, c.session_id, c.seq AS click_seq, c.event_time AS click_time, p.seq AS pay_seq, p.event_time AS pay_time, p.amount
FROM flagged c JOIN flagged p ON c.session_id = p.session_id AND abs(c.event_ts - p.event_ts) <= 600
WHERE c.stream = 'click' AND p.stream = 'pay' AND NOT c.late AND NOT p.late
UNION ALL
SELECT 'late_' || stream, session_id, CASE stream WHEN 'click' THEN seq END, CASE stream WHEN 'click' THEN event_time END,
  CASE stream WHEN 'pay' THEN seq END, CASE stream WHEN 'pay' THEN event_time END, amount
FROM flagged WHERE late
"""
