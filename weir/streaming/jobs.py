"""Structured Streaming jobs: running and per-batch word counts, stream-stream joins, de-duplication,
hour-bucketed files and a resumable relay.

Each ``start_*`` function wires a stream from a source DataFrame to its sink and returns the
running query. Each job function of ``(spark, base_dir)`` streams a table through the job until
all of it is processed (``availableNow``) and returns what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weir.functions.text import words
from weir.operators.lateness import classify_lateness
from weir.operators.windows import as_timestamp
from weir.plans.clickstream import click_and_pay_sides
from weir.session import ensure_utc, fresh_dir
from weir.streaming.io import Progress, changes_writer, drain, latest_rows, stream_table


def _trigger(writer, processing_time: str | None):
    return writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)


# ---------------------------------------------------------------- word counts

def start_running_word_count(lines: DataFrame, out: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Cumulative word counts; each micro-batch writes the counts it changed under ``out``.

    The counts live in the checkpointed state store, so a restart neither loses nor double-counts
    a line. ``latest_counts`` reads the current ones.
    """
    counts = lines.select(F.explode(words("value")).alias("word")).groupBy("word").count()
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(changes_writer(out, ["word"]))
    return _trigger(writer, processing_time).start()


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current count per word."""
    return latest_rows(spark, out, ["word"])


def running_word_count(spark: SparkSession, base_dir: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    run = fresh_dir(spark, "running_word_count")
    out = out or f"{run}/out"
    drain(start_running_word_count(stream_table(spark, base_dir, "text_lines"), out, checkpoint or f"{run}/checkpoint"))
    return latest_counts(spark, out)


def start_micro_batch_word_count(lines: DataFrame, out: str, checkpoint: str, processing_time: str | None = "5 seconds") -> StreamingQuery:
    """Word counts of each micro-batch on its own (not cumulative), written per batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select(F.explode(words("value")).alias("word")).groupBy("word").count()
        counts.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, processing_time).start()


def micro_batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the micro-batches that a trigger every five seconds makes of the lines.

    The time of arrival of a line, not the clock of this run, says which batch it belongs to, so
    reruns over stored lines agree. ``batch_id`` numbers the five seconds since the epoch.
    """
    run = fresh_dir(spark, "micro_batch_word_count")
    lines = stream_table(spark, base_dir, "text_lines")
    batch = F.floor(F.unix_micros("received_at") / 5_000_000).alias("arrival_batch")
    counts = lines.select(batch, F.explode(words("value")).alias("word")).groupBy("arrival_batch", "word").count()
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", f"{run}/checkpoint")
    drain(writer.foreachBatch(changes_writer(f"{run}/out", ["arrival_batch", "word"])).trigger(availableNow=True).start())
    return latest_rows(spark, f"{run}/out", ["arrival_batch", "word"]).withColumnRenamed("arrival_batch", "batch_id")


# ---------------------------------------------------------------- joins and de-duplication

def start_click_pay_join(actions: DataFrame, out: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Inner join of the click stream and the payment stream on session, over their full history.

    Both sides stay in state (no watermark), so each pair is emitted once, whichever side arrives
    last. Output is appended to a file sink.
    """
    left, right = click_and_pay_sides(actions)
    joined = left.join(right, left["session_id"] == right["__rs"], "inner").select(
        "session_id", "click_time", "click_product_id", "pay_time", "pay_product_ids"
    )
    writer = joined.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    return _trigger(writer, processing_time).start()


def session_click_pay_stream_join(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_dir(spark, "session_click_pay_stream_join")
    drain(start_click_pay_join(stream_table(spark, base_dir, "user_actions"), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def start_redelivery_dedupe(readings: DataFrame, out: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Drop redelivered readings: keep the first arrival of each ``(id, ts, vc)`` content.

    A streaming aggregation keyed by content keeps ``min(seq)`` and ``max(seq)`` in Spark's state
    store (checkpointed, so a restart continues it). In update mode every content touched by a
    micro-batch comes out; the writer keeps only those whose first arrival lies in this batch,
    i.e. whose ``min(seq)`` is above the largest ``seq`` of all earlier batches. That bound is
    recorded per batch id in ``out/_progress``, so a replayed batch makes the same choice and
    overwrites its own output folder. Requires ``seq`` to rise from one micro-batch to the next
    (the stream is in arrival order).
    """
    firsts = readings.groupBy("id", "ts", "vc").agg(F.min("seq").alias("seq"), F.max("seq").alias("__last"))
    progress = Progress(f"{out}/_progress")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = progress.before(spark, batch_id)
        # The batch's largest seq is observed during the write: one pass over the batch.
        seen = Observation(f"dedupe_{batch_id}")
        observed = batch.observe(seen, F.max("__last").alias("top"))
        new = observed if earlier is None else observed.where(F.col("seq") > earlier)
        new.select("id", "ts", "vc", "seq").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        top = seen.get.get("top")
        top = top if earlier is None or (top is not None and top > earlier) else earlier
        progress.record(spark, batch_id, top)

    progress.start(readings.sparkSession)
    writer = firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, processing_time).start()


def redelivery_dedupe_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_dir(spark, "redelivery_dedupe_stream")
    drain(start_redelivery_dedupe(stream_table(spark, base_dir, "sensor_readings"), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out").select("id", "ts", "vc", "seq")


# ---------------------------------------------------------------- file sinks

def hour_bucket(ts: str = "ts") -> F.Column:
    """UTC hour of an epoch-seconds event time, as ``yyyy-MM-dd HH``."""
    return F.date_format(F.timestamp_seconds(F.col(ts)), "yyyy-MM-dd HH")


def sensor_line(readings: DataFrame) -> DataFrame:
    line = F.concat_ws(",", F.coalesce("id", F.lit("")), F.coalesce(F.col("ts").cast("string"), F.lit("")), F.coalesce(F.col("vc").cast("string"), F.lit("")))
    return readings.select(hour_bucket().alias("hour_bucket"), line.alias("line"))


def start_hourly_files(readings: DataFrame, out: str, checkpoint: str, rows_per_file: int = 100_000, processing_time: str | None = None) -> StreamingQuery:
    """Readings as text lines ``id,ts,vc``, one folder per event hour.

    Files roll at ``rows_per_file`` rows or at each trigger, and become visible only when the
    micro-batch commits in the sink's log, so a restart after a failure adds no duplicates. Late
    rows go to the folder of their own event hour.
    """
    writer = (
        sensor_line(readings).writeStream.format("text")
        .option("checkpointLocation", checkpoint).option("path", out)
        .option("maxRecordsPerFile", rows_per_file).partitionBy("hour_bucket")
    )
    return _trigger(writer, processing_time).start()


def hourly_sensor_files(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    run = fresh_dir(spark, "hourly_sensor_files")
    drain(start_hourly_files(stream_table(spark, base_dir, "sensor_readings"), f"{run}/out", f"{run}/checkpoint"))
    back = spark.read.schema("value STRING, hour_bucket STRING").text(f"{run}/out")
    return back.select("hour_bucket", F.col("value").alias("line"))


def start_relay(readings: DataFrame, out: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Copy a stream to an exactly-once Parquet file sink; resumable from ``checkpoint``."""
    writer = readings.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    return _trigger(writer, processing_time).start()


# ---------------------------------------------------------------- event-time windows and state

def start_event_time_windows(
    readings: DataFrame, out: str, checkpoint: str, size: str = "10 seconds", delay: str = "3 seconds",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Per sensor count and level sum over tumbling event-time windows, emitted once each window is
    closed by the watermark (largest event time seen minus ``delay``); rows behind the watermark
    are dropped by Spark. ``delay = "0 seconds"`` suits streams that arrive in event-time order.
    """
    timed = readings.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    agg = timed.groupBy("id", F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("vc").cast("long")).alias("vc_sum")
    )
    shaped = agg.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "row_count", "vc_sum")
    writer = shaped.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    return _trigger(writer, processing_time).start()


def start_shard_counts(readings: DataFrame, out: str, checkpoint: str, shards: int = 4, processing_time: str | None = None) -> StreamingQuery:
    """Rows seen per processing shard (``xxhash64(seq) mod shards``), kept in checkpointed state and
    written after every micro-batch; a restart continues the counts."""
    counts = readings.select(F.pmod(F.xxhash64("seq"), F.lit(shards)).cast("int").alias("shard")).groupBy("shard").count()
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(changes_writer(out, ["shard"]))
    return _trigger(writer, processing_time).start()


def latest_shard_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_rows(spark, out, ["shard"]).withColumnRenamed("count", "rows_seen")


def start_sql_over_stream(
    stream: DataFrame, view: str, sql: str, table: str, checkpoint: str, location: str, processing_time: str | None = None
) -> StreamingQuery:
    """Register ``stream`` as a view, run ``sql`` over it, and keep the named table ``table``
    (stored at ``location``) equal to the latest complete result after every micro-batch."""
    stream.createOrReplaceTempView(view)
    result = stream.sparkSession.sql(sql)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("path", location).saveAsTable(table)

    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, processing_time).start()


# ---------------------------------------------------------------- late rows as data

def start_lateness_routing(
    readings: DataFrame, out: str, checkpoint: str, size: int = 10, delay_seconds: int = 3, lateness_seconds: int = 2,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Classify every reading as on time, late but accepted, or rejected, as it arrives.

    Each micro-batch is classified with the blocked high-water-mark scan, seeded with the largest
    event time of all earlier batches; that carried maximum is recorded per batch id in
    ``out/_progress``, so a replayed batch classifies its rows the same way. Rows are written to
    ``out/batch_id=<id>/status=<class>``: the rejected ones form the late side output. Requires the
    order column to rise from one micro-batch to the next.
    """
    progress = Progress(f"{out}/_progress")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = progress.before(spark, batch_id)
        c = classify_lateness(batch, "ts", "seq", size, delay_seconds, lateness_seconds, carried_max=earlier)
        seen = Observation(f"lateness_{batch_id}")
        rows = c.observe(seen, F.max("ts").alias("top")).select(
            "seq", "id", "ts", "vc", as_timestamp("__ws").alias("window_start"), "m", "status"
        )
        rows.write.mode("overwrite").partitionBy("status").parquet(f"{out}/batch_id={batch_id}")
        top = seen.get.get("top")
        known = [x for x in (earlier, top) if x is not None]
        progress.record(spark, batch_id, max(known) if known else None)

    progress.start(readings.sparkSession)
    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, processing_time).start()


def start_window_top_values(
    readings: DataFrame, out: str, checkpoint: str, size: str = "10 seconds", slide: str = "5 seconds",
    delay: str = "3 seconds", n: int = 2, processing_time: str | None = None,
) -> StreamingQuery:
    """The ``n`` most frequent levels per sliding event-time window, reported once per window.

    Counts per (window, level) are kept in state and released in append mode when the watermark
    closes the window, so all counts of a window arrive in the same micro-batch; the ranking
    (count descending, then level) is computed there and written under the batch id.
    """
    timed = readings.where(F.col("vc").isNotNull()).withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    counts = timed.groupBy(F.window("event_time", size, slide).alias("w"), "vc").agg(F.count(F.lit(1)).alias("row_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rank = F.row_number().over(Window.partitionBy("w").orderBy(F.col("row_count").desc(), F.col("vc").asc()))
        ranked = batch.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
        ranked.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rank", "vc", "row_count") \
            .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, processing_time).start()
