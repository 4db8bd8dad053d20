"""Water-level sensor jobs: routing, running folds, event-time windows, lateness and alerts.

``sensor_readings`` rows are ``(id, ts, vc, seq)``: sensor, event time in epoch seconds, water
level, and a unique, rising arrival number. Arrival order is ``seq``; event time is ``ts``, and
rows can arrive out of event-time order. Every job here is a batch job over the whole table; the
per-row ("after every reading") jobs are the exact batch form of the streaming folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.functions.numbers import fingerprint
from weir.operators import lateness, stateful
from weir.operators.ranking import top_n_per_group
from weir.operators.scan import running
from weir.operators.windows import as_timestamp, count_windows, sessions, sliding_count_windows, window_aggregate
from weir.session import ensure_utc, fresh_dir
from weir.sinks.catalog import append_to_table
from weir.sources.tables import load


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return load(spark, base_dir, "sensor_readings")


def _vc_sum() -> F.Column:
    return F.sum(F.col("vc").cast("long")).alias("vc_sum")


# ---------------------------------------------------------------- routing and per-row jobs

def flat_map_values(readings: DataFrame) -> DataFrame:
    """'s1' gives one value (its level); 's2' gives two (time, then level); other sensors none."""
    one = F.array(F.struct(F.lit(1).alias("item"), F.col("vc").cast("string").alias("value")))
    two = F.array(
        F.struct(F.lit(1).alias("item"), F.col("ts").cast("string").alias("value")),
        F.struct(F.lit(2).alias("item"), F.col("vc").cast("string").alias("value")),
    )
    items = F.when(F.col("id") == "s1", one).when(F.col("id") == "s2", two).otherwise(F.array().cast("array<struct<item:int,value:string>>"))
    return readings.select("seq", F.explode(items).alias("__e")).select("seq", F.col("__e.item").cast("int").alias("item"), "__e.value")


def sensor_flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return flat_map_values(_readings(spark, base_dir))


def sensor_even_odd_split(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Readings split into 'even' and 'odd' level outputs (NULL levels go to neither)."""
    r = _readings(spark, base_dir).where(F.col("vc").isNotNull())
    branch = F.when(F.pmod(F.col("vc"), F.lit(2)) == 0, F.lit("even")).otherwise(F.lit("odd"))
    split = r.select("seq", "id", "vc", branch.alias("branch"))
    path = out or fresh_dir(spark, "sensor_even_odd_split")
    split.write.mode("overwrite").partitionBy("branch").parquet(path)
    return spark.read.parquet(path).select("seq", "id", "vc", "branch")


def sensor_side_outputs(spark: SparkSession, base_dir: str, named: tuple[str, ...] = ("s1", "s2"), out: str | None = None) -> DataFrame:
    """Readings of the named sensors routed to their own outputs, all others to 'main'."""
    r = _readings(spark, base_dir)
    route = F.when(F.col("id").isin(*named), F.col("id")).otherwise(F.lit("main"))
    routed = r.select("seq", "id", route.alias("route"))
    path = out or fresh_dir(spark, "sensor_side_outputs")
    routed.write.mode("overwrite").partitionBy("route").parquet(path)
    return spark.read.parquet(path).select("seq", "id", "route")


def water_level_alerts(spark: SparkSession, base_dir: str, limit: int = 10, out: str | None = None) -> DataFrame:
    """Every reading with an ``alert`` flag (level strictly above ``limit``); the flagged ones also
    go to an alert side output as messages."""
    r = _readings(spark, base_dir)
    flagged = r.select("seq", "id", "vc", F.coalesce(F.col("vc") > limit, F.lit(False)).alias("alert"))
    path = out or fresh_dir(spark, "water_level_alerts")
    messages = flagged.where("alert").select(
        "seq", F.format_string("sensor %s level %d is above %d", F.col("id"), F.col("vc"), F.lit(limit)).alias("message")
    )
    messages.write.mode("overwrite").parquet(f"{path}/alerts")
    return flagged


def sensor_event_time_text(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir)
    return r.select("seq", "id", F.date_format(F.timestamp_seconds("ts"), "yyyy-MM-dd HH:mm:ss.SSS").alias("event_time"))


def sensor_row_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir)
    return r.select("seq", "id", "ts", "vc", fingerprint("id", "ts", "vc").alias("fingerprint"))


def sensor_tagged_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and threshold rules in one shape, labelled by origin."""
    r = _readings(spark, base_dir).select(
        F.lit("reading").alias("source"), "seq", F.col("ts").alias("event_ts"), F.col("vc").alias("value"), F.col("id").alias("sensor")
    )
    rules = load(spark, base_dir, "threshold_rules").select(
        F.lit("rule").alias("source"), "seq", F.col("rule_ts").alias("event_ts"), F.col("threshold").alias("value"),
        F.lit(None).cast("string").alias("sensor"),
    )
    return r.unionByName(rules)


LEVEL_TOTALS_VIEW_SQL = "SELECT id, count(*) AS row_count, sum(CAST(vc AS BIGINT)) AS vc_sum FROM {view} GROUP BY id"


def sensor_level_totals(spark: SparkSession, base_dir: str, view: str = "sensor_readings_view", sink_table: str | None = None, location: str | None = None) -> DataFrame:
    """SQL over a registered view of the readings, inserted into a named sink table."""
    _readings(spark, base_dir).createOrReplaceTempView(view)
    totals = spark.sql(LEVEL_TOTALS_VIEW_SQL.format(view=view))
    name = sink_table or "weir_sensor_level_totals_" + fresh_dir(spark, "x").rsplit("/", 1)[-1][:12]
    append_to_table(totals, name, location or fresh_dir(spark, "tables/" + name))
    return spark.table(name)


def redelivery_dedupe(readings: DataFrame) -> DataFrame:
    """Readings that are not redeliveries: the first arrival of each ``(id, ts, vc)`` content.

    One partial aggregation keyed by the content keeps the smallest ``seq``; NULL levels group
    together.
    """
    return readings.groupBy("id", "ts", "vc").agg(F.min("seq").alias("seq"))


def redelivery_dedupe_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return redelivery_dedupe(_readings(spark, base_dir)).select("id", "ts", "vc", "seq")


def sensor_records_keyed(readings: DataFrame) -> DataFrame:
    """Message records: key = UTF-8 of the sensor id, value = UTF-8 of the line 'id,ts,vc'
    (NULL level as empty text), ``record_id`` = ``seq`` for de-duplication by readers."""
    line = F.concat_ws(",", F.col("id"), F.col("ts").cast("string"), F.coalesce(F.col("vc").cast("string"), F.lit("")))
    return readings.select(
        F.col("seq").alias("record_id"),
        F.encode(F.substring_index(line, ",", 1), "UTF-8").alias("key"),
        F.encode(line, "UTF-8").alias("value"),
    )


def sensor_to_queue_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_records_keyed(_readings(spark, base_dir))


# ---------------------------------------------------------------- per-key running folds

def sensor_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir)
    out = running(r, ["id"], "seq", {"running_sum": ("sum", F.coalesce(F.col("vc").cast("long"), F.lit(0)))})
    return out.select("seq", "id", "vc", F.coalesce("running_sum", F.lit(0)).cast("bigint").alias("running_sum"))


def sensor_running_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir)
    out = running(r, ["id"], "seq", {"__s": ("sum", F.col("vc").cast("long")), "__c": ("count", F.col("vc"))})
    avg = F.when(F.col("__c") > 0, F.col("__s").cast("double") / F.col("__c").cast("double"))
    return out.select("seq", "id", avg.alias("running_avg"))


def sensor_running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir)
    out = running(r, ["id"], "seq", {"__s": ("sum", F.col("vc").cast("long"))})
    return out.select("seq", "id", "ts", F.coalesce("__s", F.lit(0)).cast("bigint").alias("vc_sum"))


def sensor_running_max_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every reading, the sensor's highest reading so far (ties: the earliest arrival)."""
    r = _readings(spark, base_dir)
    best = F.when(F.col("vc").isNotNull(), F.struct(F.col("vc").alias("v"), (-F.col("seq")).alias("n"), F.col("ts").alias("t"), F.col("seq").alias("s")))
    out = running(r, ["id"], "seq", {"__m": ("max", best)})
    return out.select("seq", "id", F.col("__m.v").alias("max_vc"), F.col("__m.t").alias("max_ts"), F.col("__m.s").alias("max_seq"))


def water_level_jump_alerts(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """Readings whose level differs by more than ``limit`` from the sensor's previous non-NULL level
    (0 before the first)."""
    r = _readings(spark, base_dir).where(F.col("vc").isNotNull())
    prev = running(r, ["id"], "seq", {"__p": ("max", F.struct(F.col("seq").alias("s"), F.col("vc").alias("v")))}, inclusive=False)
    out = prev.select("seq", "id", "vc", F.coalesce(F.col("__p.v"), F.lit(0)).alias("previous_vc"))
    return out.where(F.abs(F.col("vc") - F.col("previous_vc")) > limit)


def sensor_running_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    return stateful.running_top_k(_readings(spark, base_dir), "id", "vc", "seq", 3, "top3").select("seq", "id", "top3")


def sensor_running_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return stateful.running_histogram(_readings(spark, base_dir), "id", "vc", "seq").select("seq", "id", "histogram")


def sensor_last_value_ttl(spark: SparkSession, base_dir: str) -> DataFrame:
    out = stateful.last_value_with_ttl(_readings(spark, base_dir), "id", "vc", "ts", "seq", 5, 10)
    return out.select("seq", "id", F.col("last_value").cast("int"))


def sensor_sum_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return stateful.sum_changelog(_readings(spark, base_dir), "id", "vc", "seq").select("seq", "step", "id", "op", "vc_sum")


def rows_per_shard(spark: SparkSession, base_dir: str, shards: int = 4) -> DataFrame:
    """Readings spread over ``shards`` processing shards by a hash of ``seq``; after each reading,
    the number of rows its shard has seen (in arrival order)."""
    r = _readings(spark, base_dir).select("seq", F.pmod(F.xxhash64("seq"), F.lit(shards)).cast("int").alias("shard"))
    out = running(r, ["shard"], "seq", {"rows_seen": ("count", F.lit(1))})
    return out.select("seq", "shard", F.col("rows_seen").cast("bigint"))


# ---------------------------------------------------------------- aggregates and windows

def sensor_extreme_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir).where(F.col("vc").isNotNull())
    best = F.max(F.struct(F.col("vc").alias("v"), (-F.col("seq")).alias("n"), F.col("ts").alias("t"), F.col("seq").alias("s")))
    out = r.groupBy("id").agg(best.alias("__b"), F.min_by("ts", "seq").alias("first_ts"))
    return out.select("id", F.col("__b.v").alias("max_vc"), F.col("__b.t").alias("max_ts"), F.col("__b.s").alias("max_seq"), "first_ts")


def top_two_levels_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir).where(F.col("vc").isNotNull())
    return top_n_per_group(r, ["id"], [F.col("vc").desc(), F.col("seq").asc()], 2).select("id", "rank", "vc")


def sensor_tumbling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir)
    out = window_aggregate(r, ["id"], "ts", [F.count(F.lit(1)).alias("row_count"), _vc_sum(), F.max("vc").alias("vc_max")], 10)
    return out.select("id", "window_start", "window_end", "row_count", "vc_sum", "vc_max")


def sensor_window_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir)
    out = window_aggregate(r, ["id"], "ts", [_vc_sum(), F.max_by("ts", "seq").alias("last_ts")], 10)
    return out.select("id", "window_start", "window_end", "vc_sum", "last_ts")


def sensor_window_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounds, count and all readings (in arrival order) of each sensor's ten-second windows.

    The readings array of a window holds every row of that window: its size is bounded by the
    readings one sensor delivers in ten seconds.
    """
    r = _readings(spark, base_dir)
    rows = F.sort_array(F.collect_list(F.struct("seq", "ts", "vc"))).alias("__rows")
    out = window_aggregate(r, ["id"], "ts", [F.count(F.lit(1)).alias("row_count"), rows], 10)
    readings = F.transform("__rows", lambda x: F.struct(x["ts"].alias("ts"), x["vc"].alias("vc"), x["seq"].alias("seq")))
    return out.select("id", "window_start", "window_end", "row_count", readings.alias("readings"))


def sensor_sliding_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir)
    out = window_aggregate(r, ["id"], "ts", [F.count(F.lit(1)).alias("row_count"), _vc_sum(), F.max("vc").alias("vc_max")], 10, 5)
    return out.select("id", "window_start", "window_end", "row_count", "vc_sum", "vc_max")


def sensor_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 5) -> DataFrame:
    r = _readings(spark, base_dir)
    out = sessions(r, "id", "ts", F.lit(gap_seconds).cast("bigint"))
    return out.select("id", "session_start", "session_end", "row_count", "vc_sum")


def dynamic_gap(vc: str = "vc") -> F.Column:
    """Each reading's own inactivity gap: its level in seconds, at least 1 (5 for NULL)."""
    return F.greatest(F.lit(1), F.coalesce(F.col(vc), F.lit(5))).cast("bigint")


def sensor_dynamic_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions whose gap each reading supplies: a reading keeps its session open ``gap`` seconds."""
    r = _readings(spark, base_dir)
    out = sessions(r, "id", "ts", dynamic_gap())
    return out.select("id", "session_start", "session_end", "row_count", "vc_sum")


def sensor_count_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir)
    out = count_windows(r, "id", "seq", 5, [_vc_sum()])
    return out.select("id", "block_no", "first_seq", "last_seq", "vc_sum")


def sensor_sliding_count_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir)
    out = sliding_count_windows(r, "id", "seq", 5, 2, [_vc_sum()])
    return out.select("id", "fire_no", "last_seq", "row_count", "vc_sum")


def sensor_processing_time_windows(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Per sensor aggregates over ten-second windows of arrival wall-clock time.

    In a batch run every row arrives at the same instant (the query's start), so each sensor has
    one window; the streaming form gives each micro-batch its own arrival time.
    """
    r = _readings(spark, base_dir).withColumn("__arrival", F.unix_seconds(F.current_timestamp()))
    out = window_aggregate(r, ["id"], "__arrival", [F.count(F.lit(1)).alias("row_count"), _vc_sum()], size)
    return out.select("id", "window_start", "window_end", "row_count", "vc_sum")


# ---------------------------------------------------------------- lateness and watermarks

def sensor_watermark_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.watermark_audit(_readings(spark, base_dir)).select("seq", "ts", "watermark_ms", "behind")


def sensor_delayed_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.delayed_windows(_readings(spark, base_dir))


def sensor_late_rows(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Readings rejected as too late, delivered to a side output folder."""
    late = lateness.rejected_rows(_readings(spark, base_dir)).select("seq", "id", "ts", "vc", "window_start")
    path = out or fresh_dir(spark, "sensor_late_rows")
    late.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sensor_windows_with_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.windows_with_lateness(_readings(spark, base_dir))


def sensor_window_top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.window_top_values(_readings(spark, base_dir))


def sensor_deadline_alerts(spark: SparkSession, base_dir: str, after_seconds: int = 5, delay_seconds: int = 3) -> DataFrame:
    """One alert per sensor: a timer set at its first reading's event time + ``after_seconds``
    fires when the watermark reaches it. The watermark is the largest event time so far minus
    ``delay_seconds`` and one millisecond.

    ``fired_seq`` is the arrival at which that happens: the sensor's first reading where other
    sensors have taken the watermark further already. Deadlines that the stream never passes give
    no row.
    """
    r = _readings(spark, base_dir)
    deadlines = r.groupBy("id").agg((F.min_by("ts", "seq") + after_seconds).alias("__deadline"), F.min("seq").alias("__first"))
    # Event times are whole seconds, so the millisecond costs one more.
    ahead = delay_seconds + 1
    reach = deadlines.select((F.col("__deadline") + ahead).alias("__t")).distinct()
    fired = lateness.first_reaching(r, "ts", "seq", reach, "__t", "fired_seq")
    out = deadlines.join(fired, F.col("__deadline") + ahead == F.col("__t")).where("fired_seq is not null")
    return out.select("id", as_timestamp("__deadline").alias("deadline"), F.greatest("fired_seq", "__first").alias("fired_seq"))


def above_threshold(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings above the threshold in force at their event time: that of the latest effective rule, 0 if none.

    Readings without a level and rules without a threshold take no part.
    """
    usable = rules.where(F.col("threshold").isNotNull())
    joined = lateness.as_of_latest(readings.where(F.col("vc").isNotNull()), "ts", usable, "rule_ts", "seq", "threshold", "__thr")
    out = joined.withColumn("threshold", F.coalesce(F.col("__thr"), F.lit(0)).cast("int"))
    return out.where(F.col("vc") > F.col("threshold")).select("seq", "id", "ts", "vc", "threshold")


def dynamic_threshold_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return above_threshold(_readings(spark, base_dir), load(spark, base_dir, "threshold_rules"))


# ---------------------------------------------------------------- the same results as SQL (DuckDB), for tests

_RUN = "OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_PRIOR = "OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

SENSOR_FLAT_MAP_SQL = """
SELECT seq, 1 AS item, CASE WHEN id = 's1' THEN vc::VARCHAR ELSE ts::VARCHAR END AS value FROM sensor_readings WHERE id IN ('s1', 's2')
UNION ALL SELECT seq, 2, vc::VARCHAR FROM sensor_readings WHERE id = 's2'
"""
SENSOR_EVEN_ODD_SPLIT_SQL = "SELECT seq, id, vc, CASE WHEN vc % 2 = 0 THEN 'even' ELSE 'odd' END AS branch FROM sensor_readings WHERE vc IS NOT NULL"
SENSOR_SIDE_OUTPUTS_SQL = "SELECT seq, id, CASE WHEN id IN ('s1', 's2') THEN id ELSE 'main' END AS route FROM sensor_readings"
WATER_LEVEL_ALERTS_SQL = "SELECT seq, id, vc, coalesce(vc > 10, false) AS alert FROM sensor_readings"
SENSOR_EVENT_TIME_TEXT_SQL = "SELECT seq, id, strftime(to_timestamp(ts) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS event_time FROM sensor_readings"
SENSOR_TAGGED_UNION_SQL = """
SELECT 'reading' AS source, seq, ts AS event_ts, vc AS value, id AS sensor FROM sensor_readings
UNION ALL SELECT 'rule', seq, rule_ts, threshold, NULL FROM threshold_rules
"""
SENSOR_LEVEL_TOTALS_SQL = "SELECT id, count(*) AS row_count, sum(vc)::BIGINT AS vc_sum FROM sensor_readings GROUP BY id"
REDELIVERY_DEDUPE_STREAM_SQL = """
SELECT id, ts, vc, seq FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY id, ts, vc ORDER BY seq) = 1
"""
SENSOR_TO_QUEUE_KEYED_SQL = """
SELECT seq AS record_id, encode(id) AS key, encode(id || ',' || ts::VARCHAR || ',' || coalesce(vc::VARCHAR, '')) AS value FROM sensor_readings
"""
SENSOR_RUNNING_SUM_SQL = f"SELECT seq, id, vc, sum(coalesce(vc, 0)) {_RUN}::BIGINT AS running_sum FROM sensor_readings"
SENSOR_RUNNING_AVG_SQL = f"SELECT seq, id, avg(vc) {_RUN} AS running_avg FROM sensor_readings"
SENSOR_RUNNING_REDUCE_SQL = f"SELECT seq, id, ts, coalesce(sum(vc) {_RUN}, 0)::BIGINT AS vc_sum FROM sensor_readings"
SENSOR_RUNNING_MAX_ROW_SQL = f"""
WITH m AS (SELECT seq, id, ts, vc, max(vc) {_RUN} AS max_vc FROM sensor_readings)
SELECT m.seq, m.id, m.max_vc,
       (SELECT x.ts FROM sensor_readings x WHERE x.id = m.id AND x.seq <= m.seq AND x.vc = m.max_vc ORDER BY x.seq LIMIT 1) AS max_ts,
       (SELECT min(x.seq) FROM sensor_readings x WHERE x.id = m.id AND x.seq <= m.seq AND x.vc = m.max_vc) AS max_seq
FROM m
"""
WATER_LEVEL_JUMP_ALERTS_SQL = """
SELECT seq, id, vc, previous_vc FROM (
  SELECT seq, id, vc, lag(vc, 1, 0) OVER (PARTITION BY id ORDER BY seq) AS previous_vc FROM sensor_readings WHERE vc IS NOT NULL)
WHERE abs(vc - previous_vc) > 10
"""
SENSOR_RUNNING_TOP3_SQL = f"""
SELECT seq, id, coalesce(list_slice(list_sort(list(vc) FILTER (WHERE vc IS NOT NULL) {_RUN}, 'DESC'), 1, 3), []::INTEGER[]) AS top3
FROM sensor_readings
"""
SENSOR_RUNNING_HISTOGRAM_SQL = f"""
SELECT seq, id, coalesce(histogram(vc) FILTER (WHERE vc IS NOT NULL) {_RUN}, MAP {{}}::MAP(INTEGER, BIGINT)) AS histogram FROM sensor_readings
"""
SENSOR_LAST_VALUE_TTL_SQL = """
WITH g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY id ORDER BY seq) IS NULL
                            OR ts - lag(ts) OVER (PARTITION BY id ORDER BY seq) > 5 THEN 1 ELSE 0 END AS brk FROM sensor_readings),
r AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT seq, id, last(CASE WHEN vc > 10 THEN vc END IGNORE NULLS)
       OVER (PARTITION BY id, run ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_value
FROM r
"""
SENSOR_SUM_CHANGELOG_SQL = """
WITH n AS (SELECT seq, id, vc, sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS s,
                  row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, 1 AS step, id, '+I' AS op, s::BIGINT AS vc_sum FROM n WHERE k = 1
UNION ALL SELECT seq, 1, id, '-U', (s - vc)::BIGINT FROM n WHERE k > 1
UNION ALL SELECT seq, 2, id, '+U', s::BIGINT FROM n WHERE k > 1
"""
SENSOR_EXTREME_ROWS_SQL = """
SELECT id, max(vc) AS max_vc, arg_max(ts, (vc, -seq)) AS max_ts, arg_max(seq, (vc, -seq)) AS max_seq, arg_min(ts, seq) AS first_ts
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY id
"""
TOP_TWO_LEVELS_PER_SENSOR_SQL = """
SELECT id, rank::INTEGER AS rank, vc FROM (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC, seq) AS rank FROM sensor_readings WHERE vc IS NOT NULL)
WHERE rank <= 2
"""
_W10 = "to_timestamp(ts - ts % 10) AT TIME ZONE 'UTC'"
SENSOR_TUMBLING_STATS_SQL = f"""
SELECT id, {_W10} AS window_start, {_W10} + INTERVAL 10 SECOND AS window_end,
       count(*) AS row_count, sum(vc)::BIGINT AS vc_sum, max(vc) AS vc_max
FROM sensor_readings GROUP BY id, ts - ts % 10
"""
SENSOR_WINDOW_REDUCE_SQL = f"""
SELECT id, {_W10} AS window_start, {_W10} + INTERVAL 10 SECOND AS window_end, sum(vc)::BIGINT AS vc_sum, arg_max(ts, seq) AS last_ts
FROM sensor_readings GROUP BY id, ts - ts % 10
"""
SENSOR_WINDOW_CONTENTS_SQL = f"""
SELECT id, {_W10} AS window_start, {_W10} + INTERVAL 10 SECOND AS window_end, count(*) AS row_count,
       list({{'ts': ts, 'vc': vc, 'seq': seq}} ORDER BY seq) AS readings
FROM sensor_readings GROUP BY id, ts - ts % 10
"""
SENSOR_SLIDING_STATS_SQL = """
WITH w AS (SELECT *, unnest([ts - ts % 5 - 5, ts - ts % 5]) AS ws FROM sensor_readings)
SELECT id, to_timestamp(ws) AT TIME ZONE 'UTC' AS window_start, to_timestamp(ws + 10) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS row_count, sum(vc)::BIGINT AS vc_sum, max(vc) AS vc_max
FROM w GROUP BY id, ws
"""
SENSOR_SESSIONS_SQL = """
WITH g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) >= 5
                          OR lag(ts) OVER (PARTITION BY id ORDER BY ts) IS NULL THEN 1 ELSE 0 END AS brk FROM sensor_readings),
s AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY ts, brk DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT id, to_timestamp(min(ts)) AT TIME ZONE 'UTC' AS session_start, to_timestamp(max(ts) + 5) AT TIME ZONE 'UTC' AS session_end,
       count(*) AS row_count, sum(vc)::BIGINT AS vc_sum
FROM s GROUP BY id, sid
"""
SENSOR_DYNAMIC_SESSIONS_SQL = """
WITH g AS (SELECT *, greatest(1, coalesce(vc, 5)) AS gap FROM sensor_readings),
p AS (SELECT *, max(ts + gap) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM g),
b AS (SELECT *, max(CASE WHEN prev_end IS NULL OR ts >= prev_end THEN ts END)
                OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess FROM p)
SELECT id, to_timestamp(sess) AT TIME ZONE 'UTC' AS session_start, to_timestamp(max(ts + gap)) AT TIME ZONE 'UTC' AS session_end,
       count(*) AS row_count, sum(vc)::BIGINT AS vc_sum
FROM b GROUP BY id, sess
"""
SENSOR_COUNT_WINDOWS_SQL = """
WITH n AS (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 5 + 1 AS block_no FROM sensor_readings)
SELECT id, block_no, min(seq) AS first_seq, max(seq) AS last_seq, sum(vc)::BIGINT AS vc_sum FROM n GROUP BY id, block_no HAVING count(*) = 5
"""
SENSOR_SLIDING_COUNT_WINDOWS_SQL = """
SELECT id, k // 2 AS fire_no, seq AS last_seq, row_count::INTEGER AS row_count, vc_sum FROM (
  SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS k,
         count(*) OVER (PARTITION BY id ORDER BY seq ROWS 4 PRECEDING) AS row_count,
         sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS 4 PRECEDING)::BIGINT AS vc_sum
  FROM sensor_readings)
WHERE k % 2 = 0
"""
SENSOR_WATERMARK_AUDIT_SQL = f"""
SELECT seq, ts, max(ts) {_PRIOR} * 1000 - 3001 AS watermark_ms,
       coalesce(ts * 1000 <= max(ts) {_PRIOR} * 1000 - 3001, false) AS behind
FROM sensor_readings
"""
_CLASSIFIED = f"""
WITH c AS (SELECT *, ts - ts % 10 AS ws, max(ts) {_PRIOR} AS m FROM sensor_readings)
"""
SENSOR_DELAYED_WINDOWS_SQL = _CLASSIFIED + """
SELECT id, to_timestamp(ws) AT TIME ZONE 'UTC' AS window_start, to_timestamp(ws + 10) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS row_count, sum(vc)::BIGINT AS vc_sum
FROM c WHERE m IS NULL OR m < ws + 13 GROUP BY id, ws
"""
SENSOR_LATE_ROWS_SQL = _CLASSIFIED + """
SELECT seq, id, ts, vc, to_timestamp(ws) AT TIME ZONE 'UTC' AS window_start FROM c WHERE m >= ws + 15
"""
SENSOR_WINDOWS_WITH_LATENESS_SQL = _CLASSIFIED + """
, o AS (SELECT id, ws, count(*) AS n0, sum(vc) AS s0 FROM c WHERE m IS NULL OR m < ws + 13 GROUP BY id, ws),
f AS (SELECT o.*, (SELECT min(seq) FROM sensor_readings x WHERE x.ts >= o.ws + 13) AS fired FROM o),
l AS (SELECT c.id, c.ws, c.seq, c.vc, row_number() OVER (PARTITION BY c.id, c.ws ORDER BY c.seq) AS i,
             sum(c.vc) OVER (PARTITION BY c.id, c.ws ORDER BY c.seq ROWS UNBOUNDED PRECEDING) AS ls
      FROM c WHERE m >= ws + 13 AND m < ws + 15)
SELECT id, to_timestamp(ws) AT TIME ZONE 'UTC' AS window_start, 1 AS fire_no, fired AS fired_seq, n0 AS row_count, s0::BIGINT AS vc_sum FROM f
UNION ALL
SELECT l.id, to_timestamp(l.ws) AT TIME ZONE 'UTC', (CASE WHEN o.n0 IS NULL THEN 0 ELSE 1 END + l.i)::INTEGER, l.seq,
       coalesce(o.n0, 0) + l.i,
       CASE WHEN o.s0 IS NULL AND l.ls IS NULL THEN NULL ELSE coalesce(o.s0, 0) + coalesce(l.ls, 0) END::BIGINT
FROM l LEFT JOIN o ON l.id = o.id AND l.ws = o.ws
"""
SENSOR_WINDOW_TOP_VALUES_SQL = f"""
WITH c AS (SELECT *, max(ts) {_PRIOR} AS m FROM sensor_readings),
w AS (SELECT *, unnest([ts - ts % 5 - 5, ts - ts % 5]) AS ws FROM c WHERE vc IS NOT NULL),
k AS (SELECT ws, vc, count(*) AS row_count FROM w WHERE m IS NULL OR m < ws + 13 GROUP BY ws, vc)
SELECT to_timestamp(ws) AT TIME ZONE 'UTC' AS window_start, to_timestamp(ws + 10) AT TIME ZONE 'UTC' AS window_end, rank::INTEGER AS rank, vc, row_count
FROM (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY row_count DESC, vc) AS rank FROM k) WHERE rank <= 2
"""
SENSOR_DEADLINE_ALERTS_SQL = """
WITH d AS (SELECT id, arg_min(ts, seq) + 5 AS deadline, min(seq) AS first_seq FROM sensor_readings GROUP BY id),
f AS (SELECT id, deadline, first_seq, (SELECT min(seq) FROM sensor_readings x WHERE x.ts * 1000 - 3001 >= d.deadline * 1000) AS reached FROM d)
SELECT id, to_timestamp(deadline) AT TIME ZONE 'UTC' AS deadline, greatest(reached, first_seq) AS fired_seq
FROM f WHERE reached IS NOT NULL
"""
DYNAMIC_THRESHOLD_ALERTS_SQL = """
WITH r AS (SELECT rule_ts, arg_max(threshold, seq) AS threshold FROM threshold_rules WHERE threshold IS NOT NULL GROUP BY rule_ts),
j AS (SELECT s.seq, s.id, s.ts, s.vc, coalesce(r.threshold, 0) AS threshold
      FROM (SELECT * FROM sensor_readings WHERE vc IS NOT NULL) s ASOF LEFT JOIN r ON s.ts >= r.rule_ts)
SELECT seq, id, ts, vc, threshold::INTEGER AS threshold FROM j WHERE vc > threshold
"""
HOURLY_SENSOR_FILES_SQL = """
SELECT strftime(to_timestamp(ts) AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour_bucket,
       coalesce(id, '') || ',' || coalesce(ts::VARCHAR, '') || ',' || coalesce(vc::VARCHAR, '') AS line
FROM sensor_readings
"""
SENSOR_RELAY_SQL = "SELECT id, ts, vc, seq FROM sensor_readings"
