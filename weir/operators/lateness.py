"""Watermarks, late rows and window firings, computed as data.

A stream's watermark after a row is the largest event time seen so far minus a delay. A row whose
window has already been closed by the watermark is *late*; stream engines drop such rows and
report only a count. Here lateness is made explicit so that late rows can be routed, audited and
counted exactly, and so that the batch result is the yardstick for the streaming one.

All of it rests on one quantity per row: ``m``, the largest event time among rows that arrived
before it (``weir.operators.scan.prior_max``), computed in blocks of arrival order so that no
task holds the whole stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weir.operators.scan import prior_max, running
from weir.operators.windows import as_timestamp, sliding_starts, tumbling_start
from weir.session import materialize

ON_TIME, LATE, REJECTED = "on_time", "late", "rejected"


def watermark_audit(df: DataFrame, ts: str = "ts", order: str = "seq", delay_seconds: int = 3) -> DataFrame:
    """Adds ``watermark_ms`` (largest earlier event time in ms, minus the delay, minus 1 ms; NULL
    for the first row) and ``behind`` (the row's own time is at or below it)."""
    with_m = prior_max(df, ts, order, out="__m")
    wm = F.col("__m") * 1000 - delay_seconds * 1000 - 1
    return with_m.withColumn("watermark_ms", wm).withColumn(
        "behind", F.coalesce(F.col(ts) * 1000 <= F.col("watermark_ms"), F.lit(False))
    ).drop("__m")


def classify_lateness(
    df: DataFrame, ts: str = "ts", order: str = "seq", size: int = 10, delay_seconds: int = 3, lateness_seconds: int = 2,
    carried_max: int | None = None,
) -> DataFrame:
    """Adds ``window_start`` (epoch seconds), ``m`` and ``status`` for tumbling windows of ``size``.

    With ``end`` the row's window end: on time if it is the first row or ``m < end + delay``;
    late but accepted if ``m < end + delay + lateness``; rejected otherwise. ``carried_max`` is the
    largest event time of rows that arrived before ``df`` (for one micro-batch of a stream).
    """
    with_m = prior_max(df, ts, order, out="m")
    if carried_max is not None:
        with_m = with_m.withColumn("m", F.greatest(F.col("m"), F.lit(carried_max).cast("bigint")))
    ws = tumbling_start(ts, size)
    end = ws + size
    status = (
        F.when(F.col("m").isNull() | (F.col("m") < end + delay_seconds), F.lit(ON_TIME))
        .when(F.col("m") < end + delay_seconds + lateness_seconds, F.lit(LATE))
        .otherwise(F.lit(REJECTED))
    )
    return with_m.withColumns({"__ws": ws, "status": status})


def first_reaching(rows: DataFrame, value: str, order: str, thresholds: DataFrame, threshold: str, out: str) -> DataFrame:
    """For each threshold ``T``: the smallest ``order`` among rows with ``value >= T`` (NULL if none).

    Over event times in arrival order this is the row at which the high-water mark first reaches
    ``T``, i.e. when a watermark fires a window or a timer. Only the earliest arrival of each
    distinct ``value`` matters, so rows are first reduced to one per value (a partial
    aggregation); those and the thresholds are then scanned in descending ``value`` with a
    running minimum, in blocks.
    """
    firsts = rows.groupBy(F.col(value).cast("bigint").alias("__v")).agg(F.min(F.col(order).cast("bigint")).alias("__o"))
    pts = thresholds.select(F.col(threshold).cast("bigint").alias("__v"), F.lit(None).cast("bigint").alias("__o"), F.lit(True).alias("__q"))
    merged = firsts.withColumn("__q", F.lit(False)).unionByName(pts).withColumn("__neg", -F.col("__v"))
    scanned = running(merged, [], "__neg", {"__first": ("min", F.col("__o"))}, inclusive=True)
    return scanned.where("__q").select(F.col("__v").alias(threshold), F.col("__first").alias(out))


def delayed_windows(df: DataFrame, key: str = "id", ts: str = "ts", order: str = "seq", size: int = 10, delay_seconds: int = 3) -> DataFrame:
    """Per key and tumbling window: rows that were not behind the watermark when they arrived."""
    c = classify_lateness(df, ts, order, size, delay_seconds, 0)
    counted = c.where(F.col("status") == ON_TIME)
    out = counted.groupBy(key, "__ws").agg(F.count(F.lit(1)).alias("row_count"), F.sum(F.col("vc").cast("long")).alias("vc_sum"))
    return out.select(key, as_timestamp("__ws").alias("window_start"), as_timestamp(F.col("__ws") + size).alias("window_end"), "row_count", "vc_sum")


def rejected_rows(df: DataFrame, ts: str = "ts", order: str = "seq", size: int = 10, delay_seconds: int = 3, lateness_seconds: int = 2) -> DataFrame:
    """Rows whose window had closed for good when they arrived, with their window start."""
    c = classify_lateness(df, ts, order, size, delay_seconds, lateness_seconds)
    return c.where(F.col("status") == REJECTED).withColumn("window_start", as_timestamp("__ws")).drop("__ws", "m", "status")


def windows_with_lateness(
    df: DataFrame, key: str = "id", ts: str = "ts", order: str = "seq", size: int = 10, delay_seconds: int = 3, lateness_seconds: int = 2
) -> DataFrame:
    """Every firing of each (key, window): the watermark firing, then one refiring per accepted late row.

    A window first fires at the first arrival (any key) whose event time reaches ``end + delay``,
    over its on-time rows; a window with no on-time rows first fires at its first accepted late
    row. Each later accepted late row refires it over all rows counted so far. A window the
    watermark never reaches fires once with ``fired_<order>`` NULL.
    """
    # The classified rows feed three branches and the per-window totals two: both are written
    # once to the checkpoint folder rather than recomputed per branch.
    c = materialize(classify_lateness(df.select(key, ts, order, "vc"), ts, order, size, delay_seconds, lateness_seconds))
    vc = F.col("vc").cast("long")
    on_time = materialize(c.where(F.col("status") == ON_TIME).groupBy(key, "__ws").agg(
        F.count(F.lit(1)).alias("__n0"), F.sum(vc).alias("__s0")
    ))
    reach = on_time.select((F.col("__ws") + size + delay_seconds).alias("__t")).distinct()
    # One row per distinct window end.
    fired_at = first_reaching(c, ts, order, reach, "__t", "__fired")
    first = on_time.join(fired_at, (F.col("__ws") + size + delay_seconds) == F.col("__t"), "left").select(
        key, "__ws", F.lit(1).alias("fire_no"), F.col("__fired").alias(f"fired_{order}"),
        F.col("__n0").alias("row_count"), F.col("__s0").alias("vc_sum"),
    )
    late = c.where(F.col("status") == LATE).join(on_time, [key, "__ws"], "left")
    w = Window.partitionBy(key, "__ws").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = late.withColumns({"__i": F.row_number().over(Window.partitionBy(key, "__ws").orderBy(order)), "__ls": F.sum(vc).over(w)})
    base = F.when(F.col("__n0").isNull(), F.lit(0)).otherwise(F.lit(1))
    sums = F.when(F.col("__s0").isNull() & F.col("__ls").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("__s0"), F.lit(0)) + F.coalesce(F.col("__ls"), F.lit(0))
    )
    refires = late.select(
        key, "__ws", (base + F.col("__i")).alias("fire_no"), F.col(order).alias(f"fired_{order}"),
        (F.coalesce(F.col("__n0"), F.lit(0)) + F.col("__i")).alias("row_count"), sums.alias("vc_sum"),
    )
    out = first.unionByName(refires)
    return out.select(
        key, as_timestamp("__ws").alias("window_start"), F.col("fire_no").cast("int"), f"fired_{order}",
        F.col("row_count").cast("bigint"), F.col("vc_sum").cast("bigint"),
    )


def window_top_values(
    df: DataFrame, value: str = "vc", ts: str = "ts", order: str = "seq", size: int = 10, slide: int = 5,
    delay_seconds: int = 3, n: int = 2,
) -> DataFrame:
    """The ``n`` most frequent values in each sliding window over all keys, counting a row in a
    window only if it was not behind that window's watermark (``m < end + delay``).

    Ranks go by count descending, then value ascending. Per window only the distinct values are
    ranked, so the ranking step is small.
    """
    with_m = prior_max(df, ts, order, out="__m").where(F.col(value).isNotNull())
    staged = with_m.withColumn("__ws", F.explode(sliding_starts(ts, size, slide)))
    counted = staged.where(F.col("__m").isNull() | (F.col("__m") < F.col("__ws") + size + delay_seconds))
    counts = counted.groupBy("__ws", value).agg(F.count(F.lit(1)).alias("row_count"))
    w = Window.partitionBy("__ws").orderBy(F.col("row_count").desc(), F.col(value).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select(
        as_timestamp("__ws").alias("window_start"), as_timestamp(F.col("__ws") + size).alias("window_end"),
        "rank", value, "row_count",
    )


def as_of_latest(
    facts: DataFrame, fact_time: str, events: DataFrame, event_time: str, event_order: str, payload: str, out: str
) -> DataFrame:
    """Adds ``out``: ``payload`` of the event with the greatest ``(event_time, event_order)`` among
    events with ``event_time <= fact_time`` (an as-of join; NULL when there is none).

    The answer depends only on the fact's time, so the distinct fact times (a partial
    aggregation) are merged with the events on one time axis and scanned with a running maximum of
    ``(time, order, payload)`` structs, in blocks of time. The resulting time-to-payload table is
    joined back to the facts; where it is small, Spark broadcasts it and the facts are not shuffled.
    """
    times = facts.select(F.col(fact_time).cast("bigint").alias("__t")).distinct().withColumn("__fact", F.lit(True))
    ev = events.select(
        F.col(event_time).cast("bigint").alias("__t"), F.lit(False).alias("__fact"),
        F.struct(F.col(event_time).cast("bigint").alias("t"), F.col(event_order).alias("o"), F.col(payload).alias("p")).alias("__ev"),
    )
    merged = times.withColumn("__ev", F.lit(None).cast(ev.schema["__ev"].dataType)).unionByName(ev)
    scanned = running(merged, [], "__t", {"__latest": ("max", F.col("__ev"))}, inclusive=True)
    per_time = scanned.where("__fact").select(F.col("__t").alias("__asof_t"), F.col("__latest")["p"].alias(out))
    joined = facts.join(per_time, F.col(fact_time).cast("bigint") == F.col("__asof_t"), "left")
    return joined.drop("__asof_t")


def joint_watermark_lateness(
    events: DataFrame, is_left: Column, ts: str, order: str, delay_seconds: int, carried: tuple[int | None, int | None] = (None, None)
) -> DataFrame:
    """Adds ``late``: whether a row of two merged streams is behind their joint watermark when it arrives.

    Each stream's watermark is its largest event time among rows that arrived before, minus the
    delay; the joint watermark is the smaller of the two and does not exist until both streams have
    rows. ``carried`` holds the largest event times of both streams before ``events`` (for one
    micro-batch of a stream).
    """
    sides = {"__left": F.when(is_left, F.col(ts)), "__right": F.when(~is_left, F.col(ts))}
    marked = running(events, [], order, {name: ("max", value) for name, value in sides.items()}, inclusive=False)
    left, right = (F.greatest(F.col(name), F.lit(before).cast("bigint")) for name, before in zip(sides, carried))
    joint = F.when(left.isNotNull() & right.isNotNull(), F.least(left, right) - delay_seconds)
    return marked.withColumn("late", F.coalesce(F.col(ts) < joint, F.lit(False))).drop(*sides)
