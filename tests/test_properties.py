"""Random small streams: blocked Spark operators against straightforward sequential simulations,
and laws that must hold whatever the data (rows partitioned, counts conserved)."""


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weir.operators import lateness, stateful
from weir.operators.scan import prior_max, running
from weir.operators.windows import sessions
from weir.plans import promotions

SETTINGS = dict(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@st.composite
def streams(draw):
    """Made-up sensor readings: a hot key, ties, NULL levels, out-of-order event times."""
    n = draw(st.integers(min_value=1, max_value=60))
    rows = []
    t = 1000
    for i in range(n):
        key = draw(st.sampled_from(["a", "a", "a", "b", "c"]))
        t += draw(st.integers(min_value=-6, max_value=9))
        vc = draw(st.one_of(st.none(), st.integers(min_value=-3, max_value=25)))
        rows.append((key, t, vc, (i + 1) * 10))
    return rows


def df_of(spark, rows):
    return spark.createDataFrame(rows, "id string, ts long, vc int, seq long")


def sim_running(rows):
    out, sums, tops, hist = {}, {}, {}, {}
    for key, ts, vc, seq in sorted(rows, key=lambda r: r[3]):
        sums[key] = sums.get(key, 0) + (vc or 0)
        top = tops.get(key, [])
        h = dict(hist.get(key, {}))
        if vc is not None:
            top = sorted(top + [vc], reverse=True)[:3]
            h[vc] = h.get(vc, 0) + 1
        tops[key], hist[key] = top, h
        out[seq] = (sums[key], top, h)
    return out


def sim_ttl(rows, ttl=5, above=10):
    state, out = {}, {}
    for key, ts, vc, seq in sorted(rows, key=lambda r: r[3]):
        value, last = state.get(key, (None, None))
        emit = None
        if value is not None and ts - last <= ttl:
            emit, last = value, ts
        else:
            value, last = None, None
        if vc is not None and vc > above:
            value, last = vc, ts
        state[key] = (value, last)
        out[seq] = emit
    return out


def sim_firings(rows, size=10, delay=3, late=2):
    """Window firings with allowed lateness, simulated arrival by arrival."""
    fired, counted, m, out = {}, {}, None, []
    order = sorted(rows, key=lambda r: r[3])
    for key, ts, vc, seq in order:
        # The watermark reaching end + delay fires every unfired window with on-time rows.
        for w, info in list(counted.items()):
            if w not in fired and info["ontime"] and ts >= w[1] + size + delay:
                fired[w] = 1
                out.append((w, 1, seq, info["n"], info["s"]))
        ws = ts - ts % size
        end = ws + size
        w = (key, ws)
        info = counted.setdefault(w, {"n": 0, "s": None, "ontime": False})
        if m is None or m < end + delay:
            status = "on"
        elif m < end + delay + late:
            status = "late"
        else:
            status = "rej"
        if status != "rej":
            info["n"] += 1
            if vc is not None:
                info["s"] = (info["s"] or 0) + vc
        if status == "on":
            info["ontime"] = True
        if status == "late":
            fired[w] = fired.get(w, 0) + 1
            out.append((w, fired[w], seq, info["n"], info["s"]))
        m = ts if m is None else max(m, ts)
    for w, info in counted.items():
        if w not in fired and info["n"] > 0:
            out.append((w, 1, None, info["n"], info["s"]))
    return sorted(out, key=str)


@settings(**SETTINGS)
@given(rows=streams())
def test_running_folds_match_simulation(spark, rows):
    df = df_of(spark, rows)
    want = sim_running(rows)
    sums = running(df, ["id"], "seq", {"s": ("sum", F.coalesce(F.col("vc").cast("long"), F.lit(0)))}, n_blocks=4)
    assert {r.seq: r.s for r in sums.collect()} == {k: v[0] for k, v in want.items()}
    tops = stateful.running_top_k(df, "id", "vc", "seq", 3, "top")
    assert {r.seq: list(r.top) for r in tops.collect()} == {k: v[1] for k, v in want.items()}
    hist = stateful.running_histogram(df, "id", "vc", "seq")
    assert {r.seq: dict(r.histogram) for r in hist.collect()} == {k: v[2] for k, v in want.items()}


@settings(**SETTINGS)
@given(rows=streams())
def test_ttl_matches_simulation(spark, rows):
    got = stateful.last_value_with_ttl(df_of(spark, rows), "id", "vc", "ts", "seq")
    assert {r.seq: r.last_value for r in got.collect()} == sim_ttl(rows)


@settings(**SETTINGS)
@given(rows=streams())
def test_window_firings_match_simulation(spark, rows):
    got = lateness.windows_with_lateness(df_of(spark, rows)).collect()
    shaped = sorted((((r.id, int(r.window_start.timestamp())), r.fire_no, r.fired_seq, r.row_count, r.vc_sum) for r in got), key=str)
    assert shaped == sim_firings(rows)


@settings(**SETTINGS)
@given(rows=streams())
def test_lateness_classes_partition_rows_and_prior_max(spark, rows):
    df = df_of(spark, rows)
    c = lateness.classify_lateness(df).groupBy("status").count().collect()
    assert sum(r["count"] for r in c) == len(rows)
    m = {r.seq: r.pm for r in prior_max(df, "ts", "seq", "pm", n_blocks=5).collect()}
    seen = None
    for key, ts, vc, seq in sorted(rows, key=lambda r: r[3]):
        assert m[seq] == seen
        seen = ts if seen is None else max(seen, ts)


@settings(**SETTINGS)
@given(rows=streams(), gap=st.integers(min_value=1, max_value=8))
def test_sessions_match_simulation(spark, rows, gap):
    got = sessions(df_of(spark, rows), "id", "ts", F.lit(gap).cast("bigint"))
    want = []
    for key in {r[0] for r in rows}:
        cur = None
        for _, ts, vc, _ in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            if cur is None or ts >= cur["end"]:
                if cur:
                    want.append(cur)
                cur = {"key": key, "start": ts, "end": ts + gap, "n": 0, "s": None}
            cur["end"] = max(cur["end"], ts + gap)
            cur["n"] += 1
            if vc is not None:
                cur["s"] = (cur["s"] or 0) + vc
        want.append(cur)
    shaped = sorted(((r.id, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.row_count, r.vc_sum) for r in got.collect()), key=str)
    assert shaped == sorted(((w["key"], w["start"], w["end"], w["n"], w["s"]) for w in want), key=str)


def test_covered_days_equals_distinct_promotion_days(spark, sf001):
    from weir.sources.tables import load

    promos = load(spark, sf001, "promotions")
    days = promotions.promotion_day_rows(promos).where(F.col("day").isNotNull()).groupBy("brand").agg(F.countDistinct("day").alias("d"))
    covered = promotions.covered_days(promos)
    assert sorted(map(tuple, days.collect())) == sorted(map(tuple, covered.collect()))


def test_results_do_not_change_with_partition_count(spark, sf001):
    from weir.plans import sensors

    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sensors.sensor_last_value_ttl(spark, sf001).collect()
        b = sensors.sensor_sessions(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        assert sorted(a) == sorted(sensors.sensor_last_value_ttl(spark, sf001).collect())
        assert sorted(b) == sorted(sensors.sensor_sessions(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_routes_partition_their_input(spark, sf001):
    from weir.plans import sensors, text
    from weir.sources.tables import load

    n = load(spark, sf001, "sensor_readings").count()
    assert sensors.sensor_side_outputs(spark, sf001).count() == n
    nulls = load(spark, sf001, "sensor_readings").where("vc is null").count()
    assert sensors.sensor_even_odd_split(spark, sf001).count() + nulls == n
    assert text.route_lines_by_keyword(spark, sf001).count() == load(spark, sf001, "text_lines").count()


def test_number_of_blocks_does_not_change_results(spark, sf001):
    from weir.operators import scan
    from weir.sources.tables import load

    df = load(spark, sf001, "sensor_readings")
    spec = {"s": ("sum", F.col("vc").cast("long")), "m": ("max", F.struct("vc", "seq"))}
    base = running(df, ["id"], "seq", spec)
    blocked = scan.with_blocks(df, "seq", 30)
    assert blocked.select(scan.BLOCK).distinct().count() > 20
    finer = running(blocked, ["id"], "seq", spec).drop(scan.BLOCK)
    assert base.exceptAll(finer).count() == 0 and finer.exceptAll(base).count() == 0


@st.composite
def two_streams(draw):
    """Made-up click and payment events: (event second, arrival second), arrivals may tie."""
    def side():
        n = draw(st.integers(min_value=0, max_value=25))
        return [(draw(st.integers(0, 100)), draw(st.integers(0, 60))) for _ in range(n)]
    return side(), side()


@settings(**SETTINGS)
@given(sides=two_streams(), delay=st.integers(min_value=0, max_value=10))
def test_joint_watermark_lateness_matches_simulation(spark, sides, delay):
    left_rows, right_rows = sides
    schema = "t long, a long, i int"
    left = spark.createDataFrame([(t, a, i) for i, (t, a) in enumerate(left_rows)], schema)
    right = spark.createDataFrame([(t, a, i) for i, (t, a) in enumerate(right_rows)], schema)
    both = left.withColumn("is_left", F.lit(True)).unionByName(right.withColumn("is_left", F.lit(False)))
    marked = lateness.joint_watermark_lateness(both, F.col("is_left"), "t", "a", delay)
    lt, rt = marked.where("is_left"), marked.where("NOT is_left")

    def expected(rows, own_index):
        out = {}
        for i, (t, a) in enumerate(rows):
            lm = max((x for x, y in left_rows if y < a), default=None)
            rm = max((x for x, y in right_rows if y < a), default=None)
            out[i] = lm is not None and rm is not None and t < min(lm, rm) - delay
        return out

    assert {r.i: r.late for r in lt.collect()} == expected(left_rows, 0)
    assert {r.i: r.late for r in rt.collect()} == expected(right_rows, 1)


def test_rows_per_shard_counts_match_simulation(spark, sf001):
    from weir.plans import sensors

    got = sensors.rows_per_shard(spark, sf001).collect()
    by_shard = {}
    for r in sorted(got, key=lambda r: r.seq):
        by_shard.setdefault(r.shard, []).append(r.rows_seen)
    for counts in by_shard.values():
        assert counts == list(range(1, len(counts) + 1))
    assert sum(len(c) for c in by_shard.values()) == spark.read.parquet(f"{sf001}/sensor_readings.parquet").count()


def test_running_keeps_null_keys_together_across_blocks(spark):
    rows = [(None if i % 3 == 0 else "k", i, i) for i in range(1, 61)]
    df = spark.createDataFrame(rows, "key string, seq long, v long")
    got = {r.seq: r.s for r in running(df, ["key"], "seq", {"s": ("sum", F.col("v"))}, n_blocks=7).collect()}
    totals = {}
    for key, seq, v in rows:
        totals[key] = totals.get(key, 0) + v
        assert got[seq] == totals[key]
