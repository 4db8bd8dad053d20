"""Sources, sinks, layout helpers and user-defined functions: round trips and small examples."""

import os
import tempfile

from pyspark.sql import functions as F

from weir.functions.numbers import fingerprint
from weir.functions.udfs import partial_aggregate, register_pad_function, split_words_udtf, weighted_mean_udf
from weir.operators.layout import bucket_by_modulo, bucket_by_prefix, cluster_by_key, fan_out, map_lookup, rebalance, route, split_by_filter
from weir.plans import sensors
from weir.sinks.custom import write_custom
from weir.sinks.files import compact_files, write_files, write_lines, write_routed
from weir.sinks.kafka import to_kafka_records
from weir.sources.files import read_columnar, read_delimited, read_json, read_lines, read_lines_with_file
from weir.sources.generators import generate_sequence, generate_table
from weir.sources.tables import load
from weir.streaming import jobs
from tests.oracle import assert_same


def fresh():
    return tempfile.mkdtemp(prefix="run-")


def test_line_and_delimited_round_trips(spark):
    d = fresh()
    df = spark.createDataFrame([("a", 1, None), ("b ", None, "x"), ("null", 3, "-1")], "k string, n int, s string")
    write_lines(df, f"{d}/lines", sep="\t", null_text="null")
    back = read_delimited(spark, f"{d}/lines", sep="\t", schema="k string, n int, s string", null_texts=["null", "-1"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted([(None, 3, None), ("a", 1, None), ("b ", None, "x")], key=str)
    tagged = read_lines_with_file(spark, f"{d}/lines")
    assert tagged.count() == 3 and all(r.file_name.startswith("part-") for r in tagged.collect())
    assert read_lines(spark, f"{d}/lines").count() == 3


def test_columnar_and_json_round_trips(spark):
    d = fresh()
    df = spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string")
    for fmt in ("parquet", "orc", "json"):
        write_files(df, f"{d}/{fmt}", fmt)
    assert sorted(read_columnar(spark, f"{d}/parquet").collect()) == sorted(df.collect())
    assert sorted(read_columnar(spark, f"{d}/orc", "orc").collect()) == sorted(df.collect())
    assert sorted(read_json(spark, f"{d}/json", "id long, v string").collect()) == sorted(df.collect())


def test_routed_output_is_sorted_and_partitions_input(spark, sf001):
    d = fresh()
    lines = load(spark, sf001, "text_lines")
    routed = lines.select("value", F.when(F.col("value").contains("vo"), "match").otherwise("other").alias("route"))
    write_routed(routed, f"{d}/r", "route", ["value"])
    back = spark.read.parquet(f"{d}/r")
    assert back.count() == lines.count()
    for name in ("match", "other"):
        files = sorted(p for p in os.listdir(f"{d}/r/route={name}") if p.endswith(".parquet"))
        values = [r.value for f in files for r in spark.read.parquet(f"{d}/r/route={name}/{f}").collect()]
        assert values == sorted(values, key=lambda s: s.encode())


def test_compaction_keeps_rows_and_reduces_files(spark, sf001):
    d = fresh()
    load(spark, sf001, "text_lines").repartition(40).write.parquet(f"{d}/small")
    compact_files(spark, f"{d}/small", f"{d}/big", 4 << 20)
    assert len([p for p in os.listdir(f"{d}/big") if p.endswith(".parquet")]) < 5
    assert_same(spark.read.parquet(f"{d}/big"), "SELECT * FROM text_lines", sf001)


def test_generators_do_not_depend_on_partitioning(spark):
    spec = {"id": ("sequence", 1), "vc": ("random", 0, 100)}
    a = generate_table(spark, 1000, spec, seed=7, partitions=1).collect()
    b = generate_table(spark, 1000, spec, seed=7, partitions=13).collect()
    assert sorted(a) == sorted(b) and all(0 <= r.vc <= 100 for r in a)
    assert generate_sequence(spark, 5, F.col("id") * 2).agg(F.sum("value")).collect()[0][0] == 20


def test_layout_helpers(spark):
    df = spark.createDataFrame([("13612345678", -3), ("13912345678", 4), ("15012345678", 5)], "phone string, k int")
    got = df.select(bucket_by_prefix("phone", ["136", "137", "138", "139"]), bucket_by_modulo("k", 2)).collect()
    assert [(r[0], r[1]) for r in got] == [(0, 1), (3, 0), (4, 1)]
    routed = route(df, [("low", F.col("k") < 0), ("even", F.col("k") % 2 == 0)], "main")
    assert sorted(r.route for r in routed.collect()) == ["even", "low", "main"]
    parts = split_by_filter(df, {"even": F.col("k") % 2 == 0, "odd": F.col("k") % 2 == 1})
    assert parts["even"].count() == 1 and parts["odd"].count() == 1
    assert cluster_by_key(df, ["k"], 3).rdd.getNumPartitions() == 3
    assert rebalance(df, 2).count() == 3
    assert [r[0] for r in df.select(map_lookup("phone", {"13612345678": "a"})).collect()] == ["a", None, None]
    branches = fan_out(df, {"n": lambda x: x.groupBy().count(), "m": lambda x: x.agg(F.max("k"))})
    assert branches["n"].collect()[0][0] == 3 and branches["m"].collect()[0][0] == 5


def test_custom_writer_sees_every_row(spark, tmp_path):
    out = str(tmp_path)

    class FileWriter:
        def open(self, partition_id, epoch_id):
            self.f = open(os.path.join(out, f"p{partition_id}"), "w")
            return True

        def process(self, row):
            self.f.write(f"{row.id}\n")

        def close(self, error):
            self.f.close()

    write_custom(spark.range(0, 50, 1, 4), FileWriter)
    seen = sorted(int(x) for f in os.listdir(out) for x in open(os.path.join(out, f)).read().split())
    assert seen == list(range(50))


def test_user_defined_functions(spark):
    register_pad_function(spark)
    assert spark.sql("SELECT pad_id(1001), pad_id(123456789)").collect()[0] == ("00001001", "123456789")
    df = spark.createDataFrame([("ann", 10, 1), ("ann", 40, 2), ("bo", 100, 3), ("bo", 0, 1)], "name string, v int, w int")
    got = {r.name: r.m for r in df.groupBy("name").agg(weighted_mean_udf()("v", "w").alias("m")).collect()}
    assert got == {"ann": 30.0, "bo": 75.0}
    merged = partial_aggregate(
        df, ["name"], [F.sum(F.col("v") * F.col("w")).alias("vw"), F.sum("w").alias("w")],
        [F.sum("vw").alias("vw"), F.sum("w").alias("w")], lambda s: s.select("name", (F.col("vw") / F.col("w")).alias("m")),
    )
    assert {r.name: round(r.m, 6) for r in merged.collect()} == {k: round(v, 6) for k, v in got.items()}
    spark.udtf.register("split_words", split_words_udtf())
    spark.createDataFrame([("a  bc ",), ("",), ("  ",)], "t string").createOrReplaceTempView("t_lines")
    rows = spark.sql("SELECT t, w.word, w.length FROM t_lines LEFT JOIN LATERAL split_words(t) w ON true").collect()
    assert sorted((r.t, r.word, r.length) for r in rows) == sorted([("a  bc ", "a", 1), ("a  bc ", "", 0), ("a  bc ", "bc", 2), ("", "", 0), ("  ", None, None)])


def test_fingerprint_is_stable_and_null_aware(spark, sf001):
    fp = sensors.sensor_row_fingerprint(spark, sf001)
    again = sensors.sensor_row_fingerprint(spark, sf001)
    assert fp.exceptAll(again).count() == 0
    per_content = fp.groupBy("id", "ts", "vc").agg(F.countDistinct("fingerprint").alias("n"))
    assert per_content.where("n > 1").count() == 0
    distinct_contents = fp.select("id", "ts", "vc").distinct().count()
    assert fp.select("fingerprint").distinct().count() == distinct_contents
    df = spark.createDataFrame([("a", 1, None), ("a", 1, 0)], "id string, ts long, vc int")
    a, b = [r[0] for r in df.select(fingerprint("id", "ts", "vc")).collect()]
    assert a != b


def test_kafka_record_shape(spark):
    df = spark.createDataFrame([("s1,5,3", "s1", 7)], "line string, id string, seq long")
    rec = to_kafka_records(df, "id", "line", "seq").collect()[0]
    assert bytes(rec.key) == b"s1" and bytes(rec.value) == b"s1,5,3" and bytes(rec.headers[0].value) == b"7"


def test_command_line_lists_and_runs_jobs(spark, sf001, capsys):
    from weir.cli import jobs, main

    assert {"covered_days", "word_count", "sensor_running_sum", "running_word_count"} <= set(jobs())
    main(["list"])
    assert "covered_days" in capsys.readouterr().out
    main(["run", "hobby_counts", sf001, "--show", "2"])
    assert "hobby" in capsys.readouterr().out
