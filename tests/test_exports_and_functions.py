"""Exports give every value back in each format, and users' own functions work from SQL."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from weir.exports import FORMATS, read_export, write_export
from weir.functions import udfs
from weir.session import fresh_dir
from weir.sources.tables import SCHEMAS

TIME = dt.datetime(2026, 3, 1, 7, 8, 9, 123456)
# Made-up order states that break careless text formats.
STATES = [
    "paid", "", " padded\t", "Two Words, quoted \"so\"", "first\nsecond\r\nthird\r", "back\\slash \\n \\\\N", "\\N", "null", "\"", "',", "naïve 日本 🙂", "#1",
    "\\", "\\\\n", "a b", "x" * 50_000,
]
ROWS = [(i, -i, None if i % 2 else 5_000_000_000 + i, None if i % 3 else i, s, TIME.replace(microsecond=i)) for i, s in enumerate(STATES)]
ROWS += [ROWS[0], (10**15, 1, 1, 0, None, None)]


@pytest.mark.parametrize("fmt", FORMATS)
def test_every_value_comes_back(spark, fmt):
    schema = SCHEMAS["order_records"]
    path = fresh_dir(spark, "export")
    write_export(spark.createDataFrame(ROWS, schema), path, fmt, "order_id")
    assert Counter(map(tuple, read_export(spark, path, fmt, schema, "order_id").collect())) == Counter(ROWS)


@pytest.mark.parametrize("fmt", FORMATS)
def test_an_export_without_rows(spark, fmt):
    schema = SCHEMAS["order_records"]
    path = fresh_dir(spark, "export")
    write_export(spark.createDataFrame([], schema), path, fmt, "order_id")
    assert read_export(spark, path, fmt, schema, "order_id").collect() == []


def test_a_text_key_and_a_missing_one(spark):
    rows = [("a\nb", 1), (None, 2), ("\\N", 3), ("", None)]
    table = spark.createDataFrame(rows, "name string, n int")
    path = fresh_dir(spark, "export")
    write_export(table, path, "sequence", "name")
    assert Counter(map(tuple, read_export(spark, path, "sequence", table.schema, "name").collect())) == Counter(rows)


class Mean:
    """Mean of a column, as a user would write it; the state is a sum and a count."""

    def start(self):
        return 0, 0

    def add(self, state, value):
        return state if value is None else (state[0] + value, state[1] + 1)

    def merge(self, state, other):
        return state[0] + other[0], state[1] + other[1]

    def finish(self, state):
        return state[0] / state[1] if state[1] else None


def test_a_frequent_group_is_merged_from_one_state_per_task(spark, monkeypatch):
    udfs.register_aggregate(spark, "mean_of", Mean(), "double")
    rows = spark.range(0, 9000, 1, 6).select(F.when(F.col("id") % 9 > 0, "often").alias("k"), F.when(F.col("id") % 2 == 0, F.col("id")).alias("v"))
    states = spark.sql("SELECT * FROM mean_of_states(TABLE({rows}))", rows=rows)
    assert Counter(r.k for r in states.collect()) == {"often": 6, None: 6}
    merged = {r.k: r.m for r in spark.sql("SELECT k, mean_of(state) AS m FROM {states} GROUP BY k", states=states).collect()}
    plain = {r.k: r.m for r in rows.groupBy("k").agg(F.avg("v").alias("m")).collect()}
    assert merged == pytest.approx(plain)


def test_a_task_passes_on_its_states_when_it_holds_many(spark):
    udfs.register_aggregate(spark, "mean_of", Mean(), "double", most_groups=10)
    rows = spark.range(0, 200, 1, 1).select((F.col("id") % 25).alias("k"), F.col("id").alias("v"))
    states = spark.sql("SELECT * FROM mean_of_states(TABLE({rows}))", rows=rows)
    assert states.count() == 200
    merged = {r.k: r.m for r in spark.sql("SELECT k, mean_of(state) AS m FROM {states} GROUP BY k", states=states).collect()}
    assert merged == {k: sum(range(k, 200, 25)) / 8 for k in range(25)}
