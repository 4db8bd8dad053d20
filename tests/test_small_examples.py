"""Small hand-built inputs with known answers, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from weir.functions.numbers import pad_repeat
from weir.operators.ranking import top_n_per_group, top_n_with_ties
from weir.plans import exams, members, promotions


def test_covered_days_example(spark):
    rows = [
        ("apart", "2025-04-01", "2025-04-03"), ("apart", "2025-04-10", "2025-04-10"),  # 3 + 1 days
        ("touching", "2025-01-30", "2025-01-31"), ("touching", "2025-02-01", "2025-02-02"),  # 2 + 2 days
        ("inside", "2024-02-27", "2024-03-02"), ("inside", "2024-02-28", "2024-02-29"),  # a leap year: 5 days
        ("odd", "2025-6-1", "2025-6-1"), ("odd", "2025-02-30", "2025-03-02"), ("odd", None, "2025-01-01"),
        ("odd", "2025-05-05", "2025-05-01"), ("odd", "n/a", ""),
    ]
    df = spark.createDataFrame(rows, "brand string, stt string, edt string")
    got = {r["brand"]: r["days"] for r in promotions.covered_days(df).collect()}
    assert got == {"apart": 4, "touching": 4, "inside": 5, "odd": 1}


def test_covered_days_file_keeps_names(spark, tmp_path):
    names = ["", "two\nlines", 'say "hi"', " padded ", None, "\\"]
    df = spark.createDataFrame([(n, "2025-01-01", "2025-01-02") for n in names], "brand string, stt string, edt string")
    df.write.parquet(str(tmp_path / "promotions.parquet"))
    got = {r["brand"]: r["days"] for r in promotions.covered_days_job(spark, str(tmp_path)).collect()}
    assert got == dict.fromkeys(names, 2)


def test_promotion_days_edges(spark):
    rows = [("b", "2018-2-25", "2018-3-5"), ("b", "2020-01-01", "2020-01-01"), ("b", " ", "2020-01-01"),
            ("b", "2020-01-02", "2020-01-01"), ("b", "2025-02-30", "2025-03-01")]
    df = spark.createDataFrame(rows, "brand string, stt string, edt string")
    got = promotions.promotion_day_rows(df).collect()
    assert sum(1 for r in got if r.stt == "2018-2-25") == 9
    assert [r.day for r in got if r.stt == "2020-01-01"] == [dt.date(2020, 1, 1)]
    assert [r.day for r in got if r.stt == " "] == [None]
    assert not [r for r in got if r.stt in ("2020-01-02", "2025-02-30")]


def test_pad_never_truncates(spark):
    df = spark.createDataFrame([(1001,), (123456789,)], "user_id long")
    assert [r[0] for r in df.select(pad_repeat("user_id", 8)).collect()] == ["00001001", "123456789"]


def test_top_n_ties_and_cut(spark):
    df = spark.createDataFrame([(1, 9), (2, 7), (3, 7), (4, 5)], "id int, v int")
    assert sorted(r.v for r in top_n_with_ties(df, "v", 2).collect()) == [7, 7, 9]
    g = df.withColumn("k", F.lit(1))
    assert [r.id for r in top_n_per_group(g, ["k"], [F.col("v").desc(), F.col("id")], 2).orderBy("rank").collect()] == [1, 2]


def test_common_friends_example_and_hot_group_split(spark):
    # Made-up members: 1 lists 2,3,4; 2 lists 1,3,4; 5 lists 3 (plus a self, a repeat and junk).
    rows = [(1, "2,3,4"), (2, "1,3,4,2,3"), (5, "3,,x,"), (6, None), (7, "")]
    df = spark.createDataFrame(rows, "user_id long, friends string")
    got = {(r.person_a, r.person_b): list(r.common) for r in members.common_friends_of(df).collect()}
    assert got == {(1, 2): [3, 4], (1, 5): [3], (2, 5): [3]}
    # A popular friend split into many slices gives the same pairs as no split.
    many = [(i, "999,998") for i in range(1, 60)]
    df2 = spark.createDataFrame(many, "user_id long, friends string")
    split = {(r.person_a, r.person_b, tuple(r.common)) for r in members.common_friends_of(df2, max_group_rows=7).collect()}
    whole = {(r.person_a, r.person_b, tuple(r.common)) for r in members.common_friends_of(df2, max_group_rows=10_000).collect()}
    assert split == whole and len(split) == 59 * 58 // 2


def test_best_course_scores_example(spark):
    rows = [("t", "s", "maths", 60, 1), ("t", "s", "maths", 90, 1), ("t", "s", "art", 90, 1), ("t", "s", "law", 70, 1),
            ("t", "u", "law", 70, 1), ("t", "v", "law", None, 1)]
    df = spark.createDataFrame(rows, "exam_time string, student string, course string, grade int, weight int")
    got = {r.student: (r.course_count, r.top_grades) for r in exams.best_course_scores_of(df).collect()}
    assert got == {"s": (3, "90,90"), "u": (1, "70")}


def test_weighted_average_example(spark):
    rows = [("ann", 10, 1), ("ann", 40, 2), ("bo", 100, 3), ("bo", 0, 1), ("no weight", 50, 0)]
    df = spark.createDataFrame(rows, "student string, grade int, weight int")
    got = {r.student: r.weighted_avg for r in exams.weighted_average_of(df).collect()}
    assert got == {"ann": 30.0, "bo": 75.0, "no weight": None}
