"""Exam score jobs: best course grades, first exam dates and weighted averages per student."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.sources.tables import load


def best_course_scores_of(scores: DataFrame, k: int = 2) -> DataFrame:
    """Per student: number of graded courses and the ``k`` highest best-per-course grades, joined by ','.

    The best grade per (student, course) is a partial aggregate; the per-student list holds one
    entry per course, so it is bounded by the number of courses.
    """
    best = scores.where(F.col("grade").isNotNull()).groupBy("student", "course").agg(F.max("grade").alias("best"))
    per_student = best.groupBy("student").agg(
        F.count(F.lit(1)).cast("int").alias("course_count"),
        F.slice(F.sort_array(F.collect_list("best"), asc=False), 1, k).alias("top"),
    )
    return per_student.select(
        "student", "course_count", F.array_join(F.transform("top", lambda g: g.cast("string")), ",").alias("top_grades")
    )


def first_seen_counts_of(scores: DataFrame) -> DataFrame:
    """Per date: students whose earliest exam (compared as zero-padded text) falls on it."""
    first = scores.groupBy("student").agg(F.min("exam_time").alias("first_date"))
    return first.groupBy("first_date").agg(F.count(F.lit(1)).alias("new_students"))


def weighted_average_of(scores: DataFrame) -> DataFrame:
    """``sum(grade * weight) / sum(weight)`` per student as a double; NULL when the weights sum to 0."""
    rows = scores.where(F.col("grade").isNotNull() & F.col("weight").isNotNull())
    agg = rows.groupBy("student").agg(
        F.sum(F.col("grade").cast("long") * F.col("weight")).alias("__gw"), F.sum(F.col("weight").cast("long")).alias("__w")
    )
    avg = F.when(F.col("__w") == 0, F.lit(None)).otherwise(F.col("__gw").cast("double") / F.col("__w").cast("double"))
    return agg.select("student", avg.cast("double").alias("weighted_avg"))


def course_average_grade_of(scores: DataFrame) -> DataFrame:
    """Mean grade and number of graded attempts per course."""
    graded = scores.where(F.col("grade").isNotNull())
    return graded.groupBy("course").agg(F.count(F.lit(1)).alias("graded_attempts"), F.avg("grade").alias("avg_grade"))


def course_average_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    return course_average_grade_of(load(spark, base_dir, "exam_scores"))


def best_course_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_course_scores_of(load(spark, base_dir, "exam_scores"))


def first_seen_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_seen_counts_of(load(spark, base_dir, "exam_scores"))


def weighted_exam_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return weighted_average_of(load(spark, base_dir, "exam_scores"))


# ---------------------------------------------------------------- the same results as SQL (DuckDB), for tests

BEST_COURSE_SCORES_SQL = """
WITH b AS (SELECT student, course, max(grade) AS best FROM exam_scores WHERE grade IS NOT NULL GROUP BY student, course)
SELECT student, count(*)::INTEGER AS course_count,
       array_to_string(list_slice(list_sort(list(best), 'DESC'), 1, 2), ',') AS top_grades
FROM b GROUP BY student
"""

FIRST_SEEN_COUNTS_SQL = """
SELECT first_date, count(*) AS new_students
FROM (SELECT student, min(exam_time) AS first_date FROM exam_scores GROUP BY student)
GROUP BY first_date
"""

WEIGHTED_EXAM_AVERAGE_SQL = """
SELECT student, CASE WHEN sum(weight) = 0 THEN NULL ELSE sum(grade * weight)::DOUBLE / sum(weight) END AS weighted_avg
FROM exam_scores WHERE grade IS NOT NULL AND weight IS NOT NULL GROUP BY student
"""

COURSE_AVERAGE_GRADE_SQL = """
SELECT course, count(*) AS graded_attempts, avg(grade) AS avg_grade FROM exam_scores WHERE grade IS NOT NULL GROUP BY course
"""
