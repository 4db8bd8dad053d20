"""Brand promotion intervals: days covered per brand, and one row per promotion day.

Promotions arrive as CSV text: ``brand, stt, edt`` with closed date intervals written as
year-month-day, zero padded or not. Rows whose ends are not real dates, or that end before they
start, are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weir.functions.dates import date_range, epoch_day, is_blank, parse_ymd
from weir.session import fresh_dir
from weir.sinks.files import CSV_TEXT, CSV_TEXT_READ
from weir.sources.tables import load


def usable_intervals(promos: DataFrame, key: str = "brand", start: str = "stt", end: str = "edt") -> DataFrame:
    """``(key, s, e)`` as epoch days for the rows whose ends are real dates with ``e >= s``."""
    parsed = promos.select(key, epoch_day(parse_ymd(start)).alias("s"), epoch_day(parse_ymd(end)).alias("e"))
    return parsed.where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("e") >= F.col("s")))


def covered_days(promos: DataFrame, key: str = "brand", start: str = "stt", end: str = "edt") -> DataFrame:
    """``(key, days)``: distinct calendar days covered by at least one usable interval of each key.

    Intervals are not expanded into days. Intervals sharing a start keep only the longest; then,
    in start order, each interval is clipped to begin after the latest end of all earlier
    intervals of its key, and the remaining lengths are summed. The ordered step sees at most one
    row per key and calendar day, however many rows a key has.
    """
    spans = usable_intervals(promos, key, start, end).groupBy(key, "s").agg(F.max("e").alias("e"))
    earlier = Window.partitionBy(key).orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = spans.withColumn("prev_end", F.max("e").over(earlier))
    begin = F.greatest(F.col("s"), F.coalesce(F.col("prev_end") + 1, F.col("s")))
    length = F.greatest(F.lit(0), F.col("e") - begin + 1)
    return with_prev.groupBy(key).agg(F.sum(length).cast("bigint").alias("days"))


def promotion_day_rows(promos: DataFrame, key: str = "brand", start: str = "stt", end: str = "edt") -> DataFrame:
    """One row per day of each promotion, the text columns copied.

    A NULL or blank end gives one row with ``day`` NULL; an end that is not a real date, or an
    interval that ends before it starts, gives no rows; equal ends give one day.
    """
    s, e = parse_ymd(start), parse_ymd(end)
    days = (
        F.when(is_blank(start) | is_blank(end), F.array(F.lit(None).cast("date")))
        .when(s.isNull() | e.isNull(), F.array().cast("array<date>"))
        .otherwise(date_range(s, e))
    )
    return promos.select(key, start, end, F.explode(days).alias("day"))


# ---------------------------------------------------------------- jobs

def covered_days_job(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Days covered per brand, written as one CSV file per run (overwriting) and read back."""
    result = covered_days(load(spark, base_dir, "promotions"))
    path = out or fresh_dir(spark, "covered_days")
    # A shuffle to one partition keeps the aggregation itself parallel.
    csv_opts = CSV_TEXT
    result.repartition(1).write.mode("overwrite").options(**csv_opts).csv(path)
    return spark.read.schema("brand STRING, days BIGINT").options(**csv_opts, **CSV_TEXT_READ).csv(path)


def promotion_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per day of each promotion interval."""
    return promotion_day_rows(load(spark, base_dir, "promotions"))


# ---------------------------------------------------------------- the same results as SQL (DuckDB), for tests

_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"

# Distinct days by expanding every usable interval into its days.
COVERED_DAYS_SQL = f"""
WITH p AS (SELECT brand, {_DATE.format(c='stt')} AS s, {_DATE.format(c='edt')} AS e FROM promotions)
SELECT brand, count(DISTINCT d) AS days
FROM (SELECT brand, unnest(generate_series(s, e, INTERVAL 1 DAY)) AS d FROM p
      WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s)
GROUP BY brand
"""

PROMOTION_DAYS_SQL = f"""
WITH p AS (SELECT brand, stt, edt, {_DATE.format(c='stt')} AS s, {_DATE.format(c='edt')} AS e FROM promotions)
SELECT brand, stt, edt, NULL::DATE AS day FROM p
WHERE stt IS NULL OR trim(stt) = '' OR edt IS NULL OR trim(edt) = ''
UNION ALL
SELECT brand, stt, edt, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS day FROM p
WHERE NOT (stt IS NULL OR trim(stt) = '' OR edt IS NULL OR trim(edt) = '')
  AND s IS NOT NULL AND e IS NOT NULL AND e >= s
"""
