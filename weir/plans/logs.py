"""Raw log-line jobs: phone traffic logs and produce price lines, with quarantine of bad lines.

Flow log lines are tab separated: line id, phone, IP, optional host, up bytes, down bytes,
status. Trailing carriage returns, tabs and spaces are removed first; a line is valid with 7
fields, or 6 without the host, when id, up, down and status are unsigned integers. Up and down
are taken from the end of the line, which is what makes the optional host harmless.

Produce lines are tab separated: name, price, date, market, province, city. Trailing empty
fields are dropped; a line is well formed with exactly 6 fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weir.functions.text import is_unsigned_int, split_dropping_trailing, strip_line_end
from weir.operators.ranking import sorted_positions, top_n
from weir.operators.scan import running
from weir.session import fresh_dir
from weir.sinks.files import write_lines
from weir.sources.tables import load

PRICE_PATTERN = "^-?0*[0-9]{1,14}(\\.[0-9]{1,2})?\\z"
DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"


def _at(i: int) -> F.Column:
    """Field ``i`` of the split line (1-based; negative counts from the end)."""
    return F.try_element_at(F.col("__f"), F.lit(i))


# ---------------------------------------------------------------- flow log

def flow_fields(lines: DataFrame, text: str = "value") -> DataFrame:
    """Adds ``__f`` (the fields), ``__n`` (their count) and ``__ok`` (validity) to each line."""
    f = F.split(strip_line_end(text), "\t")
    staged = lines.withColumns({"__f": f, "__n": F.size(f)})
    n = F.col("__n")

    def from_end(k: int) -> F.Column:
        return F.try_element_at(F.col("__f"), F.lit(-k))

    ok = (
        n.isin(6, 7)
        & is_unsigned_int(F.try_element_at(F.col("__f"), F.lit(1)))
        & is_unsigned_int(from_end(3))
        & is_unsigned_int(from_end(2))
        & is_unsigned_int(from_end(1))
    )
    return staged.withColumn("__ok", F.coalesce(ok, F.lit(False)))


def parse_flow(lines: DataFrame, text: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: typed rows of valid lines, and the original text of the others."""
    staged = flow_fields(lines, text)
    valid = staged.where("__ok").select(
        _at(1).cast("bigint").alias("line_id"),
        _at(2).alias("phone"),
        _at(3).alias("ip"),
        F.when(F.col("__n") == 7, _at(4)).alias("host"),
        F.try_element_at(F.col("__f"), F.lit(-3)).cast("bigint").alias("up"),
        F.try_element_at(F.col("__f"), F.lit(-2)).cast("bigint").alias("down"),
        F.try_element_at(F.col("__f"), F.lit(-1)).try_cast("int").alias("status"),
    )
    quarantine = staged.where(~F.col("__ok")).select(F.col(text).alias("value"))
    return valid, quarantine


def phone_totals(lines: DataFrame, text: str = "value", observation: Observation | None = None) -> DataFrame:
    """``(phone, up, down, total)`` summed over the valid lines; malformed lines are skipped.

    With ``observation``, the numbers of valid and malformed lines are recorded while the job
    runs, without a second pass.
    """
    staged = flow_fields(lines, text)
    if observation is not None:
        staged = staged.observe(observation, F.count_if(F.col("__ok")).alias("valid_lines"), F.count_if(~F.col("__ok")).alias("malformed_lines"))
    valid = staged.where("__ok").select(
        F.try_element_at(F.col("__f"), F.lit(2)).alias("phone"),
        F.try_element_at(F.col("__f"), F.lit(-3)).cast("bigint").alias("up"),
        F.try_element_at(F.col("__f"), F.lit(-2)).cast("bigint").alias("down"),
    )
    sums = valid.groupBy("phone").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return sums.withColumn("total", F.col("up") + F.col("down"))


def phone_prefix_bucket(phone: str = "phone") -> F.Column:
    """136, 137, 138, 139 give buckets 0 to 3; any other prefix gives 4."""
    prefix = F.substring(F.col(phone), 1, 3)
    return (
        F.when(prefix == "136", 0).when(prefix == "137", 1).when(prefix == "138", 2).when(prefix == "139", 3).otherwise(4)
    ).cast("int")


def traffic_totals(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Phone totals written as tab-separated text; the malformed-line count is observed on the way."""
    seen = Observation("flow_log")
    totals = phone_totals(load(spark, base_dir, "flow_log_lines"), observation=seen)
    path = out or fresh_dir(spark, "traffic_totals")
    write_lines(totals, path, sep="\t")
    spark.conf.set("weir.traffic_totals.malformed_lines", str(seen.get.get("malformed_lines", 0)))
    parts = F.split(F.col("value"), "\t")
    return spark.read.text(path).select(
        F.try_element_at(parts, F.lit(1)).alias("phone"), F.try_element_at(parts, F.lit(2)).cast("bigint").alias("up"),
        F.try_element_at(parts, F.lit(3)).cast("bigint").alias("down"), F.try_element_at(parts, F.lit(4)).cast("bigint").alias("total"),
    )


def traffic_sorted_by_total(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Phone totals numbered by total ascending, then phone; written as sorted tab-separated text."""
    totals = phone_totals(load(spark, base_dir, "flow_log_lines"))
    ranked = sorted_positions(totals, [], ["total", "phone"]).select("position", "phone", "up", "down", "total")
    path = out or fresh_dir(spark, "traffic_sorted_by_total")
    # Rows are range-partitioned and sorted, so the part files read in order give the sorted list.
    write_lines(ranked.sortWithinPartitions("position"), path, sep="\t")
    parts = F.split(F.col("value"), "\t")
    return spark.read.text(path).select(
        F.try_element_at(parts, F.lit(1)).cast("bigint").alias("position"), F.try_element_at(parts, F.lit(2)).alias("phone"),
        F.try_element_at(parts, F.lit(3)).cast("bigint").alias("up"), F.try_element_at(parts, F.lit(4)).cast("bigint").alias("down"),
        F.try_element_at(parts, F.lit(5)).cast("bigint").alias("total"),
    )


def traffic_by_phone_prefix(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Phone totals in five outputs by phone prefix, each numbered by total ascending, then phone."""
    totals = phone_totals(load(spark, base_dir, "flow_log_lines")).withColumn("bucket", phone_prefix_bucket())
    ranked = sorted_positions(totals, ["bucket"], ["total", "phone"])
    path = out or fresh_dir(spark, "traffic_by_phone_prefix")
    ranked.write.mode("overwrite").partitionBy("bucket").parquet(path)
    return spark.read.parquet(path).select(F.col("bucket").cast("int"), "position", "phone", "up", "down", "total")


def parse_flow_log(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Typed flow rows; malformed lines go to a quarantine table beside them."""
    valid, quarantine = parse_flow(load(spark, base_dir, "flow_log_lines"))
    path = out or fresh_dir(spark, "parse_flow_log")
    quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
    valid.write.mode("overwrite").parquet(f"{path}/valid")
    return spark.read.parquet(f"{path}/valid")


def host_traffic_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, share of failures, and typical and large download sizes per host.

    ``median_down`` and ``p95_down`` are the smallest sizes that 50 % and 95 % of a host's requests do
    not exceed. Requests are first counted by host and size; running counts over the sizes then give
    both values exactly, with a busy host spread over many tasks.
    """
    valid, _ = parse_flow(load(spark, base_dir, "flow_log_lines"))
    failed = F.count_if(F.coalesce(F.col("status") >= 400, F.lit(True)))  # NULL: a number beyond INT
    sizes = valid.groupBy("host", "down").agg(F.count(F.lit(1)).alias("n"), failed.alias("failed"))
    counted = running(sizes, ["host"], "down", {"up_to": ("sum", F.col("n"))})
    hosts = sizes.groupBy("host").agg(F.sum("n").alias("requests"), F.sum("failed").alias("failures"))
    both = counted.select(F.col("host").alias("h"), "down", "up_to").join(hosts, F.col("h").eqNullSafe(F.col("host")))
    reaching = lambda percent: F.min(F.when(100 * F.col("up_to") >= percent * F.col("requests"), F.col("down")))
    report = both.groupBy("host", "requests", "failures").agg(reaching(50).alias("median_down"), reaching(95).alias("p95_down"))
    return report.select("host", "requests", (F.col("failures") / F.col("requests")).alias("failed_share"), "median_down", "p95_down")


# ---------------------------------------------------------------- produce lines

def produce_fields(lines: DataFrame, text: str = "value") -> DataFrame:
    f = split_dropping_trailing(text, "\t")
    return lines.withColumns({"__f": f, "__n": F.size(f)})


def parse_produce(lines: DataFrame, text: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: 6 fields, a price with at most 2 decimals fitting DECIMAL(16,2) and
    a real yyyy-MM-dd date; other lines keep their text in the quarantine."""
    staged = produce_fields(lines, text)
    price_ok = _at(2).rlike(PRICE_PATTERN)
    day = F.when(_at(3).rlike(DATE_PATTERN), F.try_to_date(_at(3), "yyyy-MM-dd"))
    ok = F.coalesce((F.col("__n") == 6) & price_ok & day.isNotNull(), F.lit(False))
    staged = staged.withColumn("__ok", ok)
    valid = staged.where("__ok").select(
        _at(1).alias("name"), _at(2).cast("decimal(16,2)").alias("price"), day.alias("dt"),
        _at(4).alias("market"), _at(5).alias("province"), _at(6).alias("city"),
    )
    return valid, staged.where(~F.col("__ok")).select(F.col(text).alias("value"))


def average_price(lines: DataFrame, text: str = "value") -> DataFrame:
    """Mean price per (name, province) as DECIMAL(20,6), over well-formed lines with a valid price."""
    staged = produce_fields(lines, text)
    rows = staged.where((F.col("__n") == 6) & _at(2).rlike(PRICE_PATTERN)).select(
        _at(1).alias("name"), _at(5).alias("province"), _at(2).cast("decimal(16,2)").alias("price")
    )
    return rows.groupBy("name", "province").agg(
        F.count(F.lit(1)).alias("line_count"), F.avg("price").cast("decimal(20,6)").alias("avg_price")
    )


def provinces_by_variety(lines: DataFrame, n: int = 3, text: str = "value") -> DataFrame:
    """The ``n`` provinces with the most distinct produce names among well-formed lines."""
    staged = produce_fields(lines, text)
    rows = staged.where(F.col("__n") == 6).select(
        F.try_element_at(F.col("__f"), F.lit(5)).alias("province"), F.try_element_at(F.col("__f"), F.lit(1)).alias("name")
    )
    # Distinct (province, name) first: a partial aggregate that removes repeats before the shuffle.
    variety = rows.distinct().groupBy("province").agg(F.count(F.lit(1)).alias("variety"))
    return top_n(variety, [F.col("variety").desc(), F.col("province").asc()], n).select("rank", "province", "variety")


def parse_produce_lines(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    valid, quarantine = parse_produce(load(spark, base_dir, "produce_lines"))
    path = out or fresh_dir(spark, "parse_produce_lines")
    quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
    valid.write.mode("overwrite").parquet(f"{path}/valid")
    return spark.read.parquet(f"{path}/valid")


def average_produce_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return average_price(load(spark, base_dir, "produce_lines"))


def top_provinces_by_variety(spark: SparkSession, base_dir: str) -> DataFrame:
    return provinces_by_variety(load(spark, base_dir, "produce_lines"))


# ---------------------------------------------------------------- the same results as SQL (DuckDB), for tests

_FLOW_SQL = r"""
WITH s AS (SELECT string_split(regexp_replace(value, '[\r\t ]+$', ''), chr(9)) AS f FROM flow_log_lines),
v AS (SELECT f, len(f) AS n FROM s
      WHERE len(f) IN (6, 7)
        AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[len(f) - 2], '[0-9]+') AND TRY_CAST(f[len(f) - 2] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[len(f) - 1], '[0-9]+') AND TRY_CAST(f[len(f) - 1] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[len(f)], '[0-9]+') AND TRY_CAST(f[len(f)] AS BIGINT) IS NOT NULL),
t AS (SELECT f[2] AS phone, sum(f[n - 2]::BIGINT)::BIGINT AS up, sum(f[n - 1]::BIGINT)::BIGINT AS down FROM v GROUP BY f[2])
"""

TRAFFIC_TOTALS_SQL = _FLOW_SQL + "SELECT phone, up, down, up + down AS total FROM t"

TRAFFIC_SORTED_BY_TOTAL_SQL = _FLOW_SQL + """
SELECT row_number() OVER (ORDER BY up + down, phone) AS position, phone, up, down, up + down AS total FROM t
"""

TRAFFIC_BY_PHONE_PREFIX_SQL = _FLOW_SQL + """
, b AS (SELECT *, up + down AS total, CASE left(phone, 3) WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2
                                     WHEN '139' THEN 3 ELSE 4 END::INTEGER AS bucket FROM t)
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY total, phone) AS position, phone, up, down, total FROM b
"""

PARSE_FLOW_LOG_SQL = _FLOW_SQL.split(",\nt AS")[0] + """
SELECT f[1]::BIGINT AS line_id, f[2] AS phone, f[3] AS ip, CASE WHEN n = 7 THEN f[4] END AS host,
       f[n - 2]::BIGINT AS up, f[n - 1]::BIGINT AS down, TRY_CAST(f[n] AS INTEGER) AS status
FROM v
"""

_PRODUCE_SQL = r"""
WITH s AS (SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS f FROM produce_lines)
"""

PARSE_PRODUCE_LINES_SQL = _PRODUCE_SQL + r"""
SELECT f[1] AS name, f[2]::DECIMAL(16,2) AS price, try_strptime(f[3], '%Y-%m-%d')::DATE AS dt,
       f[4] AS market, f[5] AS province, f[6] AS city
FROM s WHERE len(f) = 6 AND regexp_full_match(f[2], '-?0*[0-9]{1,14}(\.[0-9]{1,2})?')
  AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[3], '%Y-%m-%d') IS NOT NULL
"""

# Mean price rounded half up at the 6th decimal, computed exactly in integer cents.
AVERAGE_PRODUCE_PRICE_SQL = _PRODUCE_SQL + r"""
, c AS (SELECT f[1] AS name, f[5] AS province, (f[2]::DECIMAL(16,2) * 100)::HUGEINT AS cents
        FROM s WHERE len(f) = 6 AND regexp_full_match(f[2], '-?0*[0-9]{1,14}(\.[0-9]{1,2})?'))
SELECT name, province, count(*) AS line_count,
       ((sign(sum(cents)) * ((2 * abs(sum(cents)) * 10000 + count(*)) // (2 * count(*))))::DECIMAL(38,0) / 1000000)::DECIMAL(20,6) AS avg_price
FROM c GROUP BY name, province
"""

TOP_PROVINCES_BY_VARIETY_SQL = _PRODUCE_SQL + """
SELECT rank::INTEGER AS rank, province, variety FROM (
  SELECT province, variety, row_number() OVER (ORDER BY variety DESC, province) AS rank
  FROM (SELECT f[5] AS province, count(DISTINCT f[1]) AS variety FROM s WHERE len(f) = 6 GROUP BY f[5]))
WHERE rank <= 3
"""

HOST_TRAFFIC_REPORT_SQL = r"""
WITH fields AS (SELECT string_split(regexp_replace(value, '[\r\t ]+$', ''), chr(9)) AS f FROM flow_log_lines),
valid AS (
  SELECT CASE len(f) WHEN 7 THEN f[4] END AS host, f[-2]::BIGINT AS down, f[-1]::BIGINT AS status
  FROM fields WHERE len(f) IN (6, 7) AND list_bool_and([regexp_full_match(x, '[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL FOR x IN [f[1], f[-3], f[-2], f[-1]]])
)
SELECT host, count(*) AS requests, count(*) FILTER (status >= 400) / count(*) AS failed_share,
  quantile_disc(down, 0.5) AS median_down, quantile_disc(down, 0.95) AS p95_down
FROM valid GROUP BY host
"""
