"""Reports on how visitors behave: funnels, page changes, products ordered together, and returning users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weir.operators.scan import BLOCK
from weir.plans.clickstream import NULL_TEXT, id_list
from weir.session import materialize
from weir.sources.tables import load


def funnel(actions: DataFrame, place: str) -> DataFrame:
    """``place, visits, clicked, ordered, paid``: how far the visits of each place get.

    A visit is the rows of one session in one place. Steps count in order: an order before the first
    click, or a payment before the first such order, leads no further. Each visit is first reduced to
    the times that matter; only order rows are looked at again, for the first one after the click.
    """
    is_click = F.col("click_category_id") != -1
    is_order, is_pay = (F.col(c) != NULL_TEXT for c in ("order_category_ids", "pay_category_ids"))
    time = F.col("action_time")
    visits = actions.groupBy("session_id", place).agg(F.min(F.when(is_click, time)).alias("first_click"), F.max(F.when(is_pay, time)).alias("last_pay"))
    orders = actions.where(is_order).select(F.col("session_id").alias("s"), F.col(place).alias("p"), time.alias("order_time")).distinct()
    same_visit = (F.col("session_id") == F.col("s")) & F.col(place).eqNullSafe(F.col("p")) & (F.col("order_time") >= F.col("first_click"))
    ordered = visits.join(orders, same_visit, "left").groupBy("session_id", place).agg(
        F.any_value("first_click").alias("first_click"), F.any_value("last_pay").alias("last_pay"), F.min("order_time").alias("first_order")
    )
    return ordered.groupBy(place).agg(
        F.count(F.lit(1)).alias("visits"), F.count("first_click").alias("clicked"), F.count("first_order").alias("ordered"),
        F.count_if(F.col("last_pay") >= F.col("first_order")).alias("paid"),
    )


def purchase_funnel_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many visits per area get from browsing to a click, an order and a payment."""
    actions = load(spark, base_dir, "user_actions").select("session_id", "city_id", "action_time", "click_category_id", "order_category_ids", "pay_category_ids")
    return funnel(actions.join(load(spark, base_dir, "city_info"), "city_id", "left"), "area")


def with_next(rows: DataFrame, group: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same ``group`` in ``order`` (NULL for the last one).

    Rows are cut into even ranges of group and order, so a group of any size is spread over tasks. The
    row after the last one of a range is the first of the next range, one row for each range.
    """
    keys = [group, *order]
    blocked = materialize(rows.repartitionByRange(*keys).withColumn(BLOCK, F.spark_partition_id()))
    row = F.struct(*keys, F.col(value).alias("value"))
    heads = blocked.groupBy(BLOCK).agg(F.min(row).alias("head"))
    after = heads.select(BLOCK, F.lead("head").over(Window.orderBy(BLOCK)).alias("after"))
    following = F.coalesce(F.lead(row).over(Window.partitionBy(BLOCK).orderBy(*keys)), F.col("after"))
    found = blocked.join(F.broadcast(after), BLOCK).withColumn("next", following)
    return found.withColumn(out, F.when(F.col("next")[group] == F.col(group), F.col("next")["value"])).drop("next", "after", BLOCK)


def page_conversion_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often visitors go from one page directly to another, as a share of all views of the first page.

    Repeated log rows are one view, and views at the same time follow each other by page.
    """
    views = load(spark, base_dir, "user_actions").select("session_id", "action_time", "page_id").distinct()
    jumps = with_next(views, "session_id", ["action_time", "page_id"], "page_id", "to_page").groupBy("page_id", "to_page").agg(F.count(F.lit(1)).alias("jumps"))
    # One row per pair of pages, and one per page for the views that end a session.
    counted = jumps.withColumn("from_views", F.sum("jumps").over(Window.partitionBy("page_id"))).where("to_page IS NOT NULL")
    return counted.select(F.col("page_id").alias("from_page"), "to_page", "jumps", "from_views", (F.col("jumps") / F.col("from_views")).alias("rate"))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products ordered together, and how much more often than by chance (``lift``).

    The pairs of an order are made from its own list, so no product's orders ever meet in one task.
    """
    rows = load(spark, base_dir, "user_actions").where(F.col("order_product_ids") != NULL_TEXT).distinct()
    orders = materialize(rows.select(F.array_sort(F.array_distinct(id_list("order_product_ids"))).alias("products")).where(F.size("products") > 0))
    single = orders.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    later = F.transform("products", lambda a, i: F.transform(F.slice("products", i + 2, F.size("products")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    both = orders.select(F.explode(F.flatten(later)).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("orders_both"))
    of = lambda side: single.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    found = both.select(F.col("pair.a").alias("product_a"), F.col("pair.b").alias("product_b"), "orders_both").join(of("a"), "product_a").join(of("b"), "product_b")
    lift = F.col("orders_both") * F.lit(orders.count()) / (F.col("orders_a") * F.col("orders_b"))
    return found.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each day's new users who come back on later days.

    Actions are first reduced to the days on which a user was active, so a very active user is as
    small as any other.
    """
    real_date = F.when(F.col("dt").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.col("dt").try_cast("date"))
    active = load(spark, base_dir, "user_actions").select("user_id", real_date.alias("day")).where("day IS NOT NULL AND user_id IS NOT NULL").distinct()
    dated = active.withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
    counts = dated.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_offset")).agg(F.count(F.lit(1)).alias("active_users"))
    # One row per pair of days; all users of a cohort are active on its first day.
    cohort = F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    sized = counts.withColumn("cohort_users", cohort)
    return sized.select("cohort_date", "day_offset", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


# ---------------------------------------------------------------- the same results as SQL (DuckDB), for tests

PURCHASE_FUNNEL_BY_AREA_SQL = """
WITH steps AS (
  SELECT session_id, area, action_time AS t, click_category_id <> -1 AS click, order_category_ids <> 'null' AS ord, pay_category_ids <> 'null' AS pay
  FROM user_actions LEFT JOIN city_info USING (city_id)
), clicks AS (SELECT *, min(t) FILTER (click) OVER (PARTITION BY session_id, area) AS c FROM steps),
orders AS (SELECT *, min(t) FILTER (ord AND t >= c) OVER (PARTITION BY session_id, area) AS o FROM clicks),
visits AS (SELECT session_id, area, any_value(c) AS c, any_value(o) AS o, max(t) FILTER (pay AND t >= o) AS p FROM orders GROUP BY ALL)
SELECT area, count(*) AS visits, count(c) AS clicked, count(o) AS ordered, count(p) AS paid FROM visits GROUP BY area
"""

PAGE_CONVERSION_RATES_SQL = """
WITH views AS (SELECT DISTINCT session_id, action_time, page_id FROM user_actions),
jumps AS (SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page FROM views),
totals AS (SELECT page_id, count(*) AS from_views FROM views GROUP BY page_id)
SELECT page_id AS from_page, to_page, count(*) AS jumps, from_views, count(*) / from_views AS rate
FROM jumps JOIN totals USING (page_id) WHERE to_page IS NOT NULL GROUP BY page_id, to_page, from_views
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH orders AS (SELECT row_number() OVER () AS o, order_product_ids AS ids FROM (SELECT DISTINCT * FROM user_actions WHERE order_product_ids <> 'null')),
items AS (SELECT DISTINCT o, try_cast(t AS BIGINT) AS p FROM (SELECT o, unnest(string_split(ids, ',')) AS t FROM orders) WHERE try_cast(t AS BIGINT) IS NOT NULL),
single AS (SELECT p, count(*) AS n FROM items GROUP BY p),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_both FROM items a JOIN items b ON a.o = b.o AND a.p < b.p GROUP BY ALL)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b, orders_both * (SELECT count(DISTINCT o) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.p = product_a JOIN single b ON b.p = product_b
"""

USER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, try_cast(dt AS DATE) AS day FROM user_actions WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(dt AS DATE) IS NOT NULL AND user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(day) AS cohort_date FROM active GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM cohorts GROUP BY cohort_date),
counts AS (SELECT cohort_date, (day - cohort_date)::INT AS day_offset, count(*) AS active_users FROM active JOIN cohorts USING (user_id) GROUP BY 1, 2)
SELECT cohort_date, day_offset, cohort_users, active_users, active_users / cohort_users AS retention FROM counts JOIN sizes USING (cohort_date)
"""
