"""Member profile jobs: hobby counts, common friends, padded ids and average age per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.functions.numbers import pad_repeat, ratio_half_up
from weir.functions.text import split_dropping_trailing
from weir.operators.pairs import pairs_sharing_group
from weir.sources.tables import load


def hobby_counts_of(members: DataFrame, col: str = "hobbies", sep: str = "-") -> DataFrame:
    """``(hobby, count)`` over all '-'-separated lists; no trimming or case folding."""
    hobbies = members.select(F.explode(split_dropping_trailing(col, sep)).alias("hobby"))
    return hobbies.groupBy("hobby").agg(F.count(F.lit(1)).alias("count"))


def friend_edges(members: DataFrame, person: str = "user_id", friends: str = "friends") -> DataFrame:
    """Distinct ``(person, friend)`` edges from comma-separated lists.

    Empty and non-integer tokens are ignored, as is a member listing itself; a friend repeated in
    one list counts once.
    """
    tokens = members.select(F.col(person).alias("person"), F.explode(F.split(F.col(friends), ",")).alias("tok"))
    edges = tokens.select("person", F.col("tok").try_cast("bigint").alias("friend"))
    valid = edges.where(F.col("tok").rlike(r"^-?[0-9]+\z") & F.col("friend").isNotNull() & (F.col("friend") != F.col("person")))
    return valid.select("person", "friend").distinct()


def common_friends_of(members: DataFrame, max_group_rows: int = 2000) -> DataFrame:
    """``(person_a, person_b, common)``: pairs ``a < b`` listing at least one friend in common.

    Pairs are generated per friend; a friend listed by many members has its pair generation
    split over a grid of tasks (see ``weir.operators.pairs``), so a popular friend does not put
    all its pairs in one task.
    """
    edges = friend_edges(members)
    pairs = pairs_sharing_group(edges, group="friend", member="person", max_group_rows=max_group_rows)
    return pairs.groupBy("person_a", "person_b").agg(F.sort_array(F.collect_list("friend")).alias("common"))


def average_age(members: DataFrame) -> DataFrame:
    """Members with a known age and their mean age, rounded half up to 2 decimals, per group."""
    known = members.where(F.col("age").isNotNull())
    agg = known.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("member_count"), F.sum(F.col("age").cast("long")).alias("__sum")
    )
    return agg.select(
        "age_group", "member_count", ratio_half_up("__sum", "member_count", 2).cast("decimal(10,2)").alias("avg_age")
    )


# ---------------------------------------------------------------- jobs

def hobby_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return hobby_counts_of(load(spark, base_dir, "member_profiles"))


def common_friends(spark: SparkSession, base_dir: str) -> DataFrame:
    return common_friends_of(load(spark, base_dir, "member_profiles"))


def padded_user_ids(spark: SparkSession, base_dir: str, width: int = 8, pad: str = "0") -> DataFrame:
    members = load(spark, base_dir, "member_profiles")
    return members.select("user_id", pad_repeat("user_id", width, pad).alias("padded"))


def average_age_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return average_age(load(spark, base_dir, "member_profiles"))


# ---------------------------------------------------------------- the same results as SQL (DuckDB), for tests

HOBBY_COUNTS_SQL = """
SELECT hobby, count(*) AS count FROM (
  SELECT unnest(CASE WHEN hobbies = '' THEN [''] WHEN rtrim(hobbies, '-') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(hobbies, '-'), '-') END) AS hobby
  FROM member_profiles WHERE hobbies IS NOT NULL)
GROUP BY hobby
"""

COMMON_FRIENDS_SQL = """
WITH e AS (
  SELECT DISTINCT user_id AS person, TRY_CAST(tok AS BIGINT) AS friend
  FROM (SELECT user_id, unnest(string_split(friends, ',')) AS tok FROM member_profiles WHERE friends IS NOT NULL)
  WHERE regexp_full_match(tok, '-?[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL AND TRY_CAST(tok AS BIGINT) <> user_id)
SELECT a.person AS person_a, b.person AS person_b, list_sort(list(a.friend)) AS common
FROM e a JOIN e b ON a.friend = b.friend AND a.person < b.person
GROUP BY a.person, b.person
"""

PADDED_USER_IDS_SQL = """
SELECT user_id, repeat('0', greatest(0, 8 - length(user_id::VARCHAR))) || user_id::VARCHAR AS padded
FROM member_profiles
"""

AVERAGE_AGE_BY_GROUP_SQL = """
SELECT age_group, count(age) AS member_count,
       (((200 * sum(age) + count(age)) // (2 * count(age)))::DECIMAL(18,0) / 100)::DECIMAL(10,2) AS avg_age
FROM member_profiles WHERE age IS NOT NULL GROUP BY age_group
"""
