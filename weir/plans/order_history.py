"""History of orders: every version with the period in which it was valid, kept up to date batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weir.session import fresh_dir, materialize, path_exists
from weir.sources.tables import SCHEMAS, load

#: Parts of the history table; a batch rewrites those that hold its orders.
PARTS = 64
HISTORY = "order_id BIGINT, version_no INT, user_id BIGINT, product_id BIGINT, amount INT, status STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, is_current BOOLEAN"


def order_versions(records: DataFrame) -> DataFrame:
    """One row per version of each order, numbered by time, with its period; repeated records are one version.

    The last version is current and has no end. Versions of one instant are all kept, by amount, then
    falling status, user and product; the earlier ones have an empty period.
    """
    by_time = Window.partitionBy("order_id").orderBy("updated_at", "amount", F.desc("status"), "user_id", "product_id")
    end = F.lead("updated_at").over(by_time)
    number = F.row_number().over(by_time)
    last = number == F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    return records.select(SCHEMAS["order_records"].names).distinct().select(
        "order_id", number.alias("version_no"), "user_id", "product_id", "amount", "status",
        F.col("updated_at").alias("valid_from"), end.alias("valid_to"), last.alias("is_current"),
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table at ``path``, with ``part``, the part of the table that a row lies in."""
    return spark.read.schema(f"{HISTORY}, part INT").parquet(path)


def update_history(batch: DataFrame, path: str, parts: int = PARTS) -> int:
    """Bring the history at ``path`` up to date with a batch of order records; return how many parts changed.

    Batches can come in any order and more than once. Only parts with a version that the table lacks are
    read and written again, so a repeated batch writes nothing. ``parts`` is fixed by the first batch.
    """
    spark = batch.sparkSession
    names = SCHEMAS["order_records"].names
    part = F.pmod(F.xxhash64("order_id"), F.lit(parts)).cast("int").alias("part")
    records = batch.select(*names, part).distinct()
    if path_exists(spark, path):
        history = read_history(spark, path).withColumnRenamed("valid_from", "updated_at").select(*names, "part")
        records = materialize(records)
        touched = [r.part for r in records.exceptAll(history.join(F.broadcast(records.select("part").distinct()), "part").select(*names, "part")).select("part").distinct().collect()]
        if not touched:
            return 0
        records = records.where(F.col("part").isin(touched)).unionByName(history.where(F.col("part").isin(touched)))
    # Written in full before any part of the table is replaced.
    versions = materialize(order_versions(records).select("*", part))
    count = versions.select("part").distinct().count()
    placed = versions.repartition(parts, "part").write.partitionBy("part").mode("overwrite").option("partitionOverwriteMode", "dynamic")
    placed.parquet(path)
    return count


def order_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of all orders, built from two batches of the change log."""
    path = fresh_dir(spark, "order_version_history")
    records = load(spark, base_dir, "order_records")
    middle = F.col("updated_at") < F.lit("2026-03-08").cast("timestamp")
    for batch in (records.where(~middle), records.where(middle)):
        update_history(batch, path)
    return read_history(spark, path).drop("part")


ORDER_VERSION_HISTORY_SQL = """
SELECT order_id, row_number() OVER w AS version_no, user_id, product_id, amount, status, updated_at AT TIME ZONE 'UTC' AS valid_from,
  lead(updated_at) OVER w AT TIME ZONE 'UTC' AS valid_to, row_number() OVER w = count(*) OVER (PARTITION BY order_id) AS is_current
FROM (SELECT DISTINCT * FROM order_records)
WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, amount, status DESC, user_id, product_id NULLS FIRST)
"""
