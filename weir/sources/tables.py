"""Explicit schemas for the raw tables the jobs read, and a loader for a folder of them.

Each table is stored as ``<base>/<name>.parquet``. Reading with an explicit schema keeps the
types stable across runs and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from weir.session import ensure_utc

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "city_info": _schema(("city_id", L), ("city_name", S), ("area", S)),
    "product_info": _schema(("product_id", L), ("product_name", S), ("extend_info", S)),
    "member_profiles": _schema(
        ("user_id", L), ("user_name", S), ("email", S), ("age_group", S), ("age", I),
        ("hobbies", S), ("friends", S),
    ),
    "order_records": _schema(
        ("order_id", L), ("user_id", L), ("product_id", L), ("amount", I), ("status", S),
        ("updated_at", T.TimestampType()),
    ),
    "user_actions": _schema(
        ("dt", S), ("user_id", L), ("session_id", S), ("page_id", L), ("action_time", S),
        ("search_keyword", S), ("click_category_id", L), ("click_product_id", L),
        ("order_category_ids", S), ("order_product_ids", S), ("pay_category_ids", S),
        ("pay_product_ids", S), ("city_id", L),
    ),
    "sensor_readings": _schema(("id", S), ("ts", L), ("vc", I), ("seq", L)),
    "sensor_arrivals": _schema(("seq", L), ("arrived_at", T.TimestampType()), ("id", S), ("ts", L), ("vc", I)),
    "session_events": _schema(("seq", L), ("stream", S), ("session_id", S), ("event_ts", L), ("amount", I)),
    "threshold_rules": _schema(("rule_ts", L), ("threshold", I), ("seq", L)),
    "flow_log_lines": _schema(("value", S)),
    "promotions": _schema(("brand", S), ("stt", S), ("edt", S)),
    "text_lines": _schema(
        ("file_name", S), ("line_no", I), ("received_at", T.TimestampType()), ("value", S),
    ),
    "exam_scores": _schema(("exam_time", S), ("student", S), ("course", S), ("grade", I), ("weight", I)),
    "produce_lines": _schema(("value", S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its explicit schema.

    Times in these tables are UTC, and parsing or truncating them follows the session time zone,
    so the session is set to UTC.
    """
    ensure_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
