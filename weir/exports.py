"""Exports that give every value back: delimited text, JSON lines, Parquet, and key-value sequence files.

Text formats lose values unless writer and reader agree on a few things: how NULL differs from empty
text, what happens to line breaks inside values, and how many digits a time has. Here NULL is ``\\N``
and backslashes and line breaks are written as ``\\\\``, ``\\n`` and ``\\r``, so that a record is always
one line, and large files can be read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "\\N"
#: Times with all six digits that Spark keeps.
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: Quotes are doubled inside quoted values; white space around values belongs to them.
DELIMITED = {
    "header": "true", "nullValue": NULL_MARK, "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", **TIMES,
}
ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r"}
FORMATS = ("csv", "json", "parquet", "sequence")


def escape_text(text: Column) -> Column:
    for plain, escaped in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape_text(text: Column) -> Column:
    # Splitting at escaped backslashes first keeps them apart from the other escapes.
    parts = F.transform(F.split(text, r"\\\\", -1), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(parts, "\\")


def _texts(df: DataFrame, schema: T.StructType, change) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    return df.select(*[(change(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")).alias(f.name) for f in schema])


def write_export(df: DataFrame, path: str, fmt: str, key: str | None = None) -> None:
    """Write ``df`` to the new folder ``path`` as ``csv``, ``json``, ``parquet`` or ``sequence``.

    Sequence files hold ``key`` as their key and the other columns, as JSON, as their value.
    """
    if fmt == "csv":
        _texts(df, df.schema, escape_text).write.options(**DELIMITED).csv(path)
    elif fmt == "json":
        df.write.options(**TIMES).json(path)
    elif fmt == "sequence":
        write_sequence_file(df, path, key or df.columns[0])
    else:
        df.write.format(fmt).save(path)


def read_export(spark: SparkSession, path: str, fmt: str, schema: T.StructType, key: str | None = None) -> DataFrame:
    """Read what ``write_export`` wrote. A value that does not fit ``schema`` stops the job."""
    if fmt == "csv":
        read = spark.read.schema(schema).options(**DELIMITED, mode="FAILFAST", enforceSchema="false").csv(path)
        return _texts(read, schema, unescape_text)
    if fmt == "json":
        return spark.read.schema(schema).options(**TIMES, mode="FAILFAST").json(path)
    if fmt == "sequence":
        return read_sequence_file(spark, path, schema, key or schema.names[0])
    return spark.read.schema(schema).format(fmt).load(path)


def write_sequence_file(df: DataFrame, path: str, key: str) -> None:
    """Key-value sequence files of texts: ``key``, and the other columns as one JSON object.

    A NULL key is written as ``\\N``. The text is made and compared inside Spark; Python only hands
    the finished pairs to the Hadoop writer.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != key]
    text = F.coalesce(escape_text(F.col(f"`{key}`").cast("string")), F.lit(NULL_MARK))
    pairs = df.select(text.alias("key"), F.to_json(F.struct(*others), TIMES).alias("value"))
    pairs.rdd.map(tuple).saveAsNewAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass="org.apache.hadoop.io.Text", valueClass="org.apache.hadoop.io.Text",
    )


def read_sequence_file(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """The table that ``write_sequence_file`` wrote, with the types of ``schema``."""
    text = "org.apache.hadoop.io.Text"
    pairs = spark.createDataFrame(spark.sparkContext.sequenceFile(path, text, text), "key string, value string")
    others = T.StructType([f for f in schema if f.name != key])
    value = F.from_json("value", others, {**TIMES, "mode": "FAILFAST"})
    read = pairs.select(F.when(F.col("key") != NULL_MARK, unescape_text(F.col("key"))).alias("key"), value.alias("value"))
    return read.select(*[
        (F.col("key").cast(f.dataType) if f.name == key else F.col("value")[f.name]).alias(f.name) for f in schema
    ])
