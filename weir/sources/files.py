"""File sources: text lines (optionally tagged with their file), delimited text, JSON and columnar formats.

Many small files are packed into few read partitions by Spark's file scan
(``spark.sql.files.maxPartitionBytes``); nothing here lists or opens files itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of a file or of every file in a folder."""
    return spark.read.text(path)


def read_lines_with_file(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, value)``: each line tagged with the base name of the file it came from."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), "value")


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = False,
    schema: T.StructType | str | None = None,
    infer: bool = False,
    null_texts: Sequence[str] = (),
) -> DataFrame:
    """Delimited text. Columns are strings unless ``schema`` is given or ``infer`` is set.

    Sentinel texts in ``null_texts`` (such as ``null`` or ``-1``) become SQL NULL at read time;
    values are otherwise kept exactly (no trimming).
    """
    reader = (
        spark.read.option("sep", sep).option("header", str(header).lower())
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    )
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    if not null_texts:
        return df
    sentinels = [str(x) for x in null_texts]
    return df.select(*[
        F.when(F.col(c).cast("string").isin(*sentinels), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        for c in df.columns
    ])


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_columnar(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Parquet or ORC files."""
    return spark.read.format(fmt).load(path)
