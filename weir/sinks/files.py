"""File sinks: delimited lines, Parquet/CSV/JSON/ORC, routed outputs and size-targeted compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: CSV options that keep text as it is: white space, empty text, NULL, quotes and line breaks.
CSV_TEXT = {
    "header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N", "escape": '"',
}
#: What reading such files needs besides.
CSV_TEXT_READ = {"multiLine": "true", "emptyValue": ""}


def write_files(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    options: dict | None = None,
) -> None:
    """Write ``df`` in ``fmt`` (parquet, csv, json, orc, text) with the given save mode."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)


def write_lines(df: DataFrame, path: str, sep: str = "\t", null_text: str = "", mode: str = "overwrite") -> None:
    """One delimited text line per row. NULLs are written as ``null_text`` (``concat_ws`` skips them)."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in df.columns]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode(mode).text(path)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return what the folder now holds, columns in the original order."""
    write_files(df, path, "parquet", mode, partition_by)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def write_routed(df: DataFrame, path: str, route: str, sort_by: Sequence[str] | None = None, fmt: str = "parquet") -> None:
    """One output folder per value of ``route`` (``route=<value>``), each sorted by ``sort_by``.

    Rows are range-partitioned on ``route`` and the sort keys, so every output is written in
    sorted order across its files.
    """
    out = df
    if sort_by:
        out = df.repartitionByRange(route, *sort_by).sortWithinPartitions(route, *sort_by)
    out.write.mode("overwrite").format(fmt).partitionBy(route).save(path)


def compact_files(
    spark: SparkSession,
    src: str,
    dst: str,
    target_bytes: int = 4 << 20,
    fmt: str = "parquet",
    schema=None,
) -> None:
    """Rewrite the many small files under ``src`` into files of about ``target_bytes`` under ``dst``.

    The scan packs small files into read partitions of about ``target_bytes``
    (``spark.sql.files.maxPartitionBytes``, no per-file open cost, no minimum split count) and each
    partition is
    written as one file, so there is no shuffle and every row is copied once.
    """
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum")
    saved = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set(keys[0], str(int(target_bytes)))
    spark.conf.set(keys[1], "0")
    # Without this the scan also splits the input across all cores, giving more, smaller files.
    spark.conf.set(keys[2], "1")
    try:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        reader.load(src).write.mode("overwrite").format(fmt).save(dst)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
