"""Catalog sinks: append to a named table, creating it as an external table when missing."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_to_table(df: DataFrame, name: str, location: str | None = None, fmt: str = "parquet") -> None:
    """Append ``df`` to table ``name``; the table may also be a source of the job that appends.

    A missing table is created at ``location`` (a shared folder), so its files do not land in a
    machine-local warehouse folder.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        df.write.insertInto(name)
        return
    writer = df.write.mode("append").format(fmt)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def insert_into(df: DataFrame, name: str) -> None:
    """Append ``df`` to an existing table by column position."""
    df.write.insertInto(name)
