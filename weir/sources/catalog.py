"""Catalog tables: scan a named table and list the tables of a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by name."""
    return spark.table(name)


def list_tables(spark: SparkSession, database: str | None = None) -> list[str]:
    """Names of the tables (and temporary views) visible in ``database``."""
    return [t.name for t in spark.catalog.listTables(database)]
