"""weir: Spark-native data jobs for sensor streams, clickstream and log reports.

The package is a library of plain functions that take and return DataFrames.

- ``weir.sources``: table loaders with explicit schemas, file, catalog and JDBC readers.
- ``weir.sinks``: file, catalog, JDBC and message-queue writers.
- ``weir.functions``: column expressions (tokenising, date parsing, padding, hashing).
- ``weir.operators``: reusable operators (blocked running scans, watermarks and late data,
  ranking, joins, windows, layout).
- ``weir.plans``: the complete jobs, each a function of ``(spark, base_dir)``.
- ``weir.streaming``: Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"
