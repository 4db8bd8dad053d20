"""Jobs over lines of text files: word counts, an inverted index, word lengths, routing, compaction.

Words are split at single spaces as Java's ``String.split(" ")`` does (see
``weir.functions.text.words``): case, punctuation, tabs and Unicode stay inside words, doubled
or leading spaces give the empty word, an empty line gives one empty word and a line of only
spaces gives none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.functions.text import words
from weir.operators.ranking import sorted_positions
from weir.session import fresh_dir
from weir.sinks.files import compact_files, write_and_read, write_files
from weir.sources.tables import SCHEMAS, load, table_path


# ---------------------------------------------------------------- transforms

def word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """``(word, count)``: occurrences of each word over all lines (repeated lines count again)."""
    tokens = lines.select(F.explode(words(text)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_postings(lines: DataFrame, doc: str = "file_name", text: str = "value") -> DataFrame:
    """Flat postings ``(word, doc, n)``: occurrences of each word in each document."""
    tokens = lines.select(doc, F.explode(words(text)).alias("word"))
    return tokens.groupBy("word", doc).agg(F.count(F.lit(1)).alias("n"))


def inverted_index(lines: DataFrame, doc: str = "file_name", text: str = "value") -> DataFrame:
    """``(word, postings)``: ``doc:n`` entries by n descending, then document name ascending.

    Built from the flat postings in a second aggregation; each word's entries are sorted as
    ``(-n, doc)`` structs and joined with commas.
    """
    flat = word_postings(lines, doc, text)
    entries = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("k"), F.col(doc).alias("d"), F.col("n"))))
    grouped = flat.groupBy("word").agg(entries.alias("e"))
    postings = F.array_join(F.transform("e", lambda x: F.concat(x["d"], F.lit(":"), x["n"].cast("string"))), ",")
    return grouped.select("word", postings.alias("postings"))


def word_lengths(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per word with its length in code points; lines without words give one NULL row."""
    exploded = lines.select(*keep, F.explode_outer(words(text)).alias("word"))
    return exploded.withColumn("length", F.length("word").cast("int"))


def initial_bucket(word: str = "word") -> F.Column:
    """0 for words starting with a lower-case ASCII letter from b to j, else 1 (the empty word too)."""
    return F.when(F.substring(F.col(word), 1, 1).rlike("^[b-j]$"), F.lit(0)).otherwise(F.lit(1))


def route_by_keyword(lines: DataFrame, keyword: str = "vo", text: str = "value") -> DataFrame:
    """``(route, position, value)``: 'match' when the line contains ``keyword`` (case-sensitive), else
    'other'; positions number each route's lines in ascending code-point order."""
    routed = lines.select(
        F.when(F.col(text).contains(keyword), F.lit("match")).otherwise(F.lit("other")).alias("route"),
        F.col(text).alias("value"),
    )
    return sorted_positions(routed, ["route"], ["value"]).select("route", "position", "value")


# ---------------------------------------------------------------- jobs

def word_count(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Count words over all text lines and write the counts to an output folder."""
    counts = word_counts(load(spark, base_dir, "text_lines"))
    return write_and_read(counts, out or fresh_dir(spark, "word_count"))


def inverted_index_job(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Per word, the files containing it with counts; written as text (JSON lines, so words with
    any characters survive the round trip) and read back."""
    index = inverted_index(load(spark, base_dir, "text_lines"))
    path = out or fresh_dir(spark, "inverted_index")
    index.write.mode("overwrite").json(path)
    return spark.read.schema("word STRING, postings STRING").json(path)


def word_lengths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word of each line with its length, keeping lines that have no words."""
    return word_lengths(load(spark, base_dir, "text_lines"))


def word_count_by_initial(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Word counts written to two outputs (``bucket=0``, ``bucket=1``) by the word's first letter."""
    counts = word_counts(load(spark, base_dir, "text_lines")).withColumn("bucket", initial_bucket())
    path = out or fresh_dir(spark, "word_count_by_initial")
    write_files(counts, path, partition_by=["bucket"])
    return spark.read.parquet(path).select(F.col("bucket").cast("int"), "word", "count")


def route_lines_by_keyword(spark: SparkSession, base_dir: str, keyword: str = "vo", out: str | None = None) -> DataFrame:
    """Split lines into 'match' and 'other' outputs, each sorted by line, duplicates kept."""
    routed = route_by_keyword(load(spark, base_dir, "text_lines"), keyword)
    path = out or fresh_dir(spark, "route_lines_by_keyword")
    # Rows arrive range-partitioned and sorted; keep that order inside each route's files.
    write_files(routed.sortWithinPartitions("route", "position"), path, partition_by=["route"])
    return spark.read.parquet(path).select("route", "position", "value")


def compact_text_files(spark: SparkSession, src: str, dst: str | None = None, target_bytes: int = 4 << 20) -> DataFrame:
    """Rewrite the text-line files under ``src`` into files of about ``target_bytes``; return the result."""
    path = dst or fresh_dir(spark, "compact_text_files")
    compact_files(spark, src, path, target_bytes, schema=SCHEMAS["text_lines"])
    return spark.read.schema(SCHEMAS["text_lines"]).parquet(path)


def text_lines_path(base_dir: str) -> str:
    return table_path(base_dir, "text_lines")


# ---------------------------------------------------------------- the same results as SQL (DuckDB), for tests

# Words of a line in SQL: strip trailing spaces, then split; '' gives [''] and only-spaces [].
_WORDS_SQL = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_WORDS_SQL}) AS word FROM text_lines)
GROUP BY word
"""

INVERTED_INDEX_SQL = f"""
WITH t AS (SELECT file_name, unnest({_WORDS_SQL}) AS word FROM text_lines),
c AS (SELECT word, file_name, count(*) AS n FROM t GROUP BY word, file_name)
SELECT word, string_agg(file_name || ':' || n, ',' ORDER BY n DESC, file_name) AS postings
FROM c GROUP BY word
"""

WORD_LENGTHS_SQL = f"""
WITH t AS (SELECT file_name, line_no, {_WORDS_SQL} AS ws FROM text_lines)
SELECT file_name, line_no, unnest(ws) AS word, length(unnest(ws))::INTEGER AS length FROM t WHERE len(ws) > 0
UNION ALL
SELECT file_name, line_no, NULL, NULL FROM t WHERE len(ws) = 0
"""

WORD_COUNT_BY_INITIAL_SQL = f"""
SELECT CASE WHEN regexp_full_match(left(word, 1), '[b-j]') THEN 0 ELSE 1 END::INTEGER AS bucket,
       word, count(*) AS count
FROM (SELECT unnest({_WORDS_SQL}) AS word FROM text_lines)
GROUP BY word
"""

ROUTE_LINES_BY_KEYWORD_SQL = """
SELECT route, row_number() OVER (PARTITION BY route ORDER BY value) AS position, value
FROM (SELECT CASE WHEN contains(value, 'vo') THEN 'match' ELSE 'other' END AS route, value FROM text_lines)
"""
