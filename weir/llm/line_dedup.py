"""Removal of lines that many documents share.

The lines of all documents are compared by a key (the line without surrounding white space, in
lower case). A key that at least ``min_documents`` documents hold loses all its lines but those in
the document with the largest id. Only 128-bit hashes of keys are shuffled, each once per
document; the texts move once, to meet the positions of their dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weir.llm.expressions import WHITE, ascii_lower, let, text_or_empty
from weir.session import materialize


def _key_hash(line: Column, min_chars: int) -> Column:
    """Two independent 64-bit hashes of the line's key, or NULL where it is too short to count."""
    key = ascii_lower(F.btrim(line, F.lit(WHITE)))
    return let(
        key,
        lambda k: F.when(F.char_length(k) >= min_chars, F.struct(F.xxhash64(k).alias("h1"), F.xxhash64(F.lit(1), k).alias("h2"))),
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Replace ``text`` by its remaining lines and add ``n_lines`` and ``n_dropped`` (long).

    A NULL or empty text is one empty line and stays an empty text; a text that loses all lines
    becomes empty. Rows with the same id and text are separate documents when lines are counted,
    and lose the same lines. NULL ids count as the smallest. Other columns pass through; existing
    columns ``n_lines`` and ``n_dropped`` are replaced.
    """
    source = docs.drop("n_lines", "n_dropped").withColumn(text, text_or_empty(F.col(f"`{text}`")))
    line_array = F.split(F.col(f"`{text}`"), "\n", -1)
    # Written once: the hashes are a small part of the texts, and two passes read them.
    keyed = materialize(source.select(
        F.col(f"`{id_col}`").alias("id"),
        F.xxhash64(F.col(f"`{text}`")).alias("content"),
        F.transform(line_array, lambda line: _key_hash(line, min_chars)).alias("keys"),
    ))
    # Each document names a key once, so a plain count (combined before the shuffle) counts documents.
    shared = (
        keyed.select("id", F.explode(F.array_distinct("keys")).alias("key"))
        .where("key is not null")
        .groupBy("key.h1", "key.h2")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
    )
    dropped = (
        keyed.select("id", "content", F.posexplode("keys").alias("line", "key"))
        .where("key is not null")
        .select("id", "content", "line", "key.h1", "key.h2")
        .join(shared, ["h1", "h2"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "content")
        .agg(F.collect_set("line").alias("dropped"))
    )
    columns = [F.col(f"s.`{c}`") for c in source.columns]
    matched = source.withColumn("__content", F.xxhash64(F.col(f"`{text}`"))).alias("s").join(
        dropped.alias("d"),
        F.col(f"s.`{id_col}`").eqNullSafe(F.col("d.id")) & (F.col("s.__content") == F.col("d.content")),
        "left",
    )
    body, gone = F.col(f"s.`{text}`"), F.col("d.dropped")
    # ``array_except`` works with a hash set, so a text with very many lines costs linear time.
    rest = let(
        F.struct(F.split(body, "\n", -1).alias("lines"), gone.alias("gone")),
        lambda x: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(x["lines"]) - 1), x["gone"]), lambda i: F.get(x["lines"], i)
            ),
            "\n",
        ),
    )
    return matched.select(
        *[F.when(gone.isNull(), body).otherwise(rest).alias(text) if name == text else c for c, name in zip(columns, source.columns)],
        (F.char_length(body) - F.char_length(F.replace(body, F.lit("\n"), F.lit(""))) + 1).cast("bigint").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
