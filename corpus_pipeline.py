"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage takes what the one before it kept, as a table read from Parquet, and returns its own
result. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.llm import bpe_codec, jaccard_join, line_dedup, mixing, quality
from weir.llm.expressions import WORD, text_or_empty
from weir.llm.queries import MIX_SHARE, rotating_weights, tokenizer_file
from weir.session import fresh_dir, materialize
from weir.sources.tables import load

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, taught by ``labels``, takes for poor."""
    model = quality.fit_quality(docs, load(spark, base_dir, "labels"))
    return quality.score_quality(docs, model, out="__score").where("__score >= 0.5").select(*COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take lines that three or more documents share out of all but one of them."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (runs of five words, similarity of 0.8 or more)."""
    linked = jaccard_join.link_documents(docs, words=5, percent=80)
    return docs.join(linked.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their shares of the mix."""
    sizes = materialize(docs.select("doc_id", "source", F.regexp_count(text_or_empty("text"), F.lit(WORD)).cast("bigint").alias("size")))
    plan = mixing.plan_mix(sizes, rotating_weights(sizes), budget_share=MIX_SHARE)
    taken = mixing.copies_taken(docs, plan)
    return taken.select(*COLUMNS, F.explode(F.array_repeat(F.lit(1), F.col("n_copies").cast("int")))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document of the mix, packed four bytes each."""
    encoded = bpe_codec.encode_texts(docs.select("doc_id", "source", "text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "source", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_similar),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = load(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
