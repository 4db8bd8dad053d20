"""The operators applied to a folder of tables (``documents``, ``labels``, ``embeddings``).

Tokenizer files are looked up in ``tokenizer_dir``, by default the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.llm import bpe_codec, embedding_dedup, jaccard_join, language_model, line_dedup, mixing, quality, secrets, token_alignment, token_counts
from weir.llm.expressions import WORD, text_or_empty
from weir.operators.ranking import sorted_positions
from weir.session import materialize
from weir.sources.tables import load

#: Size of the mix of all sources, in sizes of the corpus. Sources with a small weight are left out
#: in part; at this size that is little, while large weights repeat their sources.
MIX_SHARE = 1.5


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Content of a tokenizer file. The driver reads it and sends it to the executors."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_remainder(divisor: int) -> Column:
    """crc32 of the document id as text, modulo ``divisor``: a fixed split of the documents."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(0))


def count_document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = load(spark, base_dir, "documents").select("doc_id", text_or_empty("text").alias("text"))
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counted.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def encode_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = bpe_codec.encode_texts(load(spark, base_dir, "documents").select("doc_id", "text"), ranks).select("doc_id", "token_ids")
    decoded = bpe_codec.decode_ids(encoded, ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def drop_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document without the lines that three or more documents share."""
    kept = line_dedup.drop_repeated_lines(load(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def link_similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return embedding_dedup.link_vectors(load(spark, base_dir, "embeddings"))


def rotating_weights(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """``source, weight``: the weights dealt in turn to the sources in order of code points, NULL last."""
    names = sorted_positions(sizes.select("source").distinct(), [], [F.col("source").isNull(), "source"])
    table = F.create_map(*chain.from_iterable((F.lit(i), F.lit(w)) for i, w in enumerate(weights)))
    return names.select("source", table[((F.col("position") - 1) % len(weights)).cast("int")].alias("weight"))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes, at ``MIX_SHARE`` times the size of the corpus."""
    docs = load(spark, base_dir, "documents")
    # Word counts are needed three times; the table of them is a small part of the texts.
    sizes = materialize(docs.select("doc_id", "source", F.regexp_count(text_or_empty("text"), F.lit(WORD)).cast("bigint").alias("size")))
    taken = mixing.copies_taken(sizes, mixing.plan_mix(sizes, rotating_weights(sizes), budget_share=MIX_SHARE))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("n_copies")).alias("taken"))


def score_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of good quality of every document; a third of the documents teaches nothing."""
    docs = load(spark, base_dir, "documents").select("doc_id", "text")
    held_out = document_remainder(3) == 1
    model = quality.fit_quality(docs.where(~held_out), load(spark, base_dir, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth of the documents teaches the model nothing."""
    docs = load(spark, base_dir, "documents").select("doc_id", "text")
    scored = language_model.score_texts(docs, training=document_remainder(10) != 0)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def link_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: runs of four words, similarity of 0.85 or more."""
    return jaccard_join.link_documents(load(spark, base_dir, "documents"), words=4, percent=85)


def align_document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are in the corpus."""
    pieces = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    docs = load(spark, base_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("text", "groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def scan_documents_for_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords, keys and random-looking strings in every document, with their positions."""
    docs = load(spark, base_dir, "documents")
    found = docs.select("doc_id", secrets.find_secrets(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in secrets.KINDS],
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
