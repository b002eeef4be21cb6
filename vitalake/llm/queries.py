"""Each operator applied to the whole document tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm import (decontamination, fill_in_middle, language_model, line_dedup, mixing, quality_model, quality_rules,
                          sharding, similarity_join, token_counts, token_files, toxicity)
from vitalake.llm.words import words

SHARDS = 16
LEAST_SCORE = 0.3
END_OF_TEXT = 2
TOKEN_LIMIT = 1024


def _fold(parts: int) -> Column:
    """The part of a fixed random division that a document belongs to."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(-1))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with shards equal in rows and in their mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.interleaved_shards(docs, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix of sources takes from every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", F.size(words(F.col("text"))).alias("words"))
    mix = mixing.mixed(docs, F.col("words"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source", "times")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-text counts of every document and whether the basic limits and the rule cascade keep it."""
    counted = quality_rules.text_statistics(_table(spark, folder, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = quality_rules.judged(counted.withColumn("base_failed", failed))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.col("kept")).alias("kept"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels; the rest is held out."""
    docs, held_out = _table(spark, folder, "documents"), _fold(4) == 2
    lexicon = toxicity.toxic_words(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.toxicity_scores(docs, lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"), "passages")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels; the rest is held out."""
    held_out = _fold(5) == 0
    scored = quality_model.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def _tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_ids_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read every one back by its key."""
    docs = _table(spark, folder, "documents")
    files = token_files.write_tokens(docs, _tokenizer(), END_OF_TEXT)
    found = token_files.read_tokens(files, docs)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, with their place and similarity."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("document")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a language model of six sevenths of them."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), _fold(7) == 2
    model = language_model.kneser_ney(docs.where(~held_out))
    return language_model.text_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines, those dropped as shared by many documents, and a digest of what is left."""
    left = line_dedup.without_shared_lines(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, directly or through others."""
    return similarity_join.similar_groups(_table(spark, folder, "documents"), width=3, percent=90)


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in tokens, and how many of its characters fit the limit."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.struct("doc_id", F.octet_length("text").alias("n_bytes")).alias("document"))
    counts = token_counts.prefix_counts(docs, _tokenizer(), key="document")
    n_tokens = token_counts.token_count(F.col("counts"))
    return counts.select("document.doc_id", F.coalesce("document.n_bytes", F.lit(0)).cast("long").alias("n_bytes"), n_tokens.cast("long").alias("n_tokens"),
                         (n_tokens > TOKEN_LIMIT).alias("over_limit"), token_counts.longest_prefix(F.col("counts"), TOKEN_LIMIT).alias("fitting_chars"))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut to train filling in, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle.rearranged(_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
