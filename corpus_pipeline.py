"""From raw documents to training shards: each stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm import decontamination, mixing, sharding, similarity_join, toxicity
from vitalake.llm.words import words
from vitalake.session import saved

SHARDS = 16
TOXIC_SCORE = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are likely toxic, as the labelled ones teach."""
    lexicon = toxicity.toxic_words(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, lexicon, TOXIC_SCORE)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return similarity_join.one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    leaks = saved(decontamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("document"))
    return docs.join(leaks, F.xxhash64("doc_id", "text") == leaks["document"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.repeated(docs, F.size(words(F.col("text"))))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents to shards that match the mixture."""
    return sharding.interleaved_shards(docs, SHARDS)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of similar documents", drop_similar),
    ("drop benchmark leaks", drop_leaks),
    ("mix sources to target weights", mix_sources),
    ("deal into shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
