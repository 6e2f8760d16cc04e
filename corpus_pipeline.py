"""Turns raw documents into token ids for training, one stage after another.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before it kept. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import scratch_path
from encore.llm import bpe, contamination, jaccard, language, passages
from encore.llm.vocabulary import vocabulary_path
from encore.sources.tables import read_table


def identified_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised, each marked with it; texts without letters go."""
    model = language.fit(docs, F.lit(True))
    found = language.identify(docs, model).where("lang_accepted").withColumn("lang", F.col("lang_pred"))
    return found.select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = jaccard.similar_groups(docs, shingle=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return passages.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark's items."""
    cleaned = contamination.clean(docs, read_table(spark, data_dir, "benchmark"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, token_ids`` of every document."""
    return bpe.encode(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("language ID", identified_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_passages),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each one's result is written to shared storage and read again."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
