"""Turns the documents table into training token ids, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is stored
before the next one reads it. The first four keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.llm import byte_bpe, near_duplicates, personal_data, quality_rules, string_tiling
from rxledger.session import materialize


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules, and those of hosts that mostly fail them."""
    return quality_rules.keep_good(docs)


def near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.keep_first(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain benchmark items."""
    return string_tiling.drop_leaked(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    return personal_data.redact(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The subword ids of each document: ``doc_id, ids``."""
    return byte_bpe.encode(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicate),
    ("benchmark decontamination", decontamination),
    ("personal data", private),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table below ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus/{name.replace(' ', '_')}")
    return docs
