"""Jobs that apply each corpus operator to the stored tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.llm import (
    byte_bpe, language_scores, lexical_search, near_duplicates, personal_data, quality_rules, sharding, source_audit, string_tiling,
    token_records, unigram_counts, vector_search,
)
from rxledger.session import materialize


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return string_tiling.leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, equal texts together."""
    return sharding.shard_by_bytes(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return quality_rules.quality_verdicts(table(spark, folder, "documents")).drop("source")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document; digests of ids and bytes."""
    return byte_bpe.round_trip_digests(table(spark, folder, "documents"))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under models learned from nine tenths of them."""
    return language_scores.language_scores(table(spark, folder, "documents"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document under a unigram model."""
    return unigram_counts.count_tokens(table(spark, folder, "documents"))


def token_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids to record files and reads them back."""
    return token_records.stored_token_digests(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document."""
    return personal_data.span_report(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that rank highest for the terms of each benchmark item."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all others."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.nearest(materialize(vector_search.build_index(vectors), "vector_index"), vectors.where("vec_id % 20 = 0"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How each source of documents differs from the others and from its language."""
    return source_audit.audit(table(spark, folder, "documents"))
