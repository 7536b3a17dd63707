"""Whole jobs over a folder of tables: each reads what it needs and reports per document or vector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (byte_bpe, class_ngrams, exact_dedup, line_dedup, mixing, near_dedup, neighbours, pii, sharding,
                           substring_dedup, toxicity, whitening)
from eventlens.sources.tables import read_table


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many documents repeat: counts, and a digest of what is left."""
    cleaned = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and the spans."""
    return pii.personal_data_report(read_table(spark, data_dir, "documents"))


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out to measure it."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    scored = toxicity.score_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                      read_table(spark, data_dir, "labels"), learn_from=part != 2)
    return scored.select("doc_id", (part == 2).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, decoded again: token counts and digests of both."""
    encoded = byte_bpe.encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return byte_bpe.decode_documents(encoded.drop("text")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stands for all documents of the same text."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once another is added."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its component of near-duplicates, by runs of two words."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), words=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that an earlier one holds: counts, and a digest of what is left."""
    cleaned = substring_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's coordinates on the 16 components of most variance, scaled to unit variance."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a class-based model; a seventh of the documents is not learned from."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    scored = class_ngrams.score_texts(read_table(spark, data_dir, "documents"), part != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
