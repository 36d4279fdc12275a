"""Each corpus job applied to a folder of tables: ``documents`` (``doc_id, text, lang, source``),
``benchmark`` (``item_id, text``) or ``embeddings`` (``vec_id, embedding``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm import (bpe, code_search, fingerprints, language, licenses, line_dedup, mixing, near_dedup,
                           phrase_index, sharding, substring_dedup)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    return sharding.shard_documents(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all texts and of edited copies, and how alike they are."""
    return fingerprints.fingerprint_edits(documents(spark, data_dir))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with repeated passages of whole lines kept in one place only."""
    return line_dedup.remove_repeated_passages(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    return language.identify_languages(documents(spark, data_dir))


def vocabulary() -> str:
    """The default byte-level vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of ids and decoded text."""
    return bpe.token_digests(documents(spark, data_dir), vocabulary())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return licenses.scan_licenses(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a weighted mix of all sources takes."""
    return mixing.mix_sources(documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and the one kept."""
    return near_dedup.near_duplicates(documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest binary codes of every hundredth embedding."""
    return code_search.nearest_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without strings of 200 bytes that occur twice."""
    return substring_dedup.remove_repeated_strings(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and of which."""
    found = phrase_index.find_items(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").alias("n_near_items"))
