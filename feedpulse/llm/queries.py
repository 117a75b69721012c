"""Queries that apply each operator to its whole table in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.config import scratch_path
from feedpulse.llm import (
    domain_mix,
    id_files,
    lookup_clusters,
    near_duplicates,
    near_lines,
    neighbour_graph,
    page_text,
    piece_counts,
    quality_rules,
    source_divergence,
    string_kernel,
    word_bpe,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.quality_report(table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return word_bpe.digests(table(spark, folder, "documents"), tokenizer)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, 85 % in common."""
    return near_duplicates.groups(table(spark, folder, "documents"), width=3, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = page_text.main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy vocabulary pieces of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return piece_counts.counted(table(spark, folder, "documents").select("doc_id", "text"), vocabulary)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every embedding whose id is divisible by 50."""
    return neighbour_graph.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def id_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids and check what the files hold."""
    path = scratch_path(spark, "token-ids")
    id_files.write_ids(table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return id_files.read_digests(spark.read.parquet(path))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has, and how many those were."""
    return near_lines.without_repeats(table(spark, folder, "documents"), removed="n_removed")


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Domain memberships and sampling rate of every document for a clean mix."""
    labels = domain_mix.label_domains(table(spark, folder, "labels"))
    return domain_mix.document_rates(table(spark, folder, "documents"), labels, domain_mix.WEIGHTS)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words lie from those of the other sources of its language."""
    return source_divergence.divergence(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; every fourth one by checksum of its id is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return string_kernel.with_language(table(spark, folder, "documents"), held_out)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with inertias and a digest of its centroid."""
    return lookup_clusters.clusters(table(spark, folder, "embeddings"))
