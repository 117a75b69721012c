"""From raw documents to encoded training text, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps;
``run`` writes each result as Parquet and hands it to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedpulse.llm import domain_mix, near_duplicates, near_lines, quality_rules, word_bpe
from feedpulse.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_lines.without_repeats(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.keep_one_each(docs)


def at_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return domain_mix.mixed(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def encoded_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return word_bpe.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", good_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", one_of_each_group),
    ("target_weights", at_target_weights),
    ("bpe_encoding", encoded_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
