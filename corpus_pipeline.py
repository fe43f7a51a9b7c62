"""From raw documents to a clean, tokenised training corpus.

``run(spark, folder)`` takes the documents of a data set folder through all stages. Each one
works on what its predecessor kept. Results are stored in between, so that a lost executor
costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import byte_pairs, decontamination, language_id, near_duplicates, toxicity
from tablesync.llm.tables import new_folder, read


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in."""
    return docs.where(~language_id.classifier(docs)("text")["rejected"])


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier harmless than toxic."""
    return docs.where(toxicity.scorer(docs, read(spark, folder, "labels"))("text")["score"] < 0.5)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def not_in_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return decontamination.without_repeated_items(docs, read(spark, folder, "benchmark"))


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, token ids and their offsets of every document, and the text as decoded from them."""
    tokens = byte_pairs.round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS))
    n_tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return tokens.select("doc_id", n_tokens, "ids", "offsets", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("benchmark", not_in_benchmark),
    ("tokens", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all documents that every stage keeps.

    Texts that are null or without letters have no language and go first. Rows that repeat a
    text count as near duplicates, of which one stays. Ids may be missing. An empty table gives
    no rows.
    """
    docs, kept = read(spark, folder, "documents"), new_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{kept}/{i}")
        docs = spark.read.parquet(f"{kept}/{i}")
    return docs
