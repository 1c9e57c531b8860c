"""Prepares a training corpus: from raw documents to packed sequences.

Every stage takes the documents that its predecessor kept and returns the same
columns; the last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.llm import exact_dedup, language_id, ngram_join, packing, source_mix
from emberlake.session import run_dir
from emberlake.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, whose language can't be told."""
    return language_id.with_known_language(docs, language_id.LanguageModel.learn(docs.select("text", "lang")))


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the best copy of each text."""
    return exact_dedup.without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents that share four fifths of their five-word shingles."""
    return ngram_join.one_of_each(docs, width=5, percent=80)


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document may be used twice."""
    return source_mix.mixed(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into sequences."""
    return packing.packed_sequences(docs)


STAGES = [
    ("known_languages", known_languages),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("weighted_sources", weighted_sources),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result is stored before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
