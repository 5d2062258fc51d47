"""Runnable corpus jobs over a folder of tables (``documents``, ``benchmark``, ``labels``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tejido.llm import decontaminate, exact_dedup, language, language_model, mixing, near_dedup, neighbours, phrases, secrets, shards
from tejido.llm import quality as text_quality
from tejido.llm import toxicity as text_toxicity
from tejido.sources.tables import read_table, table_path


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other parts of credentials."""
    return secrets.scan_secrets(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the same text, and which of them stays."""
    return exact_dedup.exact_duplicates(spark, table_path(folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document; all shards have nearly the same size in bytes."""
    return shards.shard_plan(read_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones."""
    return text_toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of the corpus."""
    return language_model.score_texts(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of which items."""
    return decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    return language.identify_languages(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with set source weights takes of each document."""
    return mixing.mix_plan(read_table(spark, folder, "documents"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is well written, learnt from the labelled ones."""
    return text_quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest others of every twentieth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"))


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The word pairs and triples of each language that belong together most."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))
