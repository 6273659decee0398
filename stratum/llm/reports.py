"""The operations applied to the whole tables of a data folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import context_tree, decontaminate, divergence, mixing, near_duplicates, nearest, packing, quality, secrets, token_counts, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside passages of benchmark items, and which items."""
    return decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Exact token counts."""
    return token_counts.token_report(table(spark, folder, "documents"), tokenizer_file or default_tokenizer())


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.token_pieces(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file or default_tokenizer())
    return packing.pack(pieces)


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the vocabularies of the sources differ, and which terms each overuses."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic."""
    return toxicity.toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    return nearest.nearest_neighbours(table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document is predicted by the others' bytes and words."""
    return context_tree.score_report(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    return quality.quality_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and keys in each document."""
    return secrets.secret_report(table(spark, folder, "documents"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return near_duplicates.component_report(table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, repeated or thinned until their sources have tempered shares, in random order."""
    return mixing.mix_sources(table(spark, folder, "documents"))
