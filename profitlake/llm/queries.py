"""The corpus operators applied to whole tables of one folder.

Each function takes (spark, folder) and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitlake.llm import (alignment, exact_dedup, line_dedup, mixing, packing, quality, rules,
                            simhash, substrings, token_files, vectors, warc)
from profitlake.tables import read_table


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and the row of each that stays."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in training sequences of 2048 tokens."""
    return packing.piece_report(packing.packed_documents(read_table(spark, folder, "documents")))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, from a model of the rated ones."""
    return quality.graded_documents(read_table(spark, folder, "documents"),
                                    read_table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_groups(read_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document written to compressed token files and read back."""
    return token_files.token_file_report(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return warc.archived_pages(read_table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that start in an earlier place."""
    return substrings.passage_report(read_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document holds."""
    return line_dedup.line_report(read_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9 or more."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document."""
    return alignment.alignment_report(read_table(spark, folder, "documents"))


def ruled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by what is usual for its language and source."""
    return rules.rule_report(read_table(spark, folder, "documents"))
