"""Exact duplicate documents, found in two passes with a Bloom filter.

The first pass records the hash of every normalised text in a bounded filter
that tells hashes met once from those met again.  The second pass lets every
document with a unique hash straight through; only the rest shuffle, to be
grouped by their full SHA-256.  False alarms of the filter just form groups of
one.  Groups are reduced map-side, so thousands of copies of one text never
meet in a task.

Texts are equal when they are identical after each run of ASCII white space
becomes one space.  A NULL text counts as empty.  Of equal texts the row with
the smallest ``doc_id`` stays; NULL ids come last.  Rows that repeat both id
and text share one decision, and the filter of documents keeps one of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlake.llm.repeats import may_repeat, repeat_filter
from profitlake.session import ensure_checkpoint_dir


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text with white-space runs made one space."""
    one_spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(one_spaced.cast("binary"), 256)


def _groups(digests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a unique digest, and the others with their group's decision."""
    key = F.xxhash64("text_sha256")
    twice = digests.sparkSession.sparkContext.broadcast(repeat_filter(digests.select(key)))

    @F.pandas_udf("boolean")
    def repeated(keys: pd.Series) -> pd.Series:
        return pd.Series(may_repeat(keys.to_numpy(np.int64), twice.value))

    marked = digests.withColumn("repeated", repeated(key))
    suspects = marked.where("repeated").drop("repeated")
    groups = suspects.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"),
                                                 F.count(F.lit(1)).alias("group_size"))
    # Stored, the groups leave the join free to broadcast them or to split a hot text.
    groups = groups.checkpoint()
    return marked.where("not repeated").drop("repeated"), suspects.join(groups, "text_sha256")


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")).checkpoint()
    unique, grouped = _groups(digests)
    unique = unique.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    return (unique.unionByName(grouped)
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without later copies of a text; all columns are kept."""
    ensure_checkpoint_dir(docs.sparkSession)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"), row)
    unique, grouped = _groups(digests)
    first = (grouped.where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
             .dropDuplicates(["text_sha256"]))
    return unique.select("row.*").unionByName(first.select("row.*"))
