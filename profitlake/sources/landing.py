"""Landing-folder checks on raw report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlake.functions.joins import broadcast_if_small


def duplicate_exports(files: DataFrame) -> DataFrame:
    """Groups of two or more exports with byte-identical content.

    Content is fingerprinted in the scan (SHA-256, a second independent
    64-bit hash and the length), so only fingerprints and paths shuffle,
    never the bytes.
    """
    prints = files.select(
        "path", F.col("length").cast("bigint").alias("length"),
        F.sha2(F.col("content"), 256).alias("sha"),
        F.xxhash64(F.col("content")).alias("xx"),
        F.octet_length("content").alias("bytes"))
    groups = prints.groupBy("sha", "xx", "bytes").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("path")).alias("paths"),
        F.max("length").alias("length"))
    return (groups.where(F.col("copies") > 1)
            .select(F.element_at("paths", 1).alias("first_path"),
                    F.col("copies").cast("bigint").alias("copies"), "paths",
                    F.col("bytes").cast("bigint").alias("length")))


def first_copies(files: DataFrame) -> DataFrame:
    """Of byte-identical exports only the earliest written (ties: smallest path)."""
    first = (files.select("path", "modified_at", F.sha2(F.col("content"), 256).alias("sha"))
             .groupBy("sha").agg(F.min(F.struct("modified_at", "path")).alias("first"))
             .select("first.path"))
    return files.join(broadcast_if_small(first), "path", "left_semi")
