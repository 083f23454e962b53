"""Exactly-once micro-batch output through versioned folders.

``foreachBatch`` may run a micro-batch again after a restart, with the same
epoch id and the same input.  Each run writes to
``<root>/epoch=<id>/run=<run id>``; readers keep, for each epoch, only its
latest finished run, so a replayed epoch replaces its earlier output instead
of adding to it, and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profitlake.operators import versions


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    versions.write_version(df, f"{root.rstrip('/')}/epoch={epoch_id:012d}")


def read_epochs(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows of the latest run of every epoch (appended outputs)."""
    rows = versions.read_latest_per_key(spark, root, "epoch")
    return None if rows is None else rows.drop("epoch", "run")


def read_latest_rows(spark: SparkSession, root: str, key: list[str]) -> DataFrame | None:
    """Per key, the row of the latest epoch (outputs of changed aggregate rows)."""
    rows = versions.read_latest_per_key(spark, root, "epoch")
    if rows is None:
        return None
    w = Window.partitionBy(*key).orderBy(F.col("epoch").desc())
    return (rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .drop("_n", "epoch", "run"))
