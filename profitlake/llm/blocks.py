"""Files of binary blocks, written and read by Spark.

Spark's text writer puts each value's bytes into a file, followed by a line
separator.  With a separator that a file format itself allows between its
blocks, this writes any binary format to any storage Spark can reach, with
Spark's commit protocol: a lost or repeated task leaves no partial file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_blocks(blocks: DataFrame, column: str, path: str, separator: bytes) -> None:
    """Write the binary ``column``, one file per partition, in row order."""
    (blocks.select(F.col(column).cast("string").alias("value"))
     .write.option("lineSep", separator.decode("ascii")).text(path))


def read_files(spark: SparkSession, path: str, names: str = "part-*") -> DataFrame:
    """(path, content) of the files under ``path``; by default those that ``write_blocks`` wrote."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", names).load(path)
            .select("path", "content"))
