"""Lines that many documents share, kept only where they occur first.

The hashes of all lines seen so far lie in sorted runs.  Documents come in
batches of ascending doc_id.  Each batch is merged against the runs: its line
hashes that no run holds are new and become a run of their own, and every other
occurrence is dropped.  Once a level holds ``FANOUT`` runs they are merged into
one run of the next level, so a batch never meets many runs.

A line's key is the line without ASCII white space at its ends and with A-Z
lower-cased.  Keys shorter than ``MIN_CHARS`` code points are never dropped.
Within the document that holds a key first, all its lines with that key stay.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlake.session import ensure_checkpoint_dir, scratch_path

MIN_CHARS = 10
BATCHES, FANOUT = 4, 3
_SPACE = " \t\n\v\f\r"
_LAST = (1 << 63) - 1


def line_key(line: str) -> bytes | None:
    """128-bit hash of a line's key; None if the key is too short."""
    key = line.strip(_SPACE)
    # bytes.lower() changes A-Z only.
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= MIN_CHARS else None


class LineRuns:
    """Sorted runs of line hashes (key, place) in a folder, by level."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.written = spark, folder, 0
        self.levels: dict[int, list[str]] = defaultdict(list)

    def _write(self, keys: DataFrame, level: int) -> DataFrame:
        path = f"{self.folder}/run-{self.written}"
        keys.sortWithinPartitions("key").write.parquet(path)
        self.written += 1
        self.levels[level].append(path)
        return self._read([path])

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("key binary, place long").parquet(*paths)

    def add(self, keys: DataFrame) -> DataFrame:
        """Add the (key, place) rows whose key no run holds; return what was added."""
        held = [path for paths in self.levels.values() for path in paths]
        new = keys.join(self._read(held).hint("merge"), "key", "left_anti") if held else keys
        added = self._write(new, 0)
        level = 0
        while len(self.levels[level]) >= FANOUT:
            merged = self.levels.pop(level)
            self._write(self._read(merged).repartition("key"), level + 1)
            level += 1
        return added


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, keys = [], []
        for place, text in zip(batch["place"].to_pylist(), batch["text"]):
            own = {line_key(line) for line in (text.as_py() or "").split("\n")} - {None}
            keys += own
            places += [place] * len(own)
        yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(places, pa.int64())],
                              names=["key", "place"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, dropped, texts = [], [], []
        for text, keys in zip(batch["text"], batch["keys"]):
            lines, gone = (text.as_py() or "").split("\n"), set(keys.as_py() or ())
            kept = [x for x in lines if line_key(x) not in gone] if gone else lines
            counts.append(len(lines))
            dropped.append(len(lines) - len(kept))
            texts.append("\n".join(kept))
        yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64()),
                               pa.array(dropped, pa.int64()), pa.array(texts, pa.string())],
                              names=["doc_id", "n_lines", "n_dropped", "text"])


def without_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped and the text that is left.

    A NULL or empty text is one empty line.  Rows with the same doc_id are one
    document, and so are all rows without one, which come last.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = scratch_path(spark, "lines")
    placed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_LAST)).alias("place"))
    cuts = docs.approxQuantile("doc_id", [n / batches for n in range(1, batches)], 0.01)
    number = sum((F.when(F.col("place") > F.lit(cut), 1).otherwise(0) for cut in cuts), F.lit(0))
    (placed.select("place", "text").mapInArrow(_keys, "key binary, place long")
     .withColumn("batch", number).write.partitionBy("batch").parquet(f"{folder}/keys"))

    schema = "key binary, place long"
    runs = LineRuns(spark, f"{folder}/runs")
    for batch in range(batches):
        own = (spark.read.schema(f"{schema}, batch int").parquet(f"{folder}/keys")
               .where(F.col("batch") == batch).drop("batch"))
        first = runs.add(own.groupBy("key").agg(F.min("place").alias("place")))
        (own.join(first, ["key", "place"], "left_anti")
         .write.mode("append").parquet(f"{folder}/dropped"))
    dropped = (spark.read.schema(schema).parquet(f"{folder}/dropped")
               .groupBy("place").agg(F.collect_set("key").alias("keys")))
    return (placed.join(dropped, "place", "left").select("doc_id", "text", "keys")
            .mapInArrow(_without, "doc_id long, n_lines long, n_dropped long, text string"))


def line_report(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_dropped and kept_sha256, the digest of the text that is left."""
    return without_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256)
        .alias("kept_sha256"))
