"""Reading a folder of report exports by its path, whatever their size.

Spark's text source splits a file at any separator, so a large export is read
by many tasks.  Each cuts its range at the bytes of a UTF-16 line feed and
numbers its lines from 0.  Lines are stored with their range; the number of
lines in all ranges before gives a range its first line number, so no task
counts a whole file.

A line feed's two bytes can also lie across two other characters, as in a letter
of U+0A00 to U+0AFF followed by one whose code ends in 00.  The line then comes
in pieces of odd length, which are joined again within a range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitlake.operators import versions
from profitlake.schemas import PROFITABILITY_REPORT, ReportLayout
from profitlake.session import scratch_path, setting, share_library
from profitlake.sources import csv_export, layouts, reports

#: Encoding and byte-order mark -> the bytes of a line feed and of a carriage return.
ENCODINGS = {"UTF-16LE": (b"\xff\xfe", b"\n\0", b"\r\0"), "UTF-16BE": (b"\xfe\xff", b"\0\n", b"\0\r")}
#: A line in pieces is joined up to this many bytes.
_LONGEST = 1 << 20


def find_exports(spark: SparkSession, folder: str) -> dict[str | None, list[str]]:
    """Paths of all files below ``folder`` by encoding; None for unreadable ones.

    An export is readable if it starts with a byte-order mark and has an even
    number of bytes.  Hidden files are left out.
    """
    fs, root = versions.file_system(spark, folder)
    found, files = [], fs.listFiles(root, True)
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append(status)

    def encoding(status) -> str | None:
        if status.getLen() % 2:
            return None
        stream = fs.open(status.getPath())
        try:
            start = [stream.read(), stream.read()]
        finally:
            stream.close()
        return next((name for name, (mark, *_) in ENCODINGS.items() if start == list(mark)), None)

    groups: dict[str | None, list[str]] = {None: [], **{name: [] for name in ENCODINGS}}
    with ThreadPoolExecutor(16) as pool:  # two bytes of each file are read, mostly waiting
        for status, name in zip(found, pool.map(encoding, found)):
            groups[name].append(status.getPath().toString())
    return {name: sorted(paths) for name, paths in groups.items()}


def _whole(pieces: Iterable[bytes], feed: bytes) -> Iterator[bytes]:
    """Lines between line feeds, with those joined that a false one had cut."""
    held = b""
    for piece in pieces:
        held = held + feed + piece if held else piece
        if len(held) % 2 and len(held) < _LONGEST:
            continue
        yield held
        held = b""
    if held:
        yield held


def _lines(piece: bytes, carriage: bytes) -> list[bytes]:
    """The lines of a piece that ended at a line feed, cut at its carriage returns."""
    if piece.endswith(carriage):
        piece = piece[:-2]
    if carriage not in piece:
        return [piece]
    cuts = [n for n in range(0, len(piece), 2) if piece[n:n + 2] == carriage]
    return [piece[a:b] for a, b in zip([0, *(n + 2 for n in cuts)], [*cuts, len(piece)])]


def _cut_ranges(spark: SparkSession, paths: list[str], encoding: str) -> DataFrame:
    """(path, start, n, bytes) of every line, numbered from 0 within its range."""
    mark, feed, carriage = ENCODINGS[encoding]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (path, start), group in groupby(rows, key=lambda row: row[:2]):
            done, lines = 0, []
            for piece in _whole((row[2] for row in group), feed):
                if not start and not done and not lines:
                    piece = piece.removeprefix(mark)
                lines += _lines(piece, carriage)
                if len(lines) >= 10_000:
                    yield batch_of(path, start, done, lines)
                    done, lines = done + len(lines), []
            yield batch_of(path, start, done, lines)

    def batch_of(path: str, start: int, done: int, lines: list[bytes]) -> pa.RecordBatch:
        size = len(lines)
        return pa.record_batch(
            [pa.array([path] * size, pa.string()), pa.array([start] * size, pa.int64()),
             pa.array(range(done, done + size), pa.int64()), pa.array(lines, pa.binary())],
            names=["path", "start", "n", "bytes"])

    share_library(spark)
    # The source escapes paths like a URL, where + is no space.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return (spark.read.option("lineSep", feed.decode("ascii")).text(paths)
            .where(F.col("_metadata.file_size") > len(mark))
            .select(path.alias("path"), F.col("_metadata.file_block_start").alias("start"),
                    F.col("value").cast("binary").alias("bytes"))
            .mapInArrow(run, "path string, start long, n long, bytes binary"))


def read_export_lines(spark: SparkSession, exports: dict[str | None, list[str]]) -> DataFrame:
    """Every line of the readable ``exports``: source_path, source_file, line_no and line.

    Lines end at CRLF, CR or LF and are numbered from 1 through each file.  A
    malformed character reads as U+FFFD.
    """
    folder = scratch_path(spark, "export-lines")
    for encoding in ENCODINGS:
        if exports[encoding]:
            _cut_ranges(spark, exports[encoding], encoding).write.parquet(f"{folder}/encoding={encoding}")
    if not any(exports[encoding] for encoding in ENCODINGS):
        return spark.createDataFrame([], "source_path string, source_file string, line_no long, line string")
    stored = spark.read.parquet(folder)
    # One row for each range, so even the largest folders have few.
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (stored.groupBy("path", "start").agg(F.count(F.lit(1)).alias("lines"))
              .select("path", "start", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("first")))
    with reports.replacing_bad_characters(spark):
        text = F.coalesce(*(F.when(F.col("encoding") == name, F.decode("bytes", name)) for name in ENCODINGS))
        # Every line has its range, so a left join keeps the same rows; Spark drops it for readers of the text alone.
        return (stored.join(F.broadcast(ranges), ["path", "start"], "left")
                .select(F.col("path").alias("source_path"), reports.base_name(F.col("path")).alias("source_file"),
                        (F.col("first") + F.col("n") + 1).alias("line_no"), text.alias("line")))


@dataclass
class FolderIngest:
    """What one run over a folder left: typed lines, rejects, an account of every file, and the layout used."""

    accepted: DataFrame
    rejected: DataFrame
    summary: DataFrame
    layout: ReportLayout


def ingest_folder(spark: SparkSession, folder: str, csv_path: str, out_dir: str | None = None,
                  layout: ReportLayout | None = PROFITABILITY_REPORT) -> FolderIngest:
    """Parse all exports below ``folder`` into the normalized CSV at ``csv_path``.

    The CSV replaces what the path held.  All lines are stored as a new version
    below ``out_dir`` with their status, so each is parsed once; the summary has a
    row for each file, unreadable ones included.  Without a ``layout``, the columns
    are found from the exports, which must then share one.
    """
    exports = find_exports(spark, folder)
    lines = read_export_lines(spark, exports)
    layout = layout or layouts.find_layout(lines)
    parsed = reports.classify_lines(lines, layout)
    # A task keeps a file open for each status, so it need not sort its lines by status first.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
        path = versions.write_version(parsed, out_dir or scratch_path(spark, "parsed-exports"), ["status"])
    classified = spark.read.schema(parsed.schema).parquet(path)
    accepted = reports.accepted_lines(classified)
    csv_export.write_normalized_csv(accepted, csv_path)

    files = spark.createDataFrame([(path, name is not None) for name, paths in exports.items() for path in paths],
                                  "source_path string, readable boolean")
    status = F.col("status")
    counts = classified.groupBy("source_path").agg(
        *(F.count_if(status == kind).alias(kind) for kind in ("skipped", "accepted", "rejected")))
    summary = files.join(counts, "source_path", "left").select(
        "source_path", reports.base_name(F.col("source_path")).alias("source_file"), "readable",
        *(F.when(F.col("readable"), F.coalesce(c, F.lit(0))).alias(c)
          for c in ("skipped", "accepted", "rejected")))
    return FolderIngest(accepted, reports.rejected_lines(classified, layout), summary, layout)
