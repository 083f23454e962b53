"""Appending parsed report lines to the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlake.operators import versions
from profitlake.operators.keys import load_time, new_ids
from profitlake.schemas import STAGING
from profitlake.sources.csv_export import read_normalized_csv
from profitlake.sources.reports import accepted_lines, parse_reports, rejected_lines

STAGING_COLUMNS = [f.name for f in STAGING.fields]


def next_id_base(staging: DataFrame) -> int:
    """Largest existing line id (0 for an empty table): one scalar aggregate."""
    top = staging.agg(F.max("id")).first()[0]
    return int(top or 0)


def stage_lines(lines: DataFrame, id_base: int, loaded_at=None, keep=()) -> DataFrame:
    """Staging rows for parsed lines: ids above ``id_base`` and a load time.

    Ids come from each task's partition index and row position, so no single
    task numbers the whole batch; they are unique and above every existing
    id, not consecutive.  All rows of one run share one load time.  ``keep``
    names further columns of the lines to carry along.
    """
    return lines.select(
        new_ids(id_base).alias("id"),
        *[c for c in STAGING_COLUMNS if c not in ("id", "created_at")],
        load_time(loaded_at).alias("created_at"), *keep,
    )


def _written(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The staging table at ``table_path``, if anything was written there."""
    if not versions.exists(spark, table_path):
        return None
    return spark.read.schema(STAGING).parquet(table_path).select(*STAGING_COLUMNS)


def append_staging(existing: DataFrame, lines: DataFrame, table_path: str,
                   loaded_at=None) -> DataFrame:
    """Append parsed lines at ``table_path`` to a staging table kept elsewhere.

    Existing rows are untouched; the new rows are written once (so their ids
    and load time are fixed).  Returns the existing rows and all rows at
    ``table_path``.
    """
    spark, before = existing.sparkSession, _written(existing.sparkSession, table_path)
    top = max(next_id_base(t) for t in (existing, before) if t is not None)
    stage_lines(lines, top, loaded_at).write.mode("append").parquet(table_path)
    return existing.select(*STAGING_COLUMNS).unionByName(_written(spark, table_path))


def load_staging(spark: SparkSession, csv_path: str, table_path: str, loaded_at=None) -> DataFrame:
    """Append a normalized CSV export to the staging table at ``table_path``; return the table.

    The CSV is read with the staging line schema and fails on any malformed
    row rather than loading part of it.
    """
    lines, before = read_normalized_csv(spark, csv_path), _written(spark, table_path)
    top = next_id_base(before) if before is not None else 0
    stage_lines(lines, top, loaded_at).write.mode("append").parquet(table_path)
    return _written(spark, table_path)


def add_exports(existing: DataFrame, files: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """Stage the accepted lines of report exports at ``table_path``; return all staging rows.

    Each row also names the ``export`` it came from, so a later run can tell
    which exports are staged.  Rejected lines go to ``rejects_path`` first: a run
    that stops in between repeats them, so ``read_rejects`` takes each once.
    """
    spark, before = existing.sparkSession, _written(existing.sparkSession, table_path)
    top = max(next_id_base(t) for t in (existing, before) if t is not None)
    parsed = parse_reports(files)
    rejected_lines(parsed).write.mode("append").parquet(rejects_path)
    staged = (stage_lines(accepted_lines(parsed), top, keep=["source_path"])
              .withColumnRenamed("source_path", "export"))
    staged.write.mode("append").parquet(table_path)
    return existing.select(*STAGING_COLUMNS).unionByName(_written(spark, table_path))


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Report lines that ``add_exports`` rejected, with the failing field and a preview."""
    return spark.read.parquet(rejects_path).dropDuplicates(["source_path", "line_no"])
